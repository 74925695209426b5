"""Chat windows read back exactly, keep their budget, and learn every assistant turn once; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from touchline.llm import chat_windows
from touchline.llm.chat_windows import chat_windows as windows
from touchline.llm.chat_windows import conversation_digests, escaped, laid_out, parsed_turns, unescaped

TURNS = "conv_id long, turn long, role string, text string, window string"
control_texts = st.lists(st.sampled_from(["### ", "</turn>", "\\", "#", "\n", "user", " ", "é漢"])).map("".join)


def dialogue(conv_id: int | None, count: int, seed: int, system: bool = True) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["system"] * system + ["user", "assistant"] * count
    return [(conv_id, i, role, f"{conv_id} {i} " + "word " * rng.randint(0, 40), "clash") for i, role in enumerate(roles[:count])]


@given(st.lists(st.tuples(control_texts, control_texts)))
def test_turns_read_back(turns):
    assert list(parsed_turns("".join(laid_out(*turn)[0] for turn in turns))) == turns


@given(control_texts)
def test_no_control_string_stands_free(text):
    shown = escaped(text)
    assert unescaped(shown) == text
    for control in ("### ", "</turn>"):
        assert all(shown[: at].endswith("\\") for at in range(len(shown)) if shown.startswith(control, at))


@pytest.fixture(scope="module")
def rows():
    odd = [(3, None, "user", "no number", ""), (3, 0, None, None, ""), (3, 1, "assistant", "", ""), (3, 1, "assistant", "", ""), (3, 2, "tool", "### x", "")]
    return [*dialogue(1, 60, 1), *dialogue(2, 41, 2, system=False), *odd, *dialogue(None, 5, 3), (5, 0, "assistant", "long " * 900, "")]


def expected(rows):
    """Digests computed from the turns alone."""
    found = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        whole = "".join(f"{t[2]}\n{t[3]}\n" for t in turns)
        found[conv_id] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return found


@pytest.mark.parametrize("stretch", [1024, 16])
def test_every_turn_is_new_once(spark, rows, monkeypatch, stretch):
    monkeypatch.setattr(chat_windows, "STRETCH_TURNS", stretch)
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == expected(rows)


@pytest.mark.parametrize("stretch", [1024, 16])
def test_windows_keep_their_budget_and_repeat_the_latest_turns(spark, rows, monkeypatch, stretch):
    monkeypatch.setattr(chat_windows, "STRETCH_TURNS", stretch)
    found = windows(spark.createDataFrame(rows, TURNS), budget=200, history=60).orderBy("conv_id", "stretch", "window").collect()
    assert all(r.n_tokens <= 200 for r in found if r.conv_id != 5)
    first, *later = [r for r in found if r.conv_id == 1]
    everything = [(r[2], r[3]) for r in rows if r[0] == 1]
    assert first.repeated == 0 and len(later) > 5
    seen = first.n_turns
    for r in later:
        turns = list(parsed_turns(r.text))
        assert turns[0] == everything[0] and r.repeated > 1
        assert turns[1:] == everything[seen - r.repeated + 1 :][: r.n_turns - 1]
        new = [text for role, text in turns[r.repeated :] if role == "assistant"]
        assert [r.text[s.start : s.end] for s in r.learned] == new
        seen += r.n_turns - r.repeated
    assert seen == len(everything)


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
