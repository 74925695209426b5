"""Filter interactions against a count document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from touchline.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, n_words long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = ["a", "Bc", "DEF", "g#", "é", "漢字", "A", "the", "of", "x\x0by", " "]
    texts = [" ".join(rng.choices(words[: rng.randint(2, 11)] + [f"w{i}" for i in range(rng.choice([0, 90]))], k=rng.randint(0, 120))) for _ in range(60)]
    texts += [None, "", texts[3], texts[3], " \n", "B" * 100_000, " ".join(f"n{i}" for i in range(70))]
    rows = [(i, t, [None, "", "s1", "s2"][i % 4], "clash", -1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], "s1", "clash", -1)]


def failures(docs):
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc_id is not None and first[text] < doc_id,
        ]
        yield doc_id, source or "", {letter for letter, f in zip("ABCDE", fails, strict=True) if f}


@pytest.mark.parametrize("shard_words", [1 << 21, 50])
def test_failed_filters(spark, docs, monkeypatch, shard_words):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", shard_words)
    found = filter_audit.failed_filters(spark.createDataFrame(docs, DOCS)).collect()
    expected = [(i, part, sum(1 << "ABCDE".index(f) for f in fails)) for i, part, fails in failures(docs)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_matrix_names_words_alike_in_all_shards(spark, docs, monkeypatch):
    rows = spark.createDataFrame(docs, DOCS)
    matrix, dictionary = filter_audit.document_term_matrix(rows.select("doc_id", "text"))
    names = {r.term: r.word for r in dictionary.collect()}
    assert len({*names.values()}) == len(names)
    found = Counter()
    for shard in matrix.collect():
        for row, start, end in zip(shard.rows, shard.starts, shard.starts[1:], strict=False):
            found[row.doc_id, frozenset((names[t], n) for t, n in zip(shard.terms[start:end], shard.counts[start:end], strict=True))] += 1
    assert found == Counter((i, frozenset(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")).items())) for i, t, *_ in docs)


def test_interactions_in_every_order(spark, docs):
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 60, 2)] + [(1, 1, 0), (1, 0, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t} - {None}
    failed = filter_audit.failed_filters(spark.createDataFrame(docs, DOCS))
    rows = filter_audit.interactions(failed, spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels], LABELS)).collect()
    found = {(r.part, r.filter_order, r.step): r for r in rows}
    known = list(failures(docs))
    assert len(rows) == len(found) == 600 * len({part for _, part, _ in known})
    removed_in_all = Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            counts = Counter()
            for i, part, fails in known:
                earlier, fell = bool(fails & {*order[: step - 1]}), letter in fails
                counts[part, "kept"] += not earlier and not fell
                counts[part, "redundant"] += earlier and fell
                counts[part, "unique_fails"] += fails == {letter}
                if fell and not earlier:
                    counts.update([(part, "removed")] + [(part, "good_lost")] * (i in good) + [(part, "toxic_lost")] * (i in toxic))
                    removed_in_all[part, letter] += 1
            for part in {p for _, p, _ in known}:
                row = found[part, order, step]
                assert all(row[name] == counts[part, name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"))
    assert all(r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_no_documents(spark):
    failed = filter_audit.failed_filters(spark.createDataFrame([], DOCS))
    assert filter_audit.interactions(failed, spark.createDataFrame([], LABELS)).collect() == []
