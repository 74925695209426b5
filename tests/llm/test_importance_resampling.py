"""Importance resampling against a plain computation of features, weights and scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from touchline.llm import importance_resampling
from touchline.llm.importance_resampling import resample

DOCS = "doc_id long, text string, rank string, buckets string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text: str | None, longest: int, modulus: int) -> tuple[int, list[int]]:
    words = WORDS.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % modulus for run in runs]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Alpha", "beta", "ÉCOLE", "漢字", "x1", "nine-ten", "under_score", "q", "long" * 30]
    made = [rng.choice([" ", ", ", "\0"]).join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(80)]
    return [*made, None, "", "?!", made[0], "beta " * 60_000]


@pytest.mark.parametrize(("longest", "modulus", "dictionary"), [(1, 10_000, 1 << 24), (3, 97, 500)])
def test_resampling_matches_plain_computation(spark, texts, monkeypatch, longest, modulus, dictionary):
    monkeypatch.setattr(importance_resampling, "DICTIONARY_BYTES", dictionary)
    target = ["alpha beta beta", None, "x1 école"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[1], None, None)]
    found = resample(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, max_words=longest, buckets=modulus,
    ).collect()
    s, t = Counter(), Counter()
    for row in rows:
        s.update(buckets(row[1], longest, modulus)[1])
    for text in target:
        t.update(buckets(text, longest, modulus)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + modulus) / ((s[b] + 1) * (t.total() + modulus)))) for b in range(modulus)]
    expected, fit = {}, []
    for doc_id, text, *_ in rows:
        n_words, held = buckets(text, longest, modulus)
        noise = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in held)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        expected[doc_id] = [len(held), weight, score, None]
        if n_words >= 20:
            fit.append((-score, doc_id is None, doc_id))
    for rank, (*_, doc_id) in enumerate(sorted(fit)[: 30 * len(fit) // 100], 1):
        expected[doc_id][3] = rank
    assert {r.doc_id: list(r)[1:] for r in found} == expected


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a " * 30, None, None)], DOCS)
    assert resample(none, one).collect() == []
    assert [r.rank for r in resample(one, none, percent=100).collect()] == [1]
