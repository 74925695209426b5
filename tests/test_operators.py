"""Distributed ranking, numbering and containment agree with brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.functions import folded
from touchline.operators import global_rank, number_in_order, top_n


def test_global_rank_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", None, "C", "á"]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, s string, n int").repartition(7)
    ranked = global_rank(df, [folded("s").asc_nulls_first(), F.col("n").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}

    def key(r):
        s = r[1]
        folded_s = None if s is None else s.lower().replace("á", "a")
        return (folded_s is not None, folded_s or "", -r[2], r[0])

    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == expected


def test_number_in_order_is_consecutive(spark):
    seqs = random.Random(3).sample(range(1, 10**7), 300)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r["seq"]: r["n"] for r in number_in_order(df, "seq", "n").collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_top_n_per_group(spark):
    rows = [(g, i) for g in range(3) for i in range(g * 4)]
    df = spark.createDataFrame(rows, "g int, i int")
    got = sorted((r["g"], r["i"], r["rank"]) for r in top_n(df, ["g"], [F.col("i").desc()], 2).collect())
    expected = sorted((g, i, k + 1) for g in range(3) for k, i in enumerate(sorted(range(g * 4), reverse=True)[:2]))
    assert got == expected


def test_rank_within_groups_with_a_hot_group(spark):
    from touchline.operators import rank_within_groups

    rng = random.Random(5)
    rows = [(0 if i % 3 else rng.randint(1, 20), rng.randint(0, 50), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g long, v int, id long").repartition(6)
    got = {r["id"]: r["rank"] for r in rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected
