"""Narrowing a report to requested keys before it joins, groups or ranks anything.

A report over all clubs, players or pairs answers for a few of them when its
source rows are cut down first.  The cut is a semi-join.  Keys that passed
through :func:`requested` are measured: few are sent to the scans, so nothing
but their rows is shuffled; a large batch becomes an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

FEW_KEYS = 1_000_000


def requested(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys``, computed once; marked for broadcasting only if there are at most ``FEW_KEYS``."""
    kept = materialize(keys.distinct())
    return F.broadcast(kept) if kept.count() <= FEW_KEYS else kept


def only_keys(df: DataFrame, keys: DataFrame | None, key: str, column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` (by default ``key``) is among the values of ``keys[key]``; all rows without ``keys``."""
    if keys is None:
        return df
    wanted = keys.select(F.col(key).alias("_wanted"))
    return df.join(wanted, F.col(column or key) == F.col("_wanted"), "left_semi")


def only_pairs(df: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``(club_a, club_b)`` is requested by ``pairs`` (first_id, second_id, in either order)."""
    if pairs is None:
        return df
    wanted = pairs.select(F.least("first_id", "second_id").alias("club_a"), F.greatest("first_id", "second_id").alias("club_b"))
    return df.join(wanted, ["club_a", "club_b"], "left_semi")


HEAVY_ROWS = 10_000
MOST_HEAVY_KEYS = 256


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to ``facts``, which hold one row per ``key``, however unevenly the keys repeat.

    A shuffle join puts all rows of a key into one task.  The most repeated
    keys (at most ``MOST_HEAVY_KEYS``, each on ``HEAVY_ROWS`` rows or more) are
    found first; their few facts are sent to the rows instead, which stay
    where they are.  Rows without a key match nothing and never move.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= HEAVY_ROWS)
    heavy = [r[key] for r in counts.orderBy(F.desc("_n")).limit(MOST_HEAVY_KEYS).collect()]
    joined = rows.filter(F.col(key).isNotNull() & ~F.col(key).isin(heavy)).join(facts, key, "left")
    if heavy:
        few = F.broadcast(facts.filter(F.col(key).isin(heavy)))
        joined = joined.unionByName(rows.filter(F.col(key).isin(heavy)).join(few, key, "left"))
    return joined.unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True)
