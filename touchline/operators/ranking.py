"""Ranking and numbering without funnelling a whole table into one task.

``Window.orderBy`` without a partition key runs in a single task.  The
helpers here rank a whole table with a range shuffle instead: rows are
range-partitioned on the full (unique) sort key, sorted inside each
partition, materialised once, and each row's rank is its position in its
partition plus the row count of all earlier partitions.  The table of
partition counts has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Rows in each numbering bucket; the bucket table is kept under this many rows.
MAX_BUCKETS = 1 << 16


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order``; ``order`` must end in a unique key."""
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    # Materialise once so the counts and the rows come from the same partitioning.
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_off") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_off")
    )


def number_in_order(df: DataFrame, order_col: str, out_col: str, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Consecutive numbers 1..k over ``df`` in ascending ``order_col`` (unique, integral).

    Rows are bucketed by ranges of ``order_col``; each bucket is numbered by a
    window partitioned on the bucket, and bucket offsets come from a small
    table of bucket counts (at most ``MAX_BUCKETS`` rows).  ``bounds``, when
    the caller knows a range holding every value, saves a pass to find it.
    """
    if bounds is None:
        found = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
        if found["lo"] is None:
            return df.withColumn(out_col, F.lit(None).cast("long"))
        bounds = (int(found["lo"]), int(found["hi"]))
    lo, hi = bounds
    span = max(1 << 16, (hi - lo) // MAX_BUCKETS + 1)
    bucketed = df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(span)).cast("long"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_off") + within).cast("long"))
        .drop("_bucket", "_off")
    )


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by ``order``, ranked from 1.

    Filtering directly on ``row_number`` lets Spark insert a partial
    per-partition limit before the shuffle, so a hot group sends at most
    ``n`` rows per map task.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= n)
    return ranked


def best_per_group(df: DataFrame, group: list[str], order: list[tuple[Column, str]], columns: list[str]) -> DataFrame:
    """The single first row per group by ``order``, as one aggregate (no sort, no window).

    ``order`` holds ``(expression, "desc" | "asc")`` pairs, NULLs last;
    ascending keys must be numeric.  ``max_by`` over an ordering struct
    combines map-side, so a hot group sends one row per map task.
    """
    fields = []
    for i, (expr, direction) in enumerate(order):
        value = expr if direction == "desc" else -expr
        fields += [expr.isNotNull().alias(f"_p{i}"), value.alias(f"_v{i}")]
    best = df.groupBy(*group).agg(F.max_by(F.struct(*columns), F.struct(*fields)).alias("_best"))
    return best.select(*group, *[F.col("_best")[c].alias(c) for c in columns])


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..k inside each group by ``order`` (which must end in a unique key), with no cap.

    A window partitioned by the group puts a whole group in one task.  Here
    the table is ranked globally on ``group + order`` with a range shuffle
    (so a huge group spans many partitions), and each row's rank is its
    global position minus its group's first position, taken from a
    map-side-combined ``min`` per group.
    """
    ranked = global_rank(df, [F.col(g).asc_nulls_first() for g in group] + order, "_g")
    first = ranked.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return (
        ranked.join(first, group)
        .withColumn(rank_col, F.col("_g") - F.col("_g0") + 1)
        .drop("_g", "_g0")
    )
