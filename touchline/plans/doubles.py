"""Rows stored twice under different ids: found, dropped, and references moved to the row that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import KEYS, Tables
from ..session import materialize


def doubles(table: DataFrame, key: str) -> DataFrame:
    """``(dropped_id, kept_id)`` for rows equal in every column but ``key``; the lowest id stays.

    NULL equals NULL.  Only values held by several rows leave the aggregate,
    so the join back is against the doubles, not the table.
    """
    values = F.struct(*[c for c in table.columns if c != key]).alias("_values")
    rows = table.select(F.col(key).alias("dropped_id"), values)
    repeated = rows.groupBy("_values").agg(F.min("dropped_id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return rows.join(repeated, "_values").filter(F.col("dropped_id") != F.col("kept_id")).select("dropped_id", "kept_id")


def undouble(db: Tables) -> tuple[Tables, DataFrame]:
    """Drop doubled players and games; transfers of a dropped player pass to the one that stays.

    Returns the new tables and one row per dropped row.
    """
    found, new = [], db
    for name in ("players", "games"):
        key = KEYS[name]
        pairs = doubles(db.get(name), key)
        found.append(pairs.select(F.lit(name).alias("table_name"), "dropped_id", "kept_id"))
    dropped = materialize(found[0].unionByName(found[1]))
    for name in ("players", "games"):
        gone = dropped.filter(F.col("table_name") == name).select(F.col("dropped_id").alias(KEYS[name]))
        new = new.with_table(name, db.get(name).join(gone, KEYS[name], "left_anti"))
    moved = dropped.filter(F.col("table_name") == "players").select(F.col("dropped_id").alias("player_id"), "kept_id")
    transfers = db.transfers.join(moved, "player_id", "left").withColumn("player_id", F.coalesce("kept_id", "player_id"))
    return new.with_table("transfers", transfers.select(db.transfers.columns)), dropped
