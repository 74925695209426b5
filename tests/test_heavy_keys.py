"""Loads of feeds in which one key fills a third of the rows, and of ids at the end of the number range; feed rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline import model
from touchline.operators import join_facts
from touchline.plans import ingest

HOT, COUNT = 7, 45_000


@pytest.fixture
def no_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.fixture(scope="module")
def feed(spark):
    """A third of the rows has one id, some have none; every tenth has no name."""
    number = F.when(F.col("id") % 3 == 0, F.lit(HOT)).when(F.col("id") % 3 == 1, F.col("id") + 100)
    name = F.when(F.col("id") % 10 != 0, F.concat(F.lit("P"), F.col("id")))
    return spark.range(1, COUNT + 1, numPartitions=8).select(
        F.col("id").alias("seq"), number.cast("string").alias("player_id"), name.alias("name"), F.lit("text " * 20).alias("url")
    )


def test_rows_of_a_heavy_key_stay_spread(spark, feed, no_broadcasts):
    rows = feed.select("seq", F.col("player_id").cast("long").alias("k"))
    facts = spark.createDataFrame([(HOT, "hot"), (101, "one")], "k long, fact string")
    joined = join_facts(rows, facts, "k")
    found = {r["fact"]: r["n"] for r in joined.groupBy("fact").agg(F.count("*").alias("n")).collect()}
    assert found == {"hot": COUNT // 3, "one": 1, None: COUNT - COUNT // 3 - 1}
    tasks = [r["n"] for r in joined.filter(F.col("k") == HOT).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(tasks) >= 8 and max(tasks) < COUNT // 9


def test_players_with_a_heavy_id_are_loaded_in_order(spark, feed, no_broadcasts):
    none = spark.createDataFrame([], model.schema("players"))
    res = ingest.load_players(none, feed, spark.createDataFrame([], model.schema("clubs")))
    loaded = {r["name"]: r["player_id"] for r in res.table.select("name", "player_id").collect()}
    named = [i for i in range(1, COUNT + 1) if i % 10]
    top = max(i + 100 for i in range(1, COUNT + 1) if i % 3 == 1)
    kept = {3} | {i for i in named if i % 3 == 1}
    new = [i for i in named if i not in kept]
    expected = {f"P{i}": HOT if i == 3 else i + 100 for i in kept} | {f"P{i}": top + n for n, i in enumerate(new, 1)}
    assert loaded == expected
    assert res.rejects.count() == COUNT // 10


def test_fates_are_decided_without_the_raw_rows(spark, feed):
    res = ingest.load_players(spark.createDataFrame([], model.schema("players")), feed, spark.createDataFrame([], model.schema("clubs")))
    assert set(res.decided.columns) == {"seq", "player_id", "_orig", "outcome", "reason"}
    assert "StructsToJson" not in res.table._jdf.queryExecution().optimizedPlan().toString()
    lines = res.rejects._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "StructsToJson" in lines[0] and not any("StructsToJson" in line for line in lines[1:])


def test_the_largest_id_does_not_stop_a_load(spark):
    largest = (1 << 63) - 1
    rows = [(1, str(largest), "Last"), (2, "5", "Five"), (3, "5", "Again"), (4, None, "None")]
    feed = spark.createDataFrame(rows, "seq long, player_id string, name string")
    res = ingest.load_players(spark.createDataFrame([], model.schema("players")), feed, spark.createDataFrame([], model.schema("clubs")))
    assert {r["name"]: r["player_id"] for r in res.table.collect()} == {"Last": largest, "Five": 5, "Again": 6, "None": 7}
    assert ingest.load_report({"players": res}).first()["next_id"] is None
