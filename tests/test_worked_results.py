"""Pick lists, labels, report texts, game changes, stored files and JSON against rows worked out by hand; all rows are made up."""

from __future__ import annotations

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from touchline import model
from touchline.model import Tables
from touchline.plans import changes, ingest, joins, listings, market
from touchline.sources import read_tables, write_json, write_tables


def player(i, name, citizenship=None, position=None, sub=None, foot=None):
    return (i, name, None, None, citizenship, None, position, sub, foot, None, None)


@pytest.fixture(scope="module")
def db(spark):
    comps = [("L1", "zeta", None, "domestic_league", "Spain"), ("l1", "Other", None, None, "Peru"), ("C1", "Äpfel", "cup", "cup", None)]
    clubs = [(i, None, name, 0, None, None, None, None, None, comp) for i, name, comp in ((10, "b", "l1"), (9, "B", "C1"), (2, "á", ""), (3, "z", "XX"))]
    players = [
        player(1, "Éva", "Türkiye", "Midfield", "Central", "left"), player(2, "eva", "turkiye", "midfield", "central", ""),
        player(3, "Adam", "", "Midfield", "Attacking", "both"), player(4, "Zed", None, "Attack", "Winger", None),
    ]
    games = [(i, 9, 10, 2020, date(2020, 8, i), 1, 0, "Park", 100, "L1") for i in (1, 2, 3)]
    rows = {"competitions": comps, "clubs": clubs, "players": players, "games": games, "transfers": []}
    return Tables(**{t: spark.createDataFrame(r, model.schema(t)) for t, r in rows.items()})


def tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_player_facets(db):
    found = listings.player_facets(db.players).orderBy("facet", "rank").collect()
    assert [tuple(r) for r in found] == [
        ("country_of_citizenship", "Türkiye", 1), ("foot", "both", 1), ("foot", "left", 2), ("position", "Attack", 1), ("position", "Midfield", 2),
        ("sub_position", "Attacking", 1), ("sub_position", "Central", 2), ("sub_position", "Winger", 3),
    ]


def test_sub_positions_of_one_position_and_of_all(db):
    assert tuples(listings.sub_positions(db.players), "rank", "sub_position") == [(1, "Attacking"), (2, "Central")]
    assert tuples(listings.sub_positions(db.players, None), "rank", "sub_position") == [(1, "Attacking"), (2, "Central"), (3, "Winger")]


def test_entity_directory(db):
    found = {}
    for r in listings.entity_directory(db).orderBy("kind", "rank").collect():
        found.setdefault(r.kind, []).append((r.id, r.country_name))
    assert found == {
        "club": [("2", None), ("9", None), ("10", None), ("3", None)],
        "player": [("3", None), ("1", None), ("2", None), ("4", None)],
        "competition": [("C1", None), ("l1", None), ("L1", None)],
        "competition_by_country": [("C1", None), ("l1", "Peru"), ("L1", "Spain")],
    }


def test_clubs_with_competition_take_the_smallest_id(db):
    found = tuples(joins.clubs_with_competition(db), "club_id", "competition_name", "country_name", "competition_sub_type")
    assert found == [(10, "zeta", "Spain", None), (2, None, None, None), (3, None, None, None), (9, "Äpfel", None, "cup")]


def test_report_texts(spark):
    columns = (
        "club_id long, rank int, transfer_date date, from_club_name string, from_club_id long, to_club_name string, to_club_id long, "
        "transfer_fee double, transfer_market_value double, current_market_value double"
    )
    rows = [(1, 1, date(2020, 1, 5), "", 1, None, 7, 1250000.5, 0.0, -2500.0), (1, 2, None, "Ann FC", 3, "One", 1, None, 1.5, None)]
    assert tuples(market.ledger_display(spark.createDataFrame(rows, columns)), "*") == [
        (1, 1, "2020-01-05", "This Club", "-", "€1,250,000", "-", "€-2,500"), (1, 2, "-", "Ann FC", "One", "Free", "€2", "-"),
    ]


def test_changed_games(spark, db):
    fields = "seq long, game_id long, date date, season int, home_club_goals int, away_club_goals int, stadium string, attendance int, competition_id string"
    rows = [
        (1, 1, date(2021, 1, 1), 2021, 4, 4, "New", 5, "C1"), (2, 1, date(2021, 1, 2), None, None, None, None, None, None),
        (3, 2, date(2020, 8, 2), 2020, 1, 0, "Park", 100, "L1"), (4, 3, None, None, None, None, None, None, "??"), (5, 8, None, None, None, None, None, None, "??"),
    ]
    new, outcomes = changes.update_games(db, spark.createDataFrame(rows, fields))
    assert tuples(outcomes, "seq", "outcome") == [(1, "updated"), (2, "updated"), (3, "unchanged"), (4, "unknown_competition"), (5, "not_found")]
    games = {r.game_id: tuple(r) for r in new.games.collect()}
    assert games[1] == (1, 9, 10, None, date(2021, 1, 2), None, None, None, None, None)
    assert {i: games[i] for i in (2, 3)} == {r.game_id: tuple(r) for r in db.games.where("game_id > 1").collect()}


def test_loaded_games(spark, db):
    columns = ["game_id", "home_club_id", "away_club_id", "season", "date", "home_club_goals", "competition_id"]
    rows = [
        ("3", "9", "10", "2021", "5/1/2021", "2.0", "c1"), ("7", "9", "99", None, None, None, None), ("7", "9", None, None, None, None, None),
        (None, None, None, "x", "2021-02-30", None, None), ("8", "9", "9", None, None, None, "??"),
    ]
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], "seq long, " + ", ".join(f"{c} string" for c in columns))
    res = ingest.load_games(db.games, feed, db.clubs, db.competitions)
    assert tuples(res.decided, "seq", "outcome", "reason") == [
        (1, "accepted", None), (2, "error", "unknown_club"), (3, "accepted", None), (4, "accepted", None), (5, "error", "unknown_competition"),
    ]
    loaded = res.table.where("game_id > 3").select("game_id", "home_club_id", "season", "date", "home_club_goals", "competition_id")
    assert tuples(loaded, "*") == [(10, 9, None, None, None, None), (11, None, None, None, None, None), (9, 9, 2021, date(2021, 1, 5), 2, "c1")]
    raw = {r.seq: json.loads(r.raw) for r in res.rejects.collect()}
    assert raw[2] == {"game_id": "7", "home_club_id": "9", "away_club_id": "99"}


def test_json_keeps_null_fields(spark, tmp_path):
    write_json(spark.createDataFrame([(1, None), (None, "x")], "a long, b string"), str(tmp_path / "out"))
    lines = [json.loads(line) for f in Path(tmp_path / "out").glob("part-*") for line in gzip.decompress(f.read_bytes()).decode().splitlines()]
    assert sorted(lines, key=str) == sorted([{"a": 1, "b": None}, {"a": None, "b": "x"}], key=str)


def test_stored_tables_are_clustered_and_read_back(spark, db, tmp_path):
    many = spark.range(40_000).select(F.pmod(F.col("id") * 7919, F.lit(40_000)).alias("player_id"), F.repeat(F.lit("n"), F.lit(50)).alias("name"))
    players = db.players.limit(0).unionByName(many.repartition(8), allowMissingColumns=True)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tables(db.with_table("players", players), str(tmp_path / "store"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    back = read_tables(spark, str(tmp_path / "store"))
    assert tuples(back.games, "*") == tuples(db.games, "*") and back.players.exceptAll(players).count() == 0 == players.exceptAll(back.players).count()
    spans = []
    for file in Path(tmp_path / "store" / "players.parquet").glob("*.parquet"):
        groups = pq.ParquetFile(file).metadata
        spans += [(s.min, s.max) for i in range(groups.num_row_groups) if (s := groups.row_group(i).column(0).statistics)]
    spans.sort()
    assert len(spans) >= 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))
    asked = listings.lookup_by_key(back.players, spark.createDataFrame([(5,), (5,), (None,), (-1,)], "player_id long"))
    assert [r.player_id for r in asked.collect()] == [5]
    assert "PushedFilters: [In(player_id" in asked._jdf.queryExecution().executedPlan().toString()
