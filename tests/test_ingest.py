"""Loading raw exports: skips, first-wins keys, id repair, reference errors and reports.

Feed rows below are made up for the test; every value is text, as in a raw export.
"""

from __future__ import annotations

from touchline import model
from touchline.model import Tables
from touchline.plans import ingest


def _feed_in_order(spark, columns, rows):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, " + ", ".join(f"{c} string" for c in columns))


def _empty(spark, table):
    return spark.createDataFrame([], model.schema(table))


def test_player_ids_are_repaired_in_feed_order(spark):
    feed = _feed_in_order(
        spark,
        ["player_id", "name", "current_club_id", "market_value_in_eur"],
        [("5", "A", None, "9"), ("5", "B", None, ""), (None, "C", None, "x"), ("6", "D", None, "1e3"), ("3", None, None, None)],
    )
    res = ingest.load_players(_empty(spark, "players"), feed, _empty(spark, "clubs"))
    got = {r["name"]: (r["player_id"], r["market_value"]) for r in res.table.collect()}
    assert got == {"A": (5, 9.0), "B": (7, None), "C": (8, None), "D": (6, 1000.0)}
    assert [(r["seq"], r["outcome"]) for r in res.rejects.collect()] == [(5, "skipped")]


def test_clubs_first_row_wins_and_competition_is_checked(spark):
    comps = spark.createDataFrame([("GB1", "Premier", None, "domestic_league", "England")], model.schema("competitions"))
    feed = _feed_in_order(
        spark,
        ["club_id", "name", "domestic_competition_id", "squad_size"],
        [("1", "One", "gb1", ""), ("2", "Two", "XX9", "20"), ("1", "Again", None, "3"), ("2", "Two b", None, "1"), ("3", " ", None, None), ("12.0", "Twelve", None, "1,000")],
    )
    res = ingest.load_clubs(_empty(spark, "clubs"), feed, comps)
    fate = {r["seq"]: (r["outcome"], r["reason"]) for r in res.decided.collect()}
    assert fate == {
        1: ("accepted", None),
        2: ("error", "unknown_competition"),
        3: ("skipped", "duplicate"),
        4: ("accepted", None),
        5: ("skipped", "missing"),
        6: ("accepted", None),
    }
    rows = {r["club_id"]: (r["name"], r["squad_size"]) for r in res.table.collect()}
    assert rows == {1: ("One", 0), 2: ("Two b", 1), 12: ("Twelve", 0)}


def test_transfers_skip_error_and_number_in_order(spark):
    players = spark.createDataFrame([(1, "Ann", None, None, None, None, None, None, None, None, None)], model.schema("players"))
    clubs = spark.createDataFrame([(10, None, "Ten", 0, None, None, None, None, None, None)], model.schema("clubs"))
    stored = spark.createDataFrame(
        [(40, 1, None, "20/21", None, None, None, None, None, None, "Ann")], model.schema("transfers")
    )
    cols = ["player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id", "player_name", "transfer_fee"]
    feed = _feed_in_order(
        spark,
        cols,
        [
            ("1", "2020-1-5", "19/20", "10", None, "Ann", "1e3"),
            ("2", None, "19/20", None, None, "Bob", None),
            ("1", None, None, None, None, "Ann", None),
            (None, "5/1/2020", "19/20", "10", "11", "X", None),
            ("1", "2021-02-30", "20/21", "10", "10", "Ann", "-5"),
            ("1", "2020-1-5", "19/20", "10", None, "Ann", "1e3"),
        ],
    )
    res = ingest.load_transfers(stored, feed, players, clubs)
    fate = {r["seq"]: (r["outcome"], r["reason"]) for r in res.decided.collect()}
    assert fate[2] == ("error", "unknown_player") and fate[3] == ("skipped", "missing") and fate[4] == ("error", "unknown_club")
    new = {r["transfer_id"]: (r["transfer_date"], r["transfer_fee"]) for r in res.table.filter("transfer_id > 40").collect()}
    assert sorted(new) == [41, 42, 43]
    assert new[41][1] == 1000.0 and new[42] == (None, -5.0) and new[43][1] == 1000.0


def test_checked_load_reports_and_rejected_player_transfers(spark):
    comps = _empty(spark, "competitions")
    db = Tables(comps, _empty(spark, "clubs"), _empty(spark, "players"), _empty(spark, "games"), _empty(spark, "transfers"))
    feeds = {
        "competitions": _feed_in_order(spark, ["competition_id", "name"], [("L1", "League"), ("", "Blank")]),
        "clubs": _feed_in_order(spark, ["club_id", "name", "domestic_competition_id"], [("1", "One", "L1"), ("2", "Two", "L9")]),
        "players": _feed_in_order(spark, ["player_id", "name", "current_club_id"], [("7", "Ann", "1"), ("8", "Bob", "2")]),
        "games": _feed_in_order(spark, ["game_id", "home_club_id", "away_club_id"], [("1", "1", "1"), (None, "1", "2")]),
        "transfers": _feed_in_order(
            spark, ["player_id", "transfer_season", "player_name", "to_club_id"], [("7", "20/21", "Ann", "1"), ("8", "20/21", "Bob", None)]
        ),
    }
    tables, rejects, results = ingest.load_checked(db, feeds)
    report = {r["table_name"]: (r["inserted"], r["skipped"], r["errors"], r["next_id"]) for r in ingest.load_report(results).collect()}
    assert report == {
        "competitions": (1, 1, 0, None),
        "clubs": (1, 0, 1, 2),
        "players": (1, 0, 1, 8),
        "games": (1, 0, 1, 2),
        "transfers": (1, 0, 1, 2),
    }
    assert rejects.count() == 5


def test_integrity_audit_finds_orphans(spark):
    d = model.schema
    db = Tables(
        spark.createDataFrame([("gb1", None, None, None, None)], d("competitions")),
        spark.createDataFrame([(1, None, "One", 0, None, None, None, None, None, "GB1"), (2, None, "Two", 0, None, None, None, None, None, "")], d("clubs")),
        spark.createDataFrame([(5, "P", 99, None, None, None, None, None, None, None, None)], d("players")),
        spark.createDataFrame([(3, 1, 98, None, None, None, None, None, None, None)], d("games")),
        spark.createDataFrame([(4, 77, None, "x", 1, None, None, None, None, None, "P")], d("transfers")),
    )
    got = {(r["child_table"], r["child_column"], r["child_id"], r["missing_value"]) for r in ingest.integrity_audit(db).collect()}
    assert got == {
        ("clubs", "competition_id", 2, ""),
        ("players", "current_club_id", 5, "99"),
        ("games", "away_club_id", 3, "98"),
        ("transfers", "player_id", 4, "77"),
    }


def test_bulk_load_keeps_first_rows_and_can_zero_blank_numbers(spark):
    db = Tables(*[_empty(spark, t) for t in model.TABLES])
    feeds = {
        "competitions": _feed_in_order(spark, ["competition_id", "name"], [("L1", "League"), ("L1", "Again")]),
        "clubs": _feed_in_order(spark, ["club_id", "name", "squad_size"], [("1", "One", ""), ("1", "Dup", "3")]),
        "players": _feed_in_order(
            spark, ["player_id", "name", "country_of_citizenship", "market_value_in_eur"], [(None, "Ann", "turkey", ""), ("4", "Bob", "Turkey", "5")]
        ),
        "games": _feed_in_order(spark, ["game_id", "home_club_id", "away_club_id"], [("9", "1", "99")]),
        "transfers": _feed_in_order(spark, ["player_id", "transfer_season", "player_name"], [("4", "20/21", "Bob"), ("4", "20/21", "Bob")]),
    }
    plain, report = ingest.load_bulk(db, feeds)
    zeroed, _ = ingest.load_bulk(db, feeds, blank_as_zero=True)
    assert {r["table_name"]: r["loaded"] for r in report.collect()} == {
        "competitions": 1, "clubs": 1, "players": 2, "games": 1, "transfers": 2,
    }
    players = {r["name"]: (r["player_id"], r["country_of_citizenship"], r["market_value"]) for r in plain.players.collect()}
    assert players == {"Ann": (5, "Türkiye", None), "Bob": (4, "Türkiye", 5.0)}
    assert zeroed.players.filter("name = 'Ann'").first()["market_value"] == 0.0
    assert plain.games.first()["away_club_id"] == 99
    assert sorted(r["transfer_id"] for r in plain.transfers.collect()) == [1, 2]
