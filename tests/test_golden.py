"""A small hand-built dataset whose answers were worked out by hand.

Clubs, players, games and transfers below are made up for the test.  Game 5
has an unknown away club on purpose; transfer 5 has no player id and copies
the name of player 1.
"""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from touchline import model
from touchline.model import Tables
from touchline.plans import changes, listings, market
from touchline.plans.joins import games_with_clubs


@pytest.fixture(scope="module")
def db(spark):
    d = date.fromisoformat
    comps = [("L1", "league-one", None, None, "England"), ("L2", "league-two", None, None, "Spain")]
    clubs = [
        (1, None, "North FC", 20, 25.0, None, None, None, None, "L1"),
        (2, None, "North United", 30, 27.5, None, None, None, None, "L1"),
        (3, None, "Südstadt", 0, 30.0, None, None, None, None, "L1"),
        (4, None, "Harbour", 25, None, None, None, None, None, "L2"),
        (5, None, "Nomads", 10, 22.0, None, None, None, None, None),
    ]
    players = [
        (1, "Ana Lee", 1, 2024, "Turkey", d("2000-06-30"), None, None, None, 100.0, None),
        (2, "Ana Leeds", 1, 2023, "England", d("2000-07-01"), None, None, None, 300.0, None),
        (3, "Jo Müller", 2, 2024, "Germany", d("1996-02-29"), None, None, None, 800.0, None),
        (4, "Alana Roy", 2, 2020, "England", None, None, None, None, 50.0, None),
        (5, "Sam Free", None, None, None, d("1990-01-01"), None, None, None, None, None),
    ]
    games = [
        (1, 1, 2, 2023, d("2023-08-01"), 2, 0, None, 1000, "L1"),
        (2, 2, 1, 2023, d("2024-01-10"), 3, 1, None, 3000, "L1"),
        (3, 1, 2, 2024, d("2024-08-05"), 1, 1, None, None, "L1"),
        (4, 2, 1, 2024, d("2025-01-12"), None, None, None, None, "L1"),
        (5, 1, 99, 2024, d("2025-02-01"), 5, 0, None, 500, "L1"),
        (6, 2, 1, 2022, d("2022-09-01"), 0, 1, None, None, "L1"),
    ]
    transfers = [
        (1, 1, d("2023-07-01"), "23/24", 2, 1, "North United", "North FC", 100.0, 90.0, "Ana Lee"),
        (2, 2, d("2024-07-01"), "24/25", 3, 1, "Südstadt", "North FC", 500.0, 250.0, "Ana Leeds"),
        (3, 3, d("2024-08-01"), "24/25", 1, 2, "North FC", "North United", 400.0, 700.0, "Jo Müller"),
        (4, 4, None, "99/00", 1, 2, "North FC", "North United", 0.0, None, "Alana Roy"),
        (5, None, d("2022-01-01"), "21/22", 3, 4, "Südstadt", "Harbour", 20.0, None, "Ana Lee"),
    ]
    data = {"competitions": comps, "clubs": clubs, "players": players, "games": games, "transfers": transfers}
    return Tables(**{t: spark.createDataFrame(rows, model.schema(t)) for t, rows in data.items()})


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_games_sorted_by_total_goals(db):
    ranked = listings.list_games(db, sort="home_goals").orderBy("rank")
    assert [r.game_id for r in ranked.collect()] == [2, 3, 1, 6, 4]


def test_club_report_pages_peers(db):
    rows = market.club_report(db, page_size=1).filter("club_id = 1").orderBy("page").collect()
    assert [[q.peer_id for q in r.peers] for r in rows] == [[2], [3]]
    assert len(rows[0].seasons) == 3 and rows[1].seasons == []


def test_spending_rankings(db):
    top = market.top_spenders(db.transfers).orderBy("rank")
    assert _rows(top, "to_club_name", "total_spent", "transfer_count") == [
        ("North FC", 600.0, 2),
        ("North United", 400.0, 1),
        ("Harbour", 20.0, 1),
    ]
    high = market.high_spenders(db.transfers)
    assert {r.to_club_name for r in high.collect()} == {"North FC", "North United"}
    assert high.first().threshold == pytest.approx(68.0)


def test_recent_deals(db):
    deals = market.recent_deals(db).orderBy("rank")
    assert _rows(deals, "transfer_id", "value_diff", "verdict") == [
        (3, 400.0, "Value Deal"),
        (2, -200.0, "Overpaid"),
        (1, 0.0, "Value Deal"),
    ]


def test_capped_season_balance(db):
    got = {r.transfer_season: (r.transfers_in, r.transfers_out, r.spent, r.earned) for r in market.season_balance(db).filter("club_id = 1").collect()}
    assert got == {"99/00": (0, 1, 0.0, 0.0), "24/25": (1, 1, 500.0, 400.0), "23/24": (1, 0, 100.0, 0.0)}


def test_delete_club_cascades(spark, db):
    new, report = changes.delete_clubs(db, spark.createDataFrame([(2,)], "club_id long"))
    assert [r.game_id for r in new.games.collect()] == [5]
    cleared = {r.player_id for r in new.players.filter(F.col("current_club_id").isNull()).collect()}
    assert cleared == {3, 4, 5}
    assert new.transfers.count() == 5
    assert new.transfers.filter("transfer_id = 3").first().to_club_name == "North United"


def test_rekey_rejects_clashes_and_counts_rows_once(spark, db):
    mapping = spark.createDataFrame([(1, 101), (2, 3), (77, 300), (4, 400), (5, 400)], "old_id long, new_id long")
    new, report = changes.rekey_clubs(db, mapping)
    got = {r.old_id: (r.outcome, r.players_changed, r.games_changed, r.transfers_changed) for r in report.collect()}
    assert got == {
        1: ("rekeyed", 2, 6, 4),
        2: ("clash", 0, 0, 0),
        77: ("not_found", 0, 0, 0),
        4: ("clash", 0, 0, 0),
        5: ("clash", 0, 0, 0),
    }
    assert sorted(r.club_id for r in new.clubs.collect()) == [2, 3, 4, 5, 101]
    assert new.games.filter("home_club_id = 1 OR away_club_id = 1").count() == 0
    assert new.transfers.filter("from_club_id = 101 OR to_club_id = 101").count() == 4


def test_rekey_competitions_moves_clubs_and_games(spark, db):
    mapping = spark.createDataFrame([("L1", "L9")], "old_id string, new_id string")
    new, report = changes.rekey(db, "competitions", mapping)
    r = report.first()
    assert (r.outcome, r.clubs_changed, r.games_changed) == ("rekeyed", 3, 6)
    assert new.clubs.filter("competition_id = 'L9'").count() == 3


def test_delete_player_cascades(spark, db):
    edits = spark.createDataFrame([(1, "delete", 1)], "seq long, action string, player_id long")
    new, report, _ = changes.delete_players(db, edits)
    assert sorted(r.transfer_id for r in new.transfers.collect()) == [2, 3, 4, 5]


def test_add_transfer_checks(spark, db):
    # Made-up transfer forms for the test.
    cols = "seq long, action string, transfer_id long, player_id string, player_manual string, from_club_id string, from_club_manual string, to_club_id string, to_club_manual string, transfer_date string, transfer_season string, transfer_fee string"
    forms = [
        (1, "add", None, "3", "Jo", "1", None, "4", None, "2025-07-01", "25/26", "10"),
        (2, "add", None, None, "sam free", None, "North", "4", None, "2025-07-01", "25/26", "10"),
        (3, "add", None, None, "sam free", "1", None, None, "north fc", "2025-07-01", "25/26", "10"),
        (4, "add", None, None, "sam free", "1", None, "4", None, "2025-07-01", "25/26", None),
        (5, "add", None, None, "sam free", "1", None, "4", None, "2025-07-01", "25/26", "-1"),
        (6, "add", None, None, "sam free", "1", None, "4", None, "01/07/2025", "25/26", "5"),
        (7, "add", None, None, "sam free", "1", None, "4", None, "2025-06-29", "25/26", "0"),
        (8, "add", None, None, "sam free", "1", None, "4", None, "2025-06-30", "", "7"),
    ]
    new, out = changes.add_transfers(db, spark.createDataFrame(forms, cols))
    got = {r.seq: (r.outcome, r.reason, r.moved_player) for r in out.collect()}
    assert got[1][1] == "player_conflict"
    assert got[2][1] == "from_club_ambiguous"
    assert got[3][1] == "same_club"
    assert got[4][1] == "missing"
    assert got[5][1] == "bad_fee"
    assert got[6][1] == "bad_date"
    assert got[7] == ("accepted", None, False)
    assert got[8] == ("accepted", None, True)
    assert new.players.filter("player_id = 5").first().current_club_id == 4
    assert sorted(r.transfer_id for r in new.transfers.filter("transfer_id > 5").collect()) == [6, 7]


def _ids(df, key):
    return sorted(r[key] for r in df.select(key).collect())


def test_searches_and_filters(db):
    assert _ids(listings.search_players(db, "MULLER"), "player_id") == [3]
    assert _ids(listings.search_players(db, "north united"), "player_id") == [3, 4]
    assert _ids(listings.filter_players(db.players, min_age=25, max_age="29"), "player_id") == [1, 3]
    assert _ids(listings.filter_players(db.players, country="england", club_id="2"), "player_id") == [4]
    games = games_with_clubs(db)
    assert _ids(listings.filter_games(games, home="north fc", season="2023"), "game_id") == [1]
    assert _ids(listings.filter_games(games, date_from="2024-01-10", date_to="2024-08-05"), "game_id") == [2, 3]
    assert _ids(listings.search_transfers(db.transfers, "LEE"), "transfer_id") == [1, 2, 5]


CLUB_ROWS = "seq long, club_id long, name string, competition_id string, club_code string, squad_size int, average_age double, stadium_name string, stadium_seats int, url string"


def test_insert_clubs_keeps_the_first_valid_row(spark, db):
    # Made-up clubs for the test.
    rows = [(1, 9, "Newton", "L7"), (2, 9, "Newton", "l1"), (3, 9, "Newton B", None), (4, 1, "North", None), (5, 0, "Zero", None), (6, 10, None, None)]
    new, out = changes.insert_clubs(db, spark.createDataFrame([(*r, *[None] * 6) for r in rows], CLUB_ROWS))
    assert dict(_rows(out, "seq", "reason")) == {1: "unknown_competition", 2: None, 3: "duplicate", 4: "duplicate", 5: "missing", 6: "missing"}
    assert _ids(new.clubs, "club_id") == [1, 2, 3, 4, 5, 9] and new.clubs.filter("club_id = 9").first().squad_size == 0


def test_update_clubs_takes_the_last_valid_change(spark, db):
    rows = [(1, 4, "Port", "L2"), (2, 4, "Port Town", None), (3, 4, None, "L2"), (4, 4, "Port City", "L7")]
    new, latest, rejects = changes.update_clubs(db, spark.createDataFrame([(*r, *[None] * 6) for r in rows], CLUB_ROWS))
    club = new.clubs.filter("club_id = 4").first()
    assert (club.name, club.competition_id, club.squad_size) == ("Port Town", None, None) and _ids(latest, "seq") == [2]
    assert dict(_rows(rejects, "seq", "reason")) == {3: "missing", 4: "unknown_competition"}


GAME_ROWS = "seq long, game_id long, home_club_id long, away_club_id long, competition_id string, season int, date date, home_club_goals int, away_club_goals int, stadium string, attendance int"


def test_insert_games_numbers_accepted_rows(spark, db):
    rows = [(1, None, 1, 2, "L1"), (2, None, 1, 77, "L1"), (3, None, None, 2, "zz"), (4, None, 2, None, "l2")]
    new, out = changes.insert_games(db, spark.createDataFrame([(*r, *[None] * 6) for r in rows], GAME_ROWS))
    assert {r.seq: (r.reason, r.game_id) for r in out.collect()} == {1: (None, 7), 2: ("unknown_club", None), 3: ("unknown_competition", None), 4: (None, 8)}
    assert _ids(new.games, "game_id") == [1, 2, 3, 4, 5, 6, 7, 8]


def test_delete_competition_takes_its_games_and_clears_its_clubs(spark, db):
    new, report = changes.delete_competitions(db, spark.createDataFrame([("l1",), ("none",)], "competition_id string"))
    assert _ids(new.competitions, "competition_id") == ["L2"] and new.games.count() == 0
    assert _ids(new.clubs.filter("competition_id IS NULL"), "club_id") == [1, 2, 3, 5] and report.count() == 1 + 6 + 3
