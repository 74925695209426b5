"""Exports kept as CSV texts: quoting, binding by position or header, and the tables they load."""

from __future__ import annotations

import csv
import io

from touchline import model
from touchline.model import Tables
from touchline.plans import doubles, ingest
from touchline.sources import LAYOUTS, feeds_from_texts

FILES = "file_id long, export string, by_header boolean, content string"


def _text(header, rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([header, *rows])
    return out.getvalue()


def _empty(spark):
    return {t: spark.createDataFrame([], model.schema(t)) for t in model.TABLES}


def test_fields_survive_quoting(spark):
    # Made-up field values with every special character, and one long quoted text.
    odd = ["a,b", 'say "hi"', "two\nlines", "", '"', "x" * 50_000 + ",\n", " pad ", '""', ",", "é"]
    rows = [odd, ["1"] * 10, odd[::-1]]
    files = spark.createDataFrame([(7, "transfers", False, _text(["any"] * 10, rows))], FILES)
    got = feeds_from_texts(files)["transfers"].orderBy("seq").drop("seq").collect()
    assert [list(r) for r in got] == rows


def test_binding_order_ids_and_required_text(spark):
    layout = LAYOUTS["players"]
    by_place = [["5", *[""] * 2, "Ann", *[""] * (len(layout) - 4)], ["", "", "", "Bo", *[""] * (len(layout) - 4)]]
    by_name = [["Cy", "turkey", "5"], ["", "Spain", "9"]]
    files = spark.createDataFrame(
        [
            (30, "players", True, _text(["name", "country_of_citizenship", "player_id"], [["Di", "TURKEY", "8"]])),
            (20, "players", True, _text(["name", "country_of_citizenship", "player_id"], by_name)),
            (10, "players", False, _text(layout[::-1], by_place)),
            (11, "clubs", True, _text(["source", "club_id", "name"], [["s", "1", " "], ["s", "", "No id"]])),
            (12, "transfers", True, _text(["player_name"], [["Z"], [" "], ["A"]])),
        ],
        FILES,
    )
    new, _ = ingest.load_bulk(Tables(**_empty(spark)), feeds_from_texts(files))
    players = {r["player_id"]: (r["name"], r["country_of_citizenship"]) for r in new.players.collect()}
    assert players == {5: ("Ann", None), 9: ("", "Spain"), 10: ("Bo", None), 8: ("Di", "Türkiye")}
    assert [(r["club_id"], r["name"], r["squad_size"]) for r in new.clubs.collect()] == [(1, "", 0)]
    transfers = {r["transfer_id"]: (r["player_name"], r["transfer_season"]) for r in new.transfers.collect()}
    assert transfers == {1: ("Z", ""), 2: ("", ""), 3: ("A", "")}


def test_doubles_leave_the_lowest_id_and_take_transfers_along(spark):
    tables = _empty(spark)
    blank = [None] * (len(model.column_names("players")) - 2)
    tables["players"] = spark.createDataFrame([(i, n, *blank) for i, n in [(3, "Ann"), (1, "Ann"), (2, "ann"), (9, "Ann")]], model.schema("players"))
    tables["transfers"] = spark.createDataFrame([(1, 9, *[None] * 9), (2, 2, *[None] * 9), (3, None, *[None] * 9)], model.schema("transfers"))
    new, dropped = doubles.undouble(Tables(**tables))
    assert sorted(tuple(r) for r in dropped.collect()) == [("players", 3, 1), ("players", 9, 1)]
    assert sorted(r["player_id"] for r in new.players.collect()) == [1, 2]
    assert {r["transfer_id"]: r["player_id"] for r in new.transfers.collect()} == {1: 1, 2: 2, 3: None}
    assert doubles.undouble(new)[1].count() == 0
