"""Names match whenever the case- and accent-insensitive collation equates them."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from touchline.functions import fold_key, folded, parse_integer, strip_ws
from touchline.sources import io

def test_letters_that_compare_equal_have_one_key(spark):
    """Every character of Unicode's first two planes, also written with separate marks or as several letters."""
    letters = [c for c in map(chr, range(1, 0x20000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    apart = [unicodedata.normalize(form, c) for c in letters for form in ("NFD", "NFKD")]
    pairs = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    table = spark.createDataFrame([(text,) for text in {*letters, *apart, *pairs}], "text string")
    split = table.groupBy(folded("text").alias("same")).agg(F.collect_set(fold_key("text")).alias("keys")).where("size(keys) > 1")
    assert [r["keys"] for r in split.collect()] == []


class People:
    """The two tables that name matching reads, with made-up names."""

    def __init__(self, spark):
        names = [(1, "Nguyễn Trần", 7.0), (2, "Ｊｏｈｎ Smith", 3.0), (3, "Øystein Ødegård", None)]
        self.players = spark.createDataFrame(names, "player_id long, name string, market_value double")
        self.clubs = spark.createDataFrame([(9, "Žalgiris ﬁ")], "club_id long, name string")


def test_numbers_keep_every_digit_and_only_white_space_is_stripped(spark):
    cases = {"9007199254740993.0": 9007199254740993, "0.99999999999999999999": 0, "-1.9": -1, "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
             "9007199254740993e0": 9007199254740993, "0.9007199254740993E16": 9007199254740993, "-00123.987e1": -1239, "1e-400": 0, "0e99999999999": 0,
             "1e99999999999": None, "1e-99999999999": 0, "+92233720368547758070e-1": 2**63 - 1, "9.3e18": None, "1e": None, "e5": None, ".e1": None, "1.2.3": None,
             ".5": 0, "1e3": 1000, ".": None, "": None, "-": None, "000000000000000000000000000000000000000000012": 12, "\u200b7": None, "  7\t": 7}
    table = spark.createDataFrame([(c,) for c in cases], "text string")
    for r in table.select("text", parse_integer("text", "bigint").alias("n"), strip_ws("text").alias("s")).collect():
        assert r.n == cases[r.text], r
        assert r.s == r.text.strip()


def test_only_a_missing_manifest_means_not_committed(spark, tmp_path):
    assert not io.is_committed(spark, str(tmp_path / "nothing"))
    io.commit_tables(spark, str(tmp_path / "out"), {}, {"t": spark.range(2)})
    assert io.is_committed(spark, str(tmp_path / "out"))
