"""Parsing raw text, text rules and ages, checked value by value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from touchline.functions import (
    age_years,
    clean_text,
    parse_date,
    parse_double,
    parse_integer,
    text_contains,
    text_equals,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_integer_truncates_and_rejects_junk(spark):
    values = [" 12.0", "-12.9", "1e3", "1,000", "1d", "nan", "inf", "€5m", "abc", "", None, "\t7\n", "99999999999", "1_000", "+3"]
    got = _one(spark, values, lambda c: parse_integer(c, "int"))
    assert got == [12, -12, 1000, None, None, None, None, None, None, None, None, 7, None, None, 3]


def test_parse_bigint_keeps_all_digits(spark):
    got = _one(spark, ["9007199254740993", "9223372036854775807", "9223372036854775808"], lambda c: parse_integer(c, "bigint"))
    assert got == [9007199254740993, 9223372036854775807, None]


def test_parse_double(spark):
    got = _one(spark, ["1.5", " 2e2 ", ".5", "5.", "nan", "inf", "1e400", "12,5", "x"], parse_double)
    assert got == [1.5, 200.0, 0.5, 5.0, None, None, None, None, None]


def test_parse_date_forms(spark):
    values = ["2020-1-5", "5/1/2020", "2020-01-05 00:00:00", "2020-01-05T12:00", "2021-02-30", "0000-00-00", "20-1-5", " 2020-02-29 ", None, "0000-1-1"]
    got = _one(spark, values, parse_date)
    assert got == [date(2020, 1, 5), date(2020, 1, 5), date(2020, 1, 5), None, None, None, None, date(2020, 2, 29), None, None]


def test_clean_text_strips_unicode_space_and_cuts(spark):
    got = _one(spark, ["  ab  ", "\t\n", "", None, " x ", "abcdef"], lambda c: clean_text(c, 4))
    assert got == ["ab", None, None, None, "x", "abcd"]


def test_text_rules_ignore_case_and_accents_not_space(spark):
    df = spark.createDataFrame([("Jo Müller",), ("Straße",), ("MULLER ",)], "s string")
    eq = [r[0] for r in df.select(text_equals("s", "jo muller")).collect()]
    has = [r[0] for r in df.select(text_contains("s", "strasse")).collect()]
    pct = [r[0] for r in df.select(text_contains("s", "%")).collect()]
    assert eq == [True, False, False]
    assert has == [False, True, False]
    assert pct == [False, False, False]


def test_age_in_completed_years_with_leap_day(spark):
    df = spark.createDataFrame([(date(2000, 2, 29),), (date(2000, 6, 30),), (date(2000, 7, 1),), (None,)], "d date")
    on_feb_28 = [r[0] for r in df.select(age_years("d", "2023-02-28")).collect()]
    on_mar_1 = [r[0] for r in df.select(age_years("d", "2023-03-01")).collect()]
    as_of = [r[0] for r in df.select(age_years("d", "2025-06-30")).collect()]
    assert on_feb_28[0] == 22 and on_mar_1[0] == 23
    assert as_of == [25, 25, 24, None]
