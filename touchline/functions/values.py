"""Parsing raw export text into numbers and dates, and date arithmetic.

Raw exports hold every value as text.  Numbers are decimal text with an
optional exponent; anything else (digit separators, ``nan``, ``inf``,
currency signs, Spark-only suffixes such as ``1d``) is junk and becomes NULL,
as does a value that overflows its type.  Dates are the text before the
first space, read as year-month-day or else day/month/year with a four-digit
year.  Everything here is a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# A plain decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_LIMITS = {"int": 2**31, "bigint": 2**63}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Finite double from decimal text, else NULL."""
    s = strip_ws(c)
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_integer(c: Column | str, kind: str = "int") -> Column:
    """Integer from decimal text, truncated toward zero; NULL on junk or overflow."""
    s = strip_ws(c)
    # Plain decimals are cut at the point as text, so no digit is lost; those with an exponent are read as
    # exact decimals, and only exponents too small for these count as zero.
    plain = r"^([+-]?)0*([0-9]*)(?:\.[0-9]*)?$"
    exact = F.concat(F.regexp_extract(s, plain, 1), F.lit("0"), F.regexp_extract(s, plain, 2)).try_cast("decimal(38,0)")
    number = F.when(s.rlike(NUMBER_PATTERN), F.coalesce(s.try_cast("decimal(38,18)"), F.when(s.try_cast("double") == 0, F.lit(0))))
    whole = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).cast("decimal(38,0)")
    as_dec = F.when(s.rlike(plain) & s.rlike("[0-9]"), exact).otherwise(whole)
    bound = F.lit(str(_LIMITS[kind])).cast("decimal(38,0)")
    return F.when((as_dec >= -bound) & (as_dec < bound), as_dec.cast(kind))


def _calendar(d: Column) -> Column:
    """Keep dates of years 1 to 9999; year 0 is no calendar date."""
    return F.when(F.year(d) >= 1, d)


def parse_date(c: Column | str) -> Column:
    """Date from the text before the first space: y-m-d, else d/m/yyyy."""
    s = F.substring_index(strip_ws(c), " ", 1)
    ymd = F.when(s.rlike(YMD_PATTERN), F.try_to_date(s, "yyyy-M-d"))
    dmy = F.when(s.rlike(DMY_PATTERN), F.try_to_date(s, "d/M/yyyy"))
    return _calendar(F.coalesce(ymd, dmy))


def parse_strict_ymd(c: Column | str) -> Column:
    """Date only when the whole text is year-month-day."""
    s = strip_ws(c)
    return _calendar(F.when(s.rlike(YMD_PATTERN), F.try_to_date(s, "yyyy-M-d")))


def age_years(dob: Column | str, as_of: str) -> Column:
    """Completed years from ``dob`` to ``as_of``; 29 February is reached on 1 March."""
    d = _col(dob)
    ref = F.lit(as_of).cast("date")
    before = (F.month(ref) < F.month(d)) | ((F.month(ref) == F.month(d)) & (F.dayofmonth(ref) < F.dayofmonth(d)))
    return (F.year(ref) - F.year(d) - F.when(before, 1).otherwise(0)).cast("int")


def birth_year(dob: Column | str) -> Column:
    return F.year(_col(dob)).cast("int")


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(c, digits)
