"""Native column expressions: text rules, value parsing, dates and labels."""

from .text import (
    fold_key,
    COLLATION,
    blank_to_null,
    clean_text,
    folded,
    is_blank,
    strip_ws,
    text_contains,
    text_equals,
    text_length,
    text_starts_with,
)
from .values import age_years, birth_year, parse_date, parse_double, parse_integer, parse_strict_ymd, round_half_away

__all__ = [
    "COLLATION",
    "age_years",
    "birth_year",
    "blank_to_null",
    "clean_text",
    "fold_key",
    "folded",
    "is_blank",
    "parse_date",
    "parse_double",
    "parse_integer",
    "parse_strict_ymd",
    "round_half_away",
    "strip_ws",
    "text_contains",
    "text_equals",
    "text_length",
    "text_starts_with",
]
