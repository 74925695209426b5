"""Number and date parsing agree with a plain-Python statement of the cleaning rules."""

from __future__ import annotations

import math
import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import parse_date, parse_double, parse_integer

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\r  "

numberish = st.text(alphabet="0123456789+-.eE,_ xnaifd", min_size=0, max_size=12)
padded = st.builds(lambda pad, s, pad2: pad + s + pad2, st.text(alphabet=SPACE, max_size=2), numberish, st.text(alphabet=SPACE, max_size=2))
dateish = st.builds(
    lambda y, m, d, form: form.format(y=y, m=m, d=d),
    st.integers(0, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["{y:04d}-{m}-{d}", "{y:04d}-{m:02d}-{d:02d}", "{d}/{m}/{y:04d}", "{y}-{m}-{d}", "{y:04d}-{m}-{d} 10:00", "{d}/{m}/{y}"]),
)


def _double(s: str):
    t = s.strip(SPACE)
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _int(s: str, bits: int = 32):
    v = _double(s)
    if v is None:
        t = s.strip(SPACE)
        return None if not re.fullmatch(r"[+-]?[0-9]+", t) else _in_range(int(t), bits)
    t = s.strip(SPACE)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return _in_range(int(t), bits)
    return _in_range(math.trunc(v), bits) if abs(v) < 2 ** (bits - 1) else None


def _in_range(v: int, bits: int):
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _date(s: str):
    t = s.strip(SPACE).split(" ")[0]
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if m:
        y, mo, d = (int(x) for x in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if not m:
            return None
        d, mo, y = (int(x) for x in m.groups())
    try:
        return date(y, mo, d)
    except ValueError:
        return None


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(padded, min_size=20, max_size=60))
def test_numbers_follow_the_rules(spark, values):
    assert _run(spark, values, parse_double) == [_double(v) for v in values]
    assert _run(spark, values, lambda c: parse_integer(c, "int")) == [_int(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(dateish, min_size=20, max_size=60))
def test_dates_follow_the_rules(spark, values):
    assert _run(spark, values, parse_date) == [_date(v) for v in values]
