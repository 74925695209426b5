"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from touchline.session import build_session


def data_dir(scale: str) -> str:
    """A data folder under the directory named by TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="touchline-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-test-ckpt-"))
    yield session


def normalise(value):
    """A comparable form of one value: floats to 6 significant digits, dates as text."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.6g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.6g}")
    if isinstance(value, (date, datetime)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows, columns):
    """Rows as a sorted list of normalised tuples over ``columns``."""
    out = [tuple(normalise(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
