"""Each query with a reference SQL statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from touchline import change_jobs, jobs
from touchline.plans import reference_sql, reference_sql_names

from .conftest import as_bag, data_dir

TABLES = [
    "competitions",
    "clubs",
    "players",
    "games",
    "transfers",
    "transfer_edits",
    "player_edits",
]


def _job(name):
    return getattr(jobs, name, None) or getattr(change_jobs, name)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected, cols = _duck(folder, reference_sql(name))
    got = _job(name)(spark, folder)
    assert got.columns == cols
    actual = [r.asDict() for r in got.collect()]
    assert len(actual) == len(expected)
    assert as_bag(actual, cols) == as_bag(expected, cols)
