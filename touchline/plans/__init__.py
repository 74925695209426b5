"""Analytics, loads and change sets as DataFrame-to-DataFrame functions.

Some queries also have a reference statement in plain SQL, kept beside the
code as ``<query>.sql``; tests run it with DuckDB over the same tables and
compare the answers.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL statement for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Queries that have a reference SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
