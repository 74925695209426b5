"""The five stored tables: declared schemas, text lengths and references.

Schemas are declared once here and drive cleaning (text is cut to the
declared length), integrity checks and delete cascades.  Lengths travel as
field metadata (``max_length``) and are never enforced by the storage layer.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG, INT, DOUBLE, DATE, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _text(n: int) -> tuple[T.DataType, int]:
    return (T.StringType(), n)


# Column name -> (type, max length or None), in stored column order.
COLUMNS: dict[str, list[tuple[str, T.DataType, int | None]]] = {
    "competitions": [
        ("competition_id", T.StringType(), 10),
        ("competition_name", T.StringType(), 20),
        ("competition_sub_type", T.StringType(), 20),
        ("competition_type", T.StringType(), 20),
        ("country_name", T.StringType(), 10),
    ],
    "clubs": [
        ("club_id", LONG, None),
        ("club_code", T.StringType(), 100),
        ("name", T.StringType(), 255),
        ("squad_size", INT, None),
        ("average_age", DOUBLE, None),
        ("stadium_name", T.StringType(), 255),
        ("stadium_seats", INT, None),
        ("url", T.StringType(), 500),
        ("created_at", TS, None),
        ("competition_id", T.StringType(), 10),
    ],
    "players": [
        ("player_id", LONG, None),
        ("name", T.StringType(), 100),
        ("current_club_id", LONG, None),
        ("last_season", INT, None),
        ("country_of_citizenship", T.StringType(), 50),
        ("date_of_birth", DATE, None),
        ("position", T.StringType(), 50),
        ("sub_position", T.StringType(), 50),
        ("foot", T.StringType(), 10),
        ("market_value", DOUBLE, None),
        ("image_url", T.StringType(), 500),
    ],
    "games": [
        ("game_id", LONG, None),
        ("home_club_id", LONG, None),
        ("away_club_id", LONG, None),
        ("season", INT, None),
        ("date", DATE, None),
        ("home_club_goals", INT, None),
        ("away_club_goals", INT, None),
        ("stadium", T.StringType(), 100),
        ("attendance", INT, None),
        ("competition_id", T.StringType(), 10),
    ],
    "transfers": [
        ("transfer_id", LONG, None),
        ("player_id", LONG, None),
        ("transfer_date", DATE, None),
        ("transfer_season", T.StringType(), 50),
        ("from_club_id", LONG, None),
        ("to_club_id", LONG, None),
        ("from_club_name", T.StringType(), 100),
        ("to_club_name", T.StringType(), 100),
        ("transfer_fee", DOUBLE, None),
        ("market_value_in_eur", DOUBLE, None),
        ("player_name", T.StringType(), 100),
    ],
}

TABLES = ("competitions", "clubs", "players", "games", "transfers")

KEYS = {
    "competitions": "competition_id",
    "clubs": "club_id",
    "players": "player_id",
    "games": "game_id",
    "transfers": "transfer_id",
}

# Columns that must hold a value (enforced by checks, not by the schema).
REQUIRED = {
    "competitions": ["competition_id"],
    "clubs": ["club_id", "name"],
    "players": ["player_id", "name"],
    "games": ["game_id"],
    "transfers": ["transfer_id", "transfer_season", "player_name"],
}


@dataclass(frozen=True)
class Reference:
    """A declared reference from a child column to a parent key."""

    child: str
    column: str
    parent: str
    on_delete: str  # "cascade" or "set_null"


# The eight declared references and what deleting the parent does to the child.
REFERENCES = (
    Reference("clubs", "competition_id", "competitions", "set_null"),
    Reference("players", "current_club_id", "clubs", "set_null"),
    Reference("games", "competition_id", "competitions", "cascade"),
    Reference("games", "home_club_id", "clubs", "cascade"),
    Reference("games", "away_club_id", "clubs", "cascade"),
    Reference("transfers", "player_id", "players", "cascade"),
    Reference("transfers", "from_club_id", "clubs", "set_null"),
    Reference("transfers", "to_club_id", "clubs", "set_null"),
)


def schema(table: str) -> T.StructType:
    """Declared Spark schema, text lengths as ``max_length`` metadata."""
    out = []
    for name, dtype, length in COLUMNS[table]:
        meta = {"max_length": length} if length else {}
        out.append(T.StructField(name, dtype, True, meta))
    return T.StructType(out)


def lengths(table: str) -> dict[str, int]:
    return {name: n for name, _, n in COLUMNS[table] if n}


def column_names(table: str) -> list[str]:
    return [name for name, _, _ in COLUMNS[table]]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([df[name].cast(dtype).alias(name) for name, dtype, _ in COLUMNS[table]])


@dataclass(frozen=True)
class Tables:
    """An immutable bundle of the five stored tables."""

    competitions: DataFrame
    clubs: DataFrame
    players: DataFrame
    games: DataFrame
    transfers: DataFrame

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def with_table(self, table: str, df: DataFrame) -> Tables:
        return replace(self, **{table: df})

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The five stored tables of a data folder holding ``<name>.parquet``."""
    return Tables(**{name: read_table(spark, root, name) for name in TABLES})
