"""Raw CSV exports: read by header or by position, every field as text, in row order.

Exports are UTF-8, comma-separated and double-quoted, with a header row;
quoted fields may hold commas, doubled quotes and newlines.  Reading by
header binds columns by name (absent ones become NULL, extra ones are
ignored); reading by position binds the n-th field to the n-th name of a
layout whatever the header says, and ``\\N`` means NULL.

Row order: a CSV scan has no row index, so each row is tagged with its
file, the start of its file split and ``monotonically_increasing_id``
(increasing inside a split).  The row number is then the row's position in
its split plus the rows of all earlier splits, from a table with one row
per split.  The tagged scan is written once so both uses see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Field order of each export when it is read by position.
LAYOUTS: dict[str, list[str]] = {
    "clubs": [
        "club_id", "club_code", "name", "domestic_competition_id", "total_market_value", "squad_size",
        "average_age", "foreigners_number", "foreigners_percentage", "national_team_players", "stadium_name",
        "stadium_seats", "net_transfer_record", "coach_name", "last_season", "filename", "url",
    ],
    "competitions": [
        "competition_id", "competition_code", "name", "sub_type", "type", "country_id", "country_name",
        "domestic_league_code", "confederation", "url", "is_major_national_league",
    ],
    "players": [
        "player_id", "first_name", "last_name", "name", "last_season", "current_club_id", "player_code",
        "country_of_birth", "city_of_birth", "country_of_citizenship", "date_of_birth", "sub_position",
        "position", "foot", "height_in_cm", "contract_expiration_date", "agent_name", "image_url", "url",
        "current_club_domestic_competition_id", "current_club_name", "market_value_in_eur",
        "highest_market_value_in_eur",
    ],
    "games": [
        "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id",
        "home_club_goals", "away_club_goals", "home_club_position", "away_club_position",
        "home_club_manager_name", "away_club_manager_name", "stadium", "attendance", "referee", "url",
        "home_club_formation", "away_club_formation", "home_club_name", "away_club_name", "aggregate",
        "competition_type",
    ],
    "transfers": [
        "player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id", "from_club_name",
        "to_club_name", "transfer_fee", "market_value_in_eur", "player_name",
    ],
}


def _reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE")
    )


def _tagged(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def with_csv_row_number(tagged: DataFrame, col: str = "seq") -> DataFrame:
    """Number rows 1..n in file order, split order and position inside each split."""
    tagged = materialize(tagged)
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_off"))
    # One row per file split: bounded by the split count, not the rows.
    return (
        tagged.join(F.broadcast(offsets), ["_file", "_block"])
        .withColumn(col, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_file", "_block", "_mid", "_first", "_off")
    )


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Fields bound by header name, as text; absent names are NULL; with the row number as ``seq``.

    ``multiline`` allows quoted newlines; such files cannot be split, so
    turn it off for large exports known to have none.
    """
    raw = _reader(spark, multiline).csv(path)
    present = set(raw.columns)
    tagged = _tagged(raw)
    picked = tagged.select(
        *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in columns],
        "_file",
        "_block",
        "_mid",
    )
    return with_csv_row_number(picked)


def read_csv_by_position(spark: SparkSession, path: str, layout: str | list[str], multiline: bool = True) -> DataFrame:
    """Fields bound by position to a layout's names, as text, ``\\N`` as NULL; with ``seq``."""
    names = LAYOUTS[layout] if isinstance(layout, str) else layout
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    raw = _reader(spark, multiline).option("nullValue", "\\N").option("enforceSchema", "true").schema(schema).csv(path)
    return with_csv_row_number(_tagged(raw))


def feeds_from_csv(spark: SparkSession, paths: dict[str, str], by_position: bool = False) -> dict[str, DataFrame]:
    """The five exports (keys: competitions, clubs, players, games, transfers) as feeds with ``seq``."""
    out = {}
    for table, path in paths.items():
        if by_position:
            out[table] = read_csv_by_position(spark, path, table)
        else:
            out[table] = read_csv_by_header(spark, path, LAYOUTS[table])
    return out
