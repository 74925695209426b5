"""Reading feeds in row order, writing and re-reading tables and JSON.

Feed order matters (first row wins, ids are handed out in feed order), but a
Parquet scan has no row number.  ``_metadata.row_index`` gives each row's
position inside its file, so a feed's global row number is the row index
plus the row count of all earlier files, taken from a table with one row per
file.  No pass over the data runs on the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import model
from ..model import Tables


def with_row_number(df: DataFrame, col: str = "seq") -> DataFrame:
    """Add the 1-based row number of each row in the table's stored order."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    # One row per file: bounded by the file count, never by the rows.
    return (
        tagged.join(F.broadcast(offsets), "_file")
        .withColumn(col, (F.col("_off") + F.col("_row") + 1).cast("long"))
        .drop("_file", "_row", "_off")
    )


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw export table with its row number as ``seq``."""
    return with_row_number(model.read_table(spark, root, name))


JSON_FILE_ROWS = 20_000


def write_json(df: DataFrame, path: str) -> None:
    """One JSON document per row, every field present, NULL written as null.

    Files are gzipped: field names repeat in every document and would take most
    of the room.  One task reads a gzipped file, so none gets too many rows.
    """
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    writer.option("compression", "gzip").option("maxRecordsPerFile", JSON_FILE_ROWS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_tables(db: Tables, path: str, partition_games: bool = True) -> None:
    """Store the five tables under their declared schemas, clustered by key; games split by season.

    Rows are dealt to files by ranges of the key and sorted, so a reader that
    looks for a few keys skips every file and row group outside their range.
    """
    for name, df in db.items():
        out = model.conform(df, name).to(model.schema(name))
        by_season = name == "games" and partition_games
        order = ["season", model.KEYS[name]] if by_season else [model.KEYS[name]]
        writer = out.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
        if by_season:
            writer = writer.partitionBy("season")
        writer.parquet(model.table_path(path, name))


def read_tables(spark: SparkSession, path: str) -> Tables:
    """Read the five stored tables back under their declared schemas and column order."""
    out = {}
    for name in model.TABLES:
        df = spark.read.schema(model.schema(name)).parquet(model.table_path(path, name))
        out[name] = df.select(model.column_names(name))
    return Tables(**out)


MANIFEST = "_manifest"


def commit_tables(spark: SparkSession, out: str, tables: dict[str, DataFrame], extras: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write a set of tables to a new folder as one unit and return them read back.

    Every table is written first; a manifest naming them is written last and
    is the commit point, so a reader that finds the manifest finds every
    table complete.  Stored tables keep their declared schema; ``extras``
    (rejects, reports) are written as they are.
    """
    written = {}
    for name, df in tables.items():
        if name in model.COLUMNS:
            df = model.conform(df, name).to(model.schema(name))
        df.write.mode("errorifexists").parquet(model.table_path(out, name))
        written[name] = spark.read.parquet(model.table_path(out, name))
    for name, df in (extras or {}).items():
        df.write.mode("errorifexists").parquet(model.table_path(out, name))
        written[name] = spark.read.parquet(model.table_path(out, name))
    names = sorted(written)
    manifest = spark.createDataFrame([(n,) for n in names], "table_name string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out.rstrip('/')}/{MANIFEST}")
    return written


def is_committed(spark: SparkSession, out: str) -> bool:
    """Whether a folder written by :func:`commit_tables` holds a manifest."""
    path = f"{out.rstrip('/')}/{MANIFEST}"
    try:
        return spark.read.json(path).count() > 0
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
