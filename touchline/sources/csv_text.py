"""Exports kept as whole CSV texts, one file per row, parsed into feeds by column expressions.

A text is a header record and data records, each ended by a newline; fields
are separated by commas, and quoted ones may hold commas, newlines and doubled
quotes.  Every file is parsed in the task that reads it, so many files load in
parallel even though a file with quoted newlines cannot be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import number_in_order
from ..session import materialize
from .csv import LAYOUTS

# Possessive repeats: a long quoted text is passed over in a loop, without backtracking.
RECORD = r'((?:[^"\n]++|"[^"]*+")++)(?:\n|\z)'
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _fields(record: Column) -> Column:
    """The record's fields as text, without outer quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def feeds_from_texts(files: DataFrame) -> dict[str, DataFrame]:
    """The five exports as feeds, from ``files`` (file_id, export, by_header, content).

    Fields bind by position in the export's layout, or, where ``by_header`` is
    true, by the header's names: absent ones are NULL, unknown ones ignored.
    Rows are ordered by ``seq``: by ``file_id``, then by record.
    """
    order = number_in_order(files.select("file_id"), "file_id", "_file")
    numbered = files.join(order, "file_id")
    out = {}
    for export, layout in LAYOUTS.items():
        records = (
            numbered.filter(F.col("export") == export)
            .select("_file", "by_header", F.regexp_extract_all("content", F.lit(RECORD), 1).alias("_records"))
            .withColumn("_header", _fields(F.get("_records", F.lit(0))))
            .select("_file", "by_header", "_header", F.posexplode("_records").alias("_at", "_record"))
            .filter(F.col("_at") > 0)
            .withColumn("_fields", _fields(F.col("_record")))
        )
        # Files in order, and records in order inside each: room for 2^32 records a file.
        seq = F.shiftleft(F.col("_file"), 32) + F.col("_at")
        columns = [
            F.get("_fields", F.when(F.col("by_header"), F.array_position("_header", name).cast("int") - 1).otherwise(F.lit(i))).alias(name)
            for i, name in enumerate(layout)
        ]
        # Written once: filters on the columns would otherwise parse the record again for each test.
        out[export] = materialize(records.select(seq.alias("seq"), *columns))
    return out
