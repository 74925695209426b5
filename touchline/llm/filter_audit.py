"""How five quality filters interact: what each removes alone, in every order, and what that costs in good and toxic documents.

Words are counted on a sparse document-term matrix.  Tasks cut texts into
words and build compressed sparse rows in shards, numbered by a vocabulary of
each shard; the vocabularies meet in one global dictionary, and the shards are
renumbered by it.  A row's sum is its document's number of words and its number
of entries that of distinct words.  The other three filters are flags that
travel with the rows.

A document fails filter

* A with fewer than 50 words,
* B if under 65% of its words are distinct,
* C if over 5% of its characters are A-Z,
* D if it holds any of ``#$%&*|``,
* E if a document with a smaller id has the same text.

Documents are counted by part, failed filters and labels, and only these
counts are spread over the 120 orders of the filters.

Null texts count as empty, null sources as the part ``''``.  Repeated rows are
documents of their own; equal texts with equal ids are copies of a smaller id
only.  A null id is never smaller and is no copy.  Documents without a label
are neither good nor toxic; of several labels for one id any 1 counts.  Without
documents there is no part and no row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from touchline.llm.common import UPPER, read_table, small_batches, stored

FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
SHARD_WORDS = 1 << 21  # words of a shard before it is closed
SALTS = 16


def term_shards(docs: DataFrame) -> DataFrame:
    """The document-term matrix of ``docs`` in shards, with terms numbered per shard.

    Every column but ``text`` is kept in ``rows``, one entry for each matrix
    row.  ``starts`` holds where each row begins in ``terms`` and ``counts``.
    """
    def shard(number: int, rows: list[pa.RecordBatch], starts: list[int], terms: list, counts: list, vocabulary: dict) -> pa.RecordBatch:
        entries = pa.concat_arrays([pa.StructArray.from_arrays(batch.columns, names=batch.schema.names) for batch in rows])

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()), one(entries), one(pa.array(starts, pa.int32())),
                one(pa.array(np.fromiter(terms, np.int32, len(terms)))), one(pa.array(np.fromiter(counts, np.int32, len(counts)))),
                one(pa.array([w.decode("utf-8", "replace") for w in vocabulary], pa.string())),
            ],
            names=["shard", "rows", "starts", "terms", "counts", "vocabulary"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows, starts, terms, counts, vocabulary = 0, 0, [], [0], [], [], {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = Counter((text or "").encode("utf-8", "replace").split())
                terms += [vocabulary.setdefault(word, len(vocabulary)) for word in found]
                counts += found.values()
                held += found.total()
                starts.append(len(terms))
            rows.append(batch.drop_columns(["text"]))
            if held >= SHARD_WORDS:
                yield shard(number, rows, starts, terms, counts, vocabulary)
                number, held, rows, starts, terms, counts, vocabulary = number + 1, 0, [], [0], [], [], {}
        if rows:
            yield shard(number, rows, starts, terms, counts, vocabulary)

    matrix = StructType.fromDDL("shard long, starts array<int>, terms array<int>, counts array<int>, vocabulary array<string>")
    rows = StructField("rows", ArrayType(StructType([f for f in docs.schema.fields if f.name != "text"])))
    return docs.mapInArrow(build, StructType([matrix["shard"], rows, *matrix.fields[1:]]))


def document_term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``docs`` in shards (rows, starts, terms, counts) and its dictionary (word, term).

    Terms are 64-bit numbers that mean the same word in every shard.
    """
    with small_batches(docs.sparkSession):
        shards = stored(term_shards(docs), "term-shards")
    local = shards.select("shard", F.posexplode("vocabulary").alias("place", "word"))
    dictionary = stored(local.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "dictionary")
    numbered = local.join(dictionary, "word").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("known"))

    @F.pandas_udf("array<long>")
    def renumber(terms: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([numbers[np.asarray(row, np.int64)] if len(row) else row for row, numbers in zip(terms, known, strict=True)])

    known = F.coalesce(F.col("known.term"), F.array().cast("array<long>"))
    matrix = shards.drop("vocabulary").join(numbered, "shard", "left").withColumn("terms", renumber("terms", known)).drop("known", "shard")
    return matrix, dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each row of the matrix with its number of words (row sum) and of distinct words (entries)."""

    @F.pandas_udf("array<struct<n_words: long, n_distinct: long>>")
    def totals(starts: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for start, count in zip(starts, counts, strict=True):
            running = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
            out.append([{"n_words": int(n), "n_distinct": int(d)} for n, d in zip(np.diff(running[start]), np.diff(start), strict=True)])
        return pd.Series(out)

    each = F.explode(F.arrays_zip("rows", totals("starts", "counts").alias("totals")))
    return matrix.select(each.alias("row")).select("row.rows.*", "row.totals.*")


def character_flags(text: Column) -> Column:
    """Whether the text fails C and D; counted on UTF-8 bytes, where A-Z and the symbols are one byte each."""

    @F.pandas_udf("struct<c: boolean, d: boolean>")
    def flags(batch: pd.Series) -> pd.DataFrame:
        out = []
        for text in batch:
            data = (text or "").encode("utf-8", "replace")
            capitals = len(data) - len(data.translate(None, UPPER.encode()))
            out.append((100 * capitals > 5 * len(text or ""), len(data.translate(None, SYMBOLS.encode())) < len(data)))
        return pd.DataFrame(out, columns=["c", "d"])

    return flags(text)


def with_copies(rows: DataFrame) -> DataFrame:
    """Adds ``copy``: a smaller id has the same digest.  The first ids of repeated digests are salted, so a text of any number of copies spreads over tasks."""
    repeated = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = repeated.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts, ["digest", "salt"], "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per row of ``docs``; bit i of ``failed`` is set if the row fails filter ``FILTERS[i]``."""
    text = F.coalesce("text", F.lit(""))
    flagged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))
    with small_batches(docs.sparkSession):
        flags = flagged.withColumn("flags", character_flags(F.col("text"))).select("doc_id", "part", "digest", "flags.c", "flags.d", "text")
        matrix, _ = document_term_matrix(flags)
    rows = with_copies(stored(row_totals(matrix), "document-rows"))
    fails = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"), F.col("c"), F.col("d"), F.col("copy")]
    return rows.select("doc_id", "part", sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)).alias("failed"))


def orders() -> Column:
    """One row for each order of the filters and each step: (filter_order, step, own, before), the last two as bits of ``failed``."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        bits = [1 << FILTERS.index(letter) for letter in order]
        steps += [f"struct('{order}', {i + 1}, {bits[i]}, {sum(bits[:i])})" for i in range(len(order))]
    return F.expr(f"inline(array({', '.join(steps)}))").alias("filter_order", "step", "own", "before")


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order and step of the documents that ``failed`` describes."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    own, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def documents(count: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(count)).otherwise(0))

    steps = counted.select("*", orders()).groupBy("part", "filter_order", "step", "own").agg(
        documents("n", ~own & ~earlier).alias("kept"), documents("n", own & ~earlier).alias("removed"),
        documents("n", own & earlier).alias("redundant"), documents("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        documents("good", own & ~earlier).alias("good_lost"), documents("toxic", own & ~earlier).alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of the five filters removes from the documents, by source, in all 120 orders."""
    return interactions(failed_filters(read_table(spark, folder, "documents")), read_table(spark, folder, "labels"))
