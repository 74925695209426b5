"""Drawing the documents that look most like a target collection, by importance resampling.

Texts are lower-cased (A-Z only) and cut into words of digits, letters a-z and
all characters beyond ASCII.  Features are the runs of up to ``max_words``
words; each falls into a bucket by the crc32 of its bytes.  Documents and
target texts are counted by bucket, a bucket's gain is the log ratio of its
smoothed shares, and a document's weight is the sum of its features' gains.
Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their importance.

Words are found by an Aho-Corasick automaton over the distinct words of a
stretch of texts, each bounded by delimiters and carrying its crc and length.
A scan emits these payloads in order; the crc of a longer run follows from
the payloads of its neighbours, so no text is hashed twice.

The driver holds one number per bucket.  Null and empty texts have no feature
and the weight 0.  Repeated rows are scored and drawn as documents of their
own.  A null id has noise of its own, the same for all such rows, and loses
ties.  An empty target or an empty table of documents is smoothed like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_table, small_batches, stored
from touchline.operators.ranking import global_rank

BUCKETS = 10_000
MAX_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
DICTIONARY_BYTES = 1 << 24  # texts whose distinct words share one automaton

PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
CRC_POLYNOMIAL = 0xEDB88320


def zeros_appended(lengths: np.ndarray) -> np.ndarray:
    """For each length the crc32 of every single bit after that many zero bytes: one row of 32 numbers per length."""
    images = np.tile(np.uint32(1) << np.arange(32, dtype=np.uint32), (len(lengths), 1))
    step = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):  # one zero byte is eight shifts
        step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    left = lengths.copy()
    while left.any():
        odd = left & 1 == 1
        images[odd] = applied(step[None], images[odd])
        step = applied(step[None], step[None])[0]
        left >>= 1
    return images


def applied(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The linear map that sends bit i to ``images[..., i]``, on every number of ``values``."""
    out = np.zeros(values.shape, np.uint32)
    for bit in range(32):
        image = images[..., bit] if images.ndim == values.ndim + 1 else images[0, bit]
        out ^= np.where((values >> np.uint32(bit)) & np.uint32(1), image, np.uint32(0)).astype(np.uint32)
    return out


def features(crcs: np.ndarray, lengths: np.ndarray, max_words: int) -> np.ndarray:
    """crc32 of every run of 1 to ``max_words`` words joined by one space, from the crc and length of each word."""
    found, run = [crcs], crcs
    if max_words > 1 and len(crcs) > 1:
        distinct, at = np.unique(lengths, return_inverse=True)
        after_space, after_word = zeros_appended(np.ones(1, np.int64)), zeros_appended(distinct)[at]
        space = np.uint32(zlib.crc32(b" "))
        for size in range(2, max_words + 1):
            if len(crcs) < size:
                break
            spaced = applied(after_space, run[:-1]) ^ space
            run = applied(after_word[size - 1 :], spaced) ^ crcs[size - 1 :]
            found.append(run)
    return np.concatenate(found)


def word_payloads(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Per text the payloads (crc32, and the length above it) of its words in order."""
    dictionary = ahocorasick.Automaton()
    for word in {word for text in texts for word in text.split()}:
        dictionary.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    if not len(dictionary):
        yield from (np.empty(0, np.int64) for _ in texts)
        return
    dictionary.make_automaton()
    for text in texts:
        yield np.fromiter((payload for _, payload in dictionary.iter(f" {text.decode('latin-1')} ")), np.int64)


def bucketed(table: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, buckets) per row of ``table``; the last packs each feature's bucket into four bytes."""

    def scanned(ids: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
        n_words, n_features, packed = [], [], []
        for payloads in word_payloads(texts):
            crcs = features((payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, max_words)
            n_words.append(len(payloads))
            n_features.append(len(crcs))
            packed.append((crcs % np.uint32(buckets)).astype("<u4").tobytes())
        columns = [pa.concat_arrays(ids), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "buckets"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            plain = [(text or "").encode("utf-8", "replace").translate(PLAIN) for text in batch.column("text").to_pylist()]
            ids.append(batch.column("doc_id"))
            texts += plain
            held += sum(map(len, plain))
            if held >= DICTIONARY_BYTES:
                yield scanned(ids, texts)
                ids, texts, held = [], [], 0
        if ids:
            yield scanned(ids, texts)

    return table.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(found: DataFrame, name: str) -> DataFrame:
    """(bucket, ``name``): features of each bucket over all rows; every task sums its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                counted = np.bincount(np.frombuffer(packed, "<u4"), minlength=len(total))
                counted[: len(total)] += total
                total = counted
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, name: total[held]})

    return found.select("buckets").mapInPandas(count, f"bucket long, {name} long").groupBy("bucket").agg(F.sum(name).alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its smoothed share in ``target`` to that in ``docs``, rounded down."""
    known = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    counted = known.join(bucket_counts(docs, "s"), "bucket", "left").join(bucket_counts(target, "t"), "bucket", "left").na.fill(0)
    rows = counted.select("bucket", F.col("s").cast("double"), F.col("t").cast("double")).toPandas().sort_values("bucket")
    s, t = rows["s"].to_numpy(), rows["t"].to_numpy()
    ratio = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(packed: Column, gains: np.ndarray) -> Column:
    """Sum of the gains of a row's features."""

    @F.pandas_udf("long")
    def weigh(batch: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(b, "<u4")].sum()) for b in batch], dtype="int64")

    return weigh(packed)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the seed and the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    max_words: int = MAX_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per row of ``docs``; ``rank`` counts the drawn ones from 1, others have none.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    ``target`` needs a column ``text`` only.
    """
    with small_batches(docs.sparkSession):
        found = stored(bucketed(docs, max_words, buckets), "features")
        wanted = stored(bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), max_words, buckets), "target-features")
    gains = bucket_gains(found, wanted, buckets)
    scored = found.select(
        "doc_id", "n_features", (F.col("n_words") >= least_words).alias("fit"), weighed(F.col("buckets"), gains).alias("weight")
    ).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_features")]
    drawn = found.where(F.col("n_words") >= least_words).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return global_rank(scored, order).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that resembles the benchmark's texts most, with every document's weight and score."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
