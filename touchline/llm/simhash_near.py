"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A text's fingerprint is a bitwise majority over the hashes of its word
shingles.  Two fingerprints are linked when they differ in at most three bits.

A fingerprint is cut into two 32-bit segments.  If two fingerprints differ in
three bits or fewer, one of their segments differs in at most one bit: the two
segments are equal, or they are equal once that bit is deleted.  So every
distinct fingerprint is indexed under its whole segments and under each
segment with one bit deleted, and an equality join on those signatures
proposes pairs whose distance is then checked.

Crowded signatures are not joined pair by pair.  Their members are dealt into
blocks, and each pair of blocks is compared in one task that returns only a
spanning set of links, so groups of any size keep their connections without
listing all pairs.

Every fingerprint has 66 signatures, but Spark sizes the table of signatures by
the file of fingerprints and would broadcast it.  The joins therefore ask for a
merge join, which keeps both sides on the executors.

Null texts and texts without a word have the fingerprint zero and are linked
like any other.  Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored
from touchline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CROWDED = 64
BLOCK_SIZE = 2048


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of one text, unsigned."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest, votes, count = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, count, 1 << 15):  # bounds memory for very long texts
        part = words[start : start + (1 << 15) + shingle_words - 1]
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(part[k:] for k in range(shingle_words)), strict=False)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.fromiter((fingerprint_text(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))

    return compute(text)


def signatures(prints: DataFrame) -> DataFrame:
    """Each fingerprint ``fp`` under its deletion variants: (segment, gap, rest, side, fp).

    ``gap`` is the deleted bit (-1: none) and ``side`` the value it had.
    """
    segment = F.explode(F.array(*[F.struct(F.lit(k).alias("segment"), s.alias("whole")) for k, s in enumerate(
        (F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)))
    )]))
    cut = prints.select("fp", segment.alias("_s")).select("fp", "_s.segment", "_s.whole")
    gaps = cut.withColumn("gap", F.explode(F.expr("sequence(-1, 31)")))
    bit = F.expr("CASE WHEN gap < 0 THEN 0L ELSE shiftleft(1L, gap) END")
    return gaps.select(
        "segment", "gap", F.col("whole").bitwiseAND(F.bitwise_not(bit)).alias("rest"),
        (F.col("whole").bitwiseAND(bit) != 0).alias("side"), "fp",
    )


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints at most ``max_bits`` (up to 3) apart."""
    index = signatures(prints)
    key = ["segment", "gap", "rest"]
    sides = index.groupBy(*key).agg(F.count("*").alias("members"), F.count_if("side").alias("ones"))
    met = sides.where((F.col("members") > 1) & ((F.col("gap") < 0) | F.col("ones").between(1, F.col("members") - 1)))
    shared = stored(index.join(met.hint("merge"), key), "signatures")
    few = shared.where(F.col("members") <= CROWDED)
    left, right = few.select(*key, "side", F.col("fp").alias("a")), few.select(*key, F.col("side").alias("other"), F.col("fp").alias("b"))
    meets = F.when(F.col("gap") < 0, F.col("a") < F.col("b")).otherwise(~F.col("side") & F.col("other"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right.hint("merge"), key).where(meets & near).select("a", "b").union(crowded_links(shared, max_bits))


def crowded_links(shared: DataFrame, max_bits: int) -> DataFrame:
    """Spanning links within signatures of more than ``CROWDED`` members, compared block by block."""
    blocks = F.ceil(F.col("members") / BLOCK_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    crowded = shared.where(F.col("members") > CROWDED).withColumn("own", own)
    pairs = crowded.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "segment", "gap", "rest", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["fp"].to_numpy(np.int64), max_bits), columns=["a", "b"])

    return pairs.groupBy("segment", "gap", "rest", "low", "high").applyInPandas(compare, "a long, b long")


def spanning_links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that connect all fingerprints within ``max_bits`` of each other; at most one per fingerprint."""
    values, links, waiting = prints.view(np.uint64), [], np.arange(len(prints))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            node = reached.pop()
            near = np.bitwise_count(values[waiting] ^ values[node]) <= max_bits
            links += [(prints[node], prints[n]) for n in waiting[near]]
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    return np.array(links, np.int64).reshape(-1, 2)


def group_near_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, columns: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``columns``, fp, component and component_id per row of ``docs``.

    ``component`` names the group of near fingerprints, ``component_id`` is the smallest doc_id in it.
    """
    printed = stored(docs.select(*columns, fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    first = stored(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    joined = first.join(groups.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(lowest.hint("merge"), "component").select("fp", "component", "component_id")
    return printed.join(named.hint("merge"), "fp").select(*columns, "fp", "component", "component_id")


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint in hexadecimal and component_id of every document."""
    grouped = group_near_documents(read_table(spark, folder, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; rows without an id stay.

    Rows are told apart by id and text, so unrelated texts under one id all stay.
    """
    known = docs.withColumn("_digest", F.xxhash64("text"))
    grouped = group_near_documents(known.where(F.col("doc_id").isNotNull()), columns=("doc_id", "_digest"))
    kept = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "_digest")).alias("kept")).select("kept.*")
    single = known.join(kept.hint("merge"), ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"])
    return single.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
