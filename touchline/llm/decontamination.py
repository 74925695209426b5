"""Benchmark decontamination by greedy string tiling.

A test item leaks into a document when much of its text appears there, in
whatever order.  Word runs that document and item share (seeds) name the
candidates.  For each candidate, Karp-Rabin hashing finds the longest common
run of words not yet covered, marks it in both texts as a tile, and repeats
with ever shorter runs down to ``MIN_TILE`` words.  The share of the item's
words under tiles is its coverage; a document with a coverage of at least
``MIN_COVERAGE`` contains the item.

The test items are handled in blocks of at most ``block_words`` words.  A
block is sent to every task and all documents are compared with it where they
lie, so documents are never shuffled and neither a common passage nor a large
source gathers in one task.  More items mean more blocks, never fewer checks.

Words are cut at white space and ASCII punctuation, A-Z lower-cased, so
punctuation and layout do not hide a match.  Items shorter than ``MIN_TILE`` words match as a whole.
Null and empty texts and items without a word match nothing; repeated items
are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_table

MIN_TILE = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BASE = 1_000_003
LEAKS = "array<struct<item_id:string,coverage:double,tiles:int>>"


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, by doubling: wrapping 64-bit arithmetic."""
    hashes, size, factor, total, total_size = codes.astype(np.uint64) + np.uint64(1), 1, BASE, None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                if total is None:
                    total, total_size = hashes, size
                else:
                    count = len(codes) - total_size - size + 1
                    total = total[:count] * np.uint64(factor) + hashes[total_size : total_size + count]
                    total_size += size
            if total_size == length:
                return total
            hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
            factor, size = factor * factor % (1 << 64), 2 * size


def free_windows(marked: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` words holds no marked word."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[length:] == sums[:-length]


def common_runs(doc: np.ndarray, item: np.ndarray, used: tuple[np.ndarray, np.ndarray], length: int) -> list[tuple[int, int]]:
    """Places (in doc, in item) of the unmarked runs of ``length`` words that hash alike."""
    places = defaultdict(list)
    item_hashes, doc_hashes = window_hashes(item, length), window_hashes(doc, length)
    for at in np.flatnonzero(free_windows(used[1], length)).tolist():
        places[int(item_hashes[at])].append(at)
    if not places:
        return []
    met = np.flatnonzero(free_windows(used[0], length) & np.isin(doc_hashes, np.array(list(places), np.uint64)))
    return [(at, other) for at in met.tolist() for other in places[int(doc_hashes[at])]]


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (position in doc, position in item, length), longest first, none overlapping."""
    used, tiles = (np.zeros(len(doc), bool), np.zeros(len(item), bool)), []
    longest = min(len(doc), len(item))
    while longest >= min_tile:
        low, high, runs = min_tile - 1, longest, []
        while low < high:  # a shared run of some length holds shared runs of every shorter length
            middle = (low + high + 1) // 2
            if found := common_runs(doc, item, used, middle):
                low, runs = middle, found
            else:
                high = middle - 1
        longest = low if runs else 0
        for at, other in runs:
            here, there = slice(at, at + longest), slice(other, other + longest)
            if not used[0][here].any() and not used[1][there].any() and (doc[here] == item[there]).all():
                used[0][here] = used[1][there] = True
                tiles.append((at, other, longest))
    return tiles


class ItemBlock:
    """A block of test items as word codes, with the runs of words that name candidates."""

    def __init__(self, items: list[tuple[str, str]], min_tile: int = MIN_TILE):
        self.min_tile, self.codes, self.items = min_tile, {}, []
        seeds: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = text_words(text)
            if words:
                coded = np.array([self.codes.setdefault(w, len(self.codes)) for w in words], np.int64)
                size = min(min_tile, len(words))
                for h in window_hashes(coded, size).tolist():
                    seeds[size][h].add(len(self.items))
                self.items.append((item_id, coded))
        self.seeds = {size: (np.array(sorted(found), np.uint64), dict(found)) for size, found in seeds.items()}

    def leaks(self, text: str | None, min_coverage: float) -> list[tuple[str, float, int]]:
        """(item_id, coverage, tiles) of every item that the text contains."""
        doc = np.fromiter(map(self.codes.get, text_words(text), repeat(-1)), np.int64)
        shared: dict[int, list[np.ndarray]] = defaultdict(list)
        for size, (hashes, owners) in self.seeds.items():
            at = np.flatnonzero(free_windows(doc < 0, size)) if len(doc) >= size else []
            if len(at):
                found = window_hashes(doc, size)
                nearest = np.minimum(np.searchsorted(hashes, found[at]), len(hashes) - 1)
                for place in at[hashes[nearest] == found[at]]:
                    for owner in owners[int(found[place])]:
                        shared[owner].append(np.arange(place, place + size))
        out = []
        for owner, places in shared.items():
            item_id, item = self.items[owner]
            kept = np.unique(np.concatenate(places))
            if len(kept) < min_coverage * len(item):  # each word of the document covers one word of the item at most
                continue
            # Only words within shared runs can be tiled; a gap keeps separate runs apart.
            breaks = np.flatnonzero(np.diff(kept) > 1) + 1
            runs = np.insert(doc[kept], breaks, -1)
            tiles = tile(runs, item, min(self.min_tile, len(item)))
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= min_coverage:
                out.append((item_id, coverage, len(tiles)))
        return sorted(out)


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, str]]]:
    """The test items (item_id, text) in blocks of at most about ``block_words`` words, one at a time."""
    sized = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // (4 * block_words))
    for k in range(count):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield [(r.item_id, r.text) for r in part.sort("item_id", "text").collect()]


def leaked_items(spark: SparkSession, text: Column, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> Column:
    """The items that each text contains, as an array of (item_id, coverage, tiles)."""

    def against(block: list[tuple[str, str]]) -> Column:
        sent = spark.sparkContext.broadcast(block)

        @F.pandas_udf(LEAKS)
        def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            prepared = ItemBlock(sent.value)
            for batch in batches:
                yield pd.Series([[dict(zip(("item_id", "coverage", "tiles"), x, strict=True)) for x in prepared.leaks(t, min_coverage)] for t in batch])

        return compare(text)

    return reduce(lambda a, b: F.concat(a, b), map(against, item_blocks(items)), F.array().cast(LEAKS))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and test item it contains: doc_id, item_id, coverage and number of tiles."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(leaked_items(spark, F.col("text"), read_table(spark, folder, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.coverage", "leak.tiles")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no test item, columns unchanged."""
    leaks = leaked_items(spark, F.col("text"), read_table(spark, folder, "benchmark"))
    tagged = docs.select("text", F.struct(*docs.columns).alias("_row")).withColumn("_leaks", F.size(leaks))
    return tagged.where(F.col("_leaks") == 0).select(*[F.col("_row")[c].alias(c) for c in docs.columns])
