"""Scoring text with a Katz backoff model of word pairs.

The probability of a word after another is its Good-Turing discounted share of
what followed there in training; words that never followed share the mass left
over in proportion to their single-word probability.  The weight that hands
down that mass is normalised exactly, so the probabilities after any word add
up to one over the known words and one class for unknown ones.

How the work is spread:

1.  One pass over the text counts single words into a table.
2.  A second pass codes every pair of adjacent words and deals the pairs into
    partitions, packed per chunk of text.  A partition counts its training
    pairs and looks up the pairs of all documents, so counts never travel to
    the text nor text to the counts.
3.  How many pairs were seen once, twice and so on is added up over all
    partitions.  The discounts follow from these sums, so they do not depend on
    how the pairs were dealt.
4.  What the partitions found returns to its chunk, where discounts and handed
    down weights are applied and each document's score is added up.

Pairs are dealt by their first word, or by the second if the first is one of
the ``TOP_WORDS`` most frequent; pairs of two such words are counted in a table
of at most ``TOP_WORDS`` squared cells that every task can hold.  A partition
key is therefore never more frequent than one in ``TOP_WORDS`` tokens, however
skewed the text.  Every task holds the ``NAMED_WORDS`` most frequent words; the
counts of rarer ones are joined to the partitions in which they come second.

Null and empty texts consist of the end token alone.  Repeated rows count
again.  Without training text every score is that of unknown words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import id_remainder, read_table, small_batches, stored

END = b"\n"  # white space, so no word can equal it
TOP_WORDS = 512
NAMED_WORDS = 1 << 18
PARTITION_TOKENS = 1_000_000
CHUNK_BYTES = 4_000_000
DISCOUNTED_COUNTS = 5
FEW = np.arange(1, DISCOUNTED_COUNTS + 1)
UNNAMED = np.uint64(1 << 63)
START = np.uint64(1 << 62)
PACKED = (
    "partition int, chunk long, owners binary, first binary, second binary, rare_words array<long>, learned binary, doc_ids array<long>,"
    " tokens array<int>, known array<int>, base array<double>"
)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split() + [END]


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) & ((1 << 62) - 1)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Katz's factor for each count 0..DISCOUNTED_COUNTS from the number of types seen that often; 1 beyond.

    Where the data are too few for Good-Turing estimates, half a count is taken off.
    """
    seen = np.zeros(DISCOUNTED_COUNTS + 2)
    seen[: len(counts_of_counts)] = counts_of_counts[: DISCOUNTED_COUNTS + 2]
    factors = np.ones(DISCOUNTED_COUNTS + 2)
    kept = (DISCOUNTED_COUNTS + 1) * seen[DISCOUNTED_COUNTS + 1] / seen[1] if seen[1] else 1.0
    for r in range(1, DISCOUNTED_COUNTS + 1):
        turned = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
        factor = (turned - kept) / (1 - kept) if kept < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 0, 1 and so on, as far as ``discounts`` asks."""
    return np.bincount(np.minimum(counts, DISCOUNTED_COUNTS + 2).astype(np.int64), minlength=DISCOUNTED_COUNTS + 3)[:-1]


def mass_left(few: np.ndarray, total: np.ndarray, followed: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Probability that first words leave to pairs never seen.

    ``few`` has, per first word, how many of its pairs were seen 1 to ``DISCOUNTED_COUNTS`` times, ``total`` the sum of all its pairs' counts.
    """
    return 1 - (total - few @ (FEW * (1 - factors[FEW]))) / (followed + 1)


def as_rows(rows: Iterator[dict], schema: str) -> pd.DataFrame:
    """A table with all columns of ``schema``; null where a row lacks one."""
    empty = dict.fromkeys(c.split()[0] for c in schema.split(", "))
    return pd.DataFrame([empty | row for row in rows], columns=list(empty))


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers; bytes of equal weight lie together, so small numbers shrink well."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def packed_steps(rising: np.ndarray) -> bytes:
    """Compressed 64-bit numbers in rising order, kept as small steps."""
    return packed(np.diff(rising.astype(np.uint64), prepend=np.uint64(0)))


def unpacked_steps(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


@dataclass
class WordTable:
    """Single-word counts: totals, and the named words in falling order of count."""

    tokens: int
    types: int
    texts: int
    hashes: np.ndarray
    counts: np.ndarray
    types_by_count: dict[int, int] | None = None  # over all words; without it, the named words are all there are

    def __post_init__(self) -> None:
        self.by_hash = np.argsort(self.hashes)
        self.sorted_hashes = self.hashes[self.by_hash]
        by_count = Counter(self.counts.tolist()) if self.types_by_count is None else self.types_by_count
        seen, types = np.array([*by_count], np.float64), np.array([*by_count.values()], np.float64)
        kinds = np.minimum(seen, DISCOUNTED_COUNTS + 2).astype(np.int64)
        self.factors = discounts(np.bincount(kinds, types, DISCOUNTED_COUNTS + 2))
        self.scale = 1 / max(1, self.tokens)
        known = (self.chances(seen) * types).sum()
        left = max(1 - known, 0.5 / (self.tokens + 1))  # for one class of all unknown words
        self.scale /= known + left
        self.shares, self.unnamed_share = self.chances(self.counts), left / (known + left)

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """Single-word probabilities of words seen so often in training."""
        return counts * self.factors[np.minimum(counts, DISCOUNTED_COUNTS + 1).astype(np.int64)] * self.scale

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of named words; the marked hash of others."""
        if not len(self.hashes):
            return hashes | UNNAMED
        at = np.minimum(np.searchsorted(self.sorted_hashes, hashes), len(self.hashes) - 1)
        return np.where(self.sorted_hashes[at] == hashes, self.by_hash[at].astype(np.uint64), hashes | UNNAMED)

    def trained(self, codes: np.ndarray, rare: pd.DataFrame) -> np.ndarray:
        """Training counts; ``rare`` (word, n) has those of the training words among ``codes`` that are not named."""
        named = codes < UNNAMED
        out = np.zeros(len(codes))
        out[named] = self.counts[codes[named].astype(np.int64)]
        if len(rare):
            rare = rare.sort_values("word")
            words, hashes = rare["word"].to_numpy(np.uint64), codes[~named] ^ UNNAMED
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            out[~named] = np.where(words[at] == hashes, rare["n"].to_numpy(np.float64)[at], 0)
        return out

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Single-word probabilities of words with these training counts; all words without any are one class."""
        return np.where(counts > 0, self.chances(counts), self.unnamed_share)

    def base_logs(self, counts: np.ndarray) -> np.ndarray:
        """Log probabilities under the plain single-word model that adds half a count to each word."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def top_place(self, codes: np.ndarray) -> np.ndarray:
        """Place of a frequent word, or of the start of a text, in the table of frequent pairs; -1 for others."""
        place = np.where(codes < TOP_WORDS, codes, 0).astype(np.int64)
        return np.where(codes == START, TOP_WORDS, np.where(codes < TOP_WORDS, place, -1))

    def followed(self) -> np.ndarray:
        """How many training tokens follow each frequent word and the start of a text."""
        out = np.zeros(TOP_WORDS + 1)
        top = self.counts[:TOP_WORDS]
        out[: len(top)] = top
        out[TOP_WORDS] = self.texts
        return out


def count_words(docs: DataFrame) -> DataFrame:
    """The table of single words: (word, n), word being a hash, over all ``docs`` (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counter.update(text_words(text))
                if len(counter) > 200_000:
                    yield pd.DataFrame({"word": list(map(word_hash, counter)), "n": list(counter.values())})
                    counter.clear()
        yield pd.DataFrame({"word": list(map(word_hash, counter)), "n": list(counter.values())}, dtype="int64")

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_table(words: DataFrame) -> WordTable:
    """Totals and the most frequent words; words of equal count are named together or not at all."""
    by_count = sorted(((r["n"], r["types"]) for r in words.groupBy("n").agg(F.count("*").alias("types")).collect()), reverse=True)
    named, least = 0, 1 << 62
    for n, types in by_count:
        if named + types > NAMED_WORDS:
            break
        named, least = named + types, n
    found = words.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    texts = words.where(F.col("word") == word_hash(END)).agg(F.sum("n")).first()[0] or 0
    return WordTable(sum(n * t for n, t in by_count), sum(t for _, t in by_count), texts,
                     found["word"].to_numpy(np.uint64), found["n"].to_numpy(np.float64), dict(by_count))


def pack_chunk(table: WordTable, partitions: int, chunk: int, rows: list[tuple]) -> Iterator[dict]:
    """One row of pairs per partition that they are dealt to, -1 for pairs of frequent words, and one of totals per document (-2)."""
    seen: dict[bytes, int] = {}
    place, counts = seen.setdefault, []
    tokens: list[int] = []
    for _, _, text in rows:
        words = text_words(text)
        counts.append(len(words))
        tokens += [place(w, len(seen)) for w in words]
    codes = table.codes(np.fromiter(map(word_hash, seen), np.uint64, len(seen)))
    second, sizes = codes[np.array(tokens)], np.array(counts)
    owner = np.repeat(np.arange(len(rows)), sizes)
    first = np.concatenate([[START], second[:-1]])
    first[np.cumsum(sizes)[:-1]] = START
    named = second < UNNAMED
    base = np.bincount(owner[named], table.base_logs(table.counts)[second[named].astype(np.int64)], len(rows))
    learned = np.array([r[1] for r in rows], np.uint8)
    places = table.top_place(first), table.top_place(second)
    frequent = (places[0] >= 0) & (places[1] >= 0)
    mixed = np.where(places[0] < 0, first, second) * np.uint64(0x9E3779B97F4A7C15)
    target = np.where(frequent, -1, ((mixed >> np.uint64(33)) % np.uint64(partitions)).astype(np.int64))
    order = np.lexsort((second, first, target))  # sorted pairs pack best
    for at in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
        rare, place = np.unique(second[at][~named[at]], return_inverse=True)
        codes = second[at]
        codes[~named[at]] = place.astype(np.uint64) | UNNAMED  # small numbers in place of hashes
        yield {"partition": int(target[at[0]]), "chunk": chunk, "owners": packed(2 * owner[at] + learned[owner[at]]),
               "first": packed_steps(first[at]), "second": packed(codes), "rare_words": (rare ^ UNNAMED).astype(np.int64).tolist()}
    yield {"partition": -2, "chunk": chunk, "learned": learned.tobytes(), "doc_ids": [None if pd.isna(r[0]) else int(r[0]) for r in rows],
           "tokens": counts, "known": np.bincount(owner[named], minlength=len(rows)).tolist(), "base": base.tolist()}


def packed_pairs(docs: DataFrame, table: WordTable, partitions: int) -> DataFrame:
    """All word pairs of ``docs`` (doc_id, learned, text), packed per chunk and partition."""
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(batch["doc_id"], batch["learned"], batch["text"], strict=True):
                rows.append(row)
                size += len(row[2] or "")
                if size > CHUNK_BYTES:
                    yield as_rows(pack_chunk(sent.value, partitions, chunk, rows), PACKED)
                    chunk, rows, size = chunk + 1, [], 0
        if rows:
            yield as_rows(pack_chunk(sent.value, partitions, chunk, rows), PACKED)

    return docs.select("doc_id", "learned", "text").mapInPandas(pack, PACKED)


def look_up(table: WordTable, rows: pd.DataFrame, rare: pd.DataFrame) -> Iterator[dict]:
    """Count the training pairs of one partition and look up all its pairs, given the counts of its rare second words.

    Yields per chunk, for the documents that have pairs here (``docs``): sums of
    undiscounted log probabilities, how many pairs were seen 1, 2 and so on
    times (``few``), and the pairs never seen (``waits``) with the first words
    (``heads``) that hand down their weight.  Then (chunk -1) sums for the
    frequent first words and the counts of counts of all pairs.
    """
    marks = [unpacked(o).astype(np.int64) for o in rows["owners"]]
    edges = np.cumsum([0, *map(len, marks)])
    learned = np.concatenate(marks) & 1
    first, second = np.concatenate([*map(unpacked_steps, rows["first"])]), np.concatenate([*map(unpacked, rows["second"])])
    for start, end, words in zip(edges, edges[1:], rows["rare_words"], strict=False):
        part = second[start:end]
        if len(words):
            unnamed = part >= UNNAMED
            part[unnamed] = np.asarray(words, np.int64).astype(np.uint64)[(part[unnamed] ^ UNNAMED).astype(np.int64)] | UNNAMED
    mixed = first * np.uint64(0x9E3779B97F4A7C15) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F) + (first >> np.uint64(29)))
    _, example, kind = np.unique(mixed, return_index=True, return_inverse=True)
    firsts, seconds = first[example], second[example]
    del mixed, first, second  # the pairs' kinds stand for them from here on
    counts = np.bincount(kind, learned, len(example))
    heads, head = np.unique(firsts, return_inverse=True)
    place, total = table.top_place(heads), np.bincount(head, counts, len(heads))
    followed = np.where(place >= 0, table.followed()[place], total)
    trained = table.trained(seconds, rare)
    single, rarely = table.share(trained), seconds >= UNNAMED
    level = np.where(counts <= DISCOUNTED_COUNTS, counts, 0).astype(np.int64)
    few = np.bincount(head * (DISCOUNTED_COUNTS + 1) + level, minlength=len(heads) * (DISCOUNTED_COUNTS + 1)).reshape(len(heads), -1)[:, 1:]
    about = np.column_stack([few, total, np.bincount(head, single * (counts > 0), len(heads))])
    logs = np.log10(np.where(counts > 0, counts / (followed[head] + 1), single))
    base, known = np.where(rarely, table.base_logs(trained), 0), rarely & (trained > 0)
    waiting = (counts == 0) & (followed[head] > 0)  # a first word without training hands down everything
    for chunk, mark, start, end in zip(rows["chunk"], marks, edges, edges[1:], strict=False):
        docs, doc = np.unique(mark >> 1, return_inverse=True)
        pair = kind[start:end]
        waits = waiting[pair]
        asked, asks = np.unique(head[pair[waits]], return_inverse=True)
        seen = np.bincount(doc * (DISCOUNTED_COUNTS + 1) + level[pair], minlength=len(docs) * (DISCOUNTED_COUNTS + 1)).reshape(len(docs), -1)[:, 1:]
        yield {"chunk": chunk, "docs": packed_steps(docs), "sums": np.bincount(doc, logs[pair], len(docs)).astype(np.float32).tobytes(),
               "base": packed(np.bincount(doc, base[pair], len(docs)).view(np.uint64)), "known": packed(np.bincount(doc, known[pair], len(docs))),
               "few": packed(seen.T.ravel()), "waits": packed(doc[waits]), "asks": packed_steps(asks),
               "heads": zstandard.compress(np.column_stack([place[asked], about[asked]]).T.astype(np.float32).tobytes(), 1), "totals": []}
    top = place >= 0
    mass = np.zeros((TOP_WORDS + 1, about.shape[1]))
    mass[place[top]] = about[top]
    yield {"chunk": -1, "totals": [*mass.ravel().tolist(), *counts_of_counts(counts).tolist()]}


FOUND = "chunk long, docs binary, sums binary, base binary, known binary, few binary, waits binary, asks binary, heads binary, totals array<double>"


def add_found(found: pd.DataFrame, factors: np.ndarray, weight_logs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, base score and known words that the partitions found for the ``count`` documents of one chunk."""
    score, base, known = np.zeros(count), np.zeros(count), np.zeros(count, np.int64)
    for row in found.itertuples(index=False):
        docs = unpacked_steps(row.docs).astype(np.int64)
        heads = np.frombuffer(zstandard.decompress(row.heads), np.float32).reshape(DISCOUNTED_COUNTS + 3, -1).astype(np.float64)
        place, few, total, covered = heads[0].astype(np.int64), heads[1:-2].T, heads[-2], heads[-1]
        own = np.log10(mass_left(few, total, total, factors) / np.maximum(1 - covered, 1e-12))
        weights = np.where(place >= 0, weight_logs[place], own)[unpacked_steps(row.asks).astype(np.int64)]
        handed = np.bincount(unpacked(row.waits).astype(np.int64), weights, len(docs))
        seen = unpacked(row.few).astype(np.float64).reshape(DISCOUNTED_COUNTS, -1)
        score[docs] += np.frombuffer(row.sums, np.float32) + np.log10(factors[FEW]) @ seen + handed
        base[docs] += unpacked(row.base).view(np.float64)
        known[docs] += unpacked(row.known).astype(np.int64)
    return score, base, known


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """Training counts of pairs of frequent words: (TOP_WORDS + 1, TOP_WORDS), rows by first word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros((TOP_WORDS + 1) * TOP_WORDS, np.int64)
        for batch in batches:
            for owners, first, second in batch.itertuples(index=False):
                kept = unpacked(owners).astype(np.int64) & 1 > 0
                cells += np.bincount(pair_cells(unpacked_steps(first)[kept], unpacked(second)[kept]), minlength=len(cells))
        found = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": found, "n": cells[found]})

    columns = pairs.where(F.col("partition") == -1).select("owners", "first", "second")
    found = columns.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((TOP_WORDS + 1) * TOP_WORDS)
    out[found["cell"].to_numpy(np.int64)] = found["n"]
    return out.reshape(TOP_WORDS + 1, TOP_WORDS)


def pair_cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where(first == START, TOP_WORDS, first & np.uint64(TOP_WORDS - 1)).astype(np.int64) * TOP_WORDS + second.astype(np.int64)


def frequent_logs(table: WordTable, counts: np.ndarray, mass: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of all pairs of frequent words, and the log weight that each first word hands down.

    ``mass`` has what ``look_up`` found of each frequent first word's other pairs.
    """
    followed = table.followed()
    chance = counts * factors[np.minimum(counts, DISCOUNTED_COUNTS + 1).astype(np.int64)] / (followed[:, None] + 1)
    single = np.zeros(TOP_WORDS)
    single[: min(TOP_WORDS, len(table.shares))] = table.shares[:TOP_WORDS]
    left = mass_left(mass[:, :-2], mass[:, -2], followed, factors) - chance.sum(axis=1)
    covered = mass[:, -1] + ((counts > 0) * single).sum(axis=1)
    weight = np.maximum(left, 1e-12) / np.maximum(1 - covered, 1e-12)
    with np.errstate(divide="ignore"):
        return np.log10(np.where(counts > 0, chance, weight[:, None] * single)).ravel(), np.log10(weight)


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """doc_id, learned, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs`` (doc_id, text).

    The model learns from the rows where ``learned`` is true.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", learned.alias("learned"))
    with small_batches(spark):
        words = stored(count_words(rows.where("learned")), "single-words")
    table = word_table(words)
    partitions = max(1, -(-table.tokens // PARTITION_TOKENS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    with small_batches(spark):
        pairs = stored(packed_pairs(rows, table, partitions), "word-pairs")
    sent = spark.sparkContext.broadcast(table)

    def look(part: pd.DataFrame, rare: pd.DataFrame) -> pd.DataFrame:
        return as_rows(look_up(sent.value, part, rare), FOUND)

    dealt = pairs.where(F.col("partition") >= 0).select("partition", "chunk", "owners", "first", "second", "rare_words")
    rare_seconds = dealt.select(F.col("partition").alias("dealt_to"), F.explode("rare_words").alias("word")).join(words, "word")
    found = stored(dealt.groupBy("partition").cogroup(rare_seconds.groupBy("dealt_to")).applyInPandas(look, FOUND), "pair-scores")
    sums = found.where(F.col("chunk") < 0).select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((TOP_WORDS + 1) * (DISCOUNTED_COUNTS + 2) + DISCOUNTED_COUNTS + 2)
    totals[sums["at"].to_numpy(np.int64)] = sums["n"]
    cells = frequent_pairs(pairs)
    factors = discounts(totals[-(DISCOUNTED_COUNTS + 2) :] + counts_of_counts(cells.ravel()))
    mass = totals[: -(DISCOUNTED_COUNTS + 2)].reshape(TOP_WORDS + 1, -1)
    logs = spark.sparkContext.broadcast((factors, *frequent_logs(table, cells, mass, factors)))

    def add_up(chunks: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        factors, pair_logs, weight_logs = logs.value
        c = chunks.loc[chunks["partition"] == -2].iloc[0]
        count = len(c["tokens"])
        total, more_base, more_known = add_found(parts, factors, weight_logs, count)
        for row in chunks.loc[chunks["partition"] == -1].itertuples(index=False):
            owner = unpacked(row.owners).astype(np.int64) >> 1
            total += np.bincount(owner, pair_logs[pair_cells(unpacked_steps(row.first), unpacked(row.second))], count)
        return pd.DataFrame({
            "doc_id": pd.array(list(c["doc_ids"]), "Int64"), "learned": np.frombuffer(c["learned"], np.uint8) > 0, "n_tokens": c["tokens"],
            "n_known": c["known"] + more_known, "train_tokens": sent.value.tokens, "base_score": c["base"] + more_base, "score": total,
        })

    own = pairs.where(F.col("partition") < 0).drop("rare_words")
    return own.groupBy("chunk").cogroup(found.where(F.col("chunk") >= 0).drop("totals").groupBy("chunk")).applyInPandas(
        add_up, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model that learns from those whose id's crc32 modulo 5 is not 1."""
    found = score(read_table(spark, folder, "documents").select("doc_id", "text"), id_remainder(F.col("doc_id"), 5) != 1)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
