"""Language identification with a byte convolutional network.

Texts are cut into windows of a fixed number of UTF-8 bytes.  Filters of
several widths slide over each window, the strongest response of each filter
is kept (max pooling) and a softmax layer turns the responses into language
probabilities.  A document's probabilities are the mean over all its windows,
weighted by how much text each holds.

The network is fitted in numpy on a bounded sample of labelled text:
``docs_per_language`` documents of each language, ``sample_chars`` characters
of each.  Prediction reads every byte of every text.

Null texts and texts without a letter get the language ``und`` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import id_remainder, read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16


@dataclass
class ByteNetwork:
    """Filter weights per width and byte offset, and the softmax layer over the pooled responses."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, FILTERS): the response of each byte at each offset
    weights: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Filter responses at every position: (windows, positions, FILTERS)."""
        last = windows.shape[1] - width + 1
        total = self.filters[width][0][windows[:, :last]]
        for offset in range(1, width):
            total += self.filters[width][offset][windows[:, offset : offset + last]]
        return total

    def probabilities(self, windows: np.ndarray, block: int = 256) -> np.ndarray:
        """Language probabilities of each window, worked out in blocks that bound memory."""
        tables = {w: byte_pair_tables(f) for w, f in self.filters.items()}
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), block):
            part = windows[start : start + block].astype(np.int32)
            pairs = (part[:, :-1] << 8) | part[:, 1:]
            pooled = [pooled_responses(part, pairs, tables[w], w) for w in WIDTHS]
            out[start : start + block] = softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias)
        return out


def byte_pair_tables(filters: np.ndarray) -> list[np.ndarray]:
    """Responses of two adjacent bytes looked up at once; an odd last byte keeps its own table."""
    tables = [(filters[i][:, None] + filters[i + 1][None]).reshape(65536, -1) for i in range(0, len(filters) - 1, 2)]
    return tables + ([filters[-1]] if len(filters) % 2 else [])


def pooled_responses(part: np.ndarray, pairs: np.ndarray, tables: list[np.ndarray], width: int) -> np.ndarray:
    last = part.shape[1] - width + 1
    total = tables[0].take(pairs[:, :last], axis=0)
    for i, table in enumerate(tables[1:], 1):
        source = pairs if 2 * i + 1 < width else part
        total += table.take(source[:, 2 * i : 2 * i + last], axis=0)
    return total.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text's lower-cased bytes, the last padded with spaces, and the bytes each holds."""
    data = text.lower().encode("utf-8", "replace")
    count = -(-len(data) // WINDOW)
    windows = np.frombuffer(data.ljust(count * WINDOW), np.uint8).reshape(count, WINDOW)
    held = np.full(count, WINDOW, np.float32)
    held[-1] = len(data) - (count - 1) * WINDOW
    return windows, held


def fit(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train by Adam on the cross entropy of single windows; only each filter's strongest position learns."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    cut = [cut_windows(t)[0] for t in texts]
    x = np.concatenate(cut)
    y = np.repeat([names.index(lang) for lang in languages], [len(c) for c in cut])
    net = ByteNetwork(
        names,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    params = [*net.filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            for p, (m, v), g in zip(params, moments, gradients(net, x[rows], y[rows]), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy, in the order filters by width, weights, bias."""
    responses = {w: net.responses(x, w) for w in WIDTHS}
    pooled = np.concatenate([r.max(axis=1) for r in responses.values()], axis=1)
    active = np.maximum(pooled, 0)
    error = softmax(active @ net.weights + net.bias)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.weights.T) * (pooled > 0)
    out, rows, columns = [], np.arange(len(x))[:, None], np.arange(FILTERS)[None]
    for k, width in enumerate(WIDTHS):
        best, grad = responses[width].argmax(axis=1), np.zeros_like(net.filters[width])
        for offset in range(width):
            np.add.at(grad[offset], (x[rows, best + offset], columns), back[:, k * FILTERS : (k + 1) * FILTERS])
        out.append(grad)
    return [*out, active.T @ error, error.sum(axis=0)]


def predict_texts(net: ByteNetwork, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and probability of each whole text."""
    cut = [cut_windows(t) if t and any(map(str.isalpha, t)) else None for t in texts]
    known = [c for c in cut if c is not None]
    if not known:
        return [(UNDETERMINED, 0.0)] * len(texts)
    weighted = net.probabilities(np.concatenate([w for w, _ in known])) * np.concatenate([h for _, h in known])[:, None]
    starts = np.cumsum([0, *[len(h) for _, h in known[:-1]]])
    means = np.add.reduceat(weighted, starts, axis=0)
    means /= means.sum(axis=1, keepdims=True)
    found = iter(zip(means.argmax(axis=1), means.max(axis=1), strict=True))
    return [(UNDETERMINED, 0.0) if c is None else (net.languages[(p := next(found))[0]], min(1.0, float(p[1]))) for c in cut]


def language_of(net: ByteNetwork, text: Column) -> Column:
    """A struct (lang_pred, score) for each text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batch: pd.Series) -> pd.DataFrame:
        rows: list[tuple[str, float]] = []
        for start in range(0, len(batch), 500):
            rows += predict_texts(net, batch.iloc[start : start + 500].tolist())
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)


def labelled_sample(docs: DataFrame, docs_per_language: int = 300, sample_chars: int = 4000) -> tuple[list[str], list[str]]:
    """A bounded sample of text and language: the lowest-hashed documents of each language, a slice of each."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length(F.trim("text")) > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    picked = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    slice_at = F.expr(f"1 + pmod(xxhash64(doc_id, 1), greatest(1, length(text) - {sample_chars}))").cast("int")
    rows = picked.select("doc_id", "lang", F.substring("text", slice_at, F.lit(sample_chars)).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def trained_network(docs: DataFrame) -> ByteNetwork | None:
    """The network fitted on the learning part of ``docs`` (crc32 of the id modulo 4 is not 2); None without labels."""
    texts, languages = labelled_sample(docs.where(id_remainder(F.col("doc_id"), 4) != 2))
    return fit(texts, languages) if texts else None


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and score; all undetermined without a network."""
    found = language_of(net, F.col("text")) if net else F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.withColumn("_language", found).select(
        *docs.columns, F.col("_language.lang_pred").alias("lang_pred"), F.col("_language.score").alias("score")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out")
    found = identify(docs.select("doc_id", "text"), trained_network(docs))
    return found.select("doc_id", held_out, "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.4) -> DataFrame:
    """The documents whose language is determined with at least ``least_score``, columns unchanged."""
    found = identify(docs.select("text", F.struct(*docs.columns).alias("_row")), trained_network(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return kept.select(*[F.col("_row")[c].alias(c) for c in docs.columns])
