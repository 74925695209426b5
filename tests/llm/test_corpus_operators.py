"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchline.llm import (
    backoff_model,
    common,
    components,
    decontamination,
    fingerprints,
    language,
    main_text,
    mixing,
    private_data,
    simhash_near,
    url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and wordless texts, a repeated row, copies, a long text, and columns whose names clash."""
    texts = [None, "", "...  \n", "one", "One two", prose(1, 60), prose(1, 60), prose(2, 20_000), prose(3, 80) + " x", "Ünïcode 漢字 " * 9]
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None, None, None)], DOCS)


def same_columns(before, after):
    assert after.columns == before.columns
    return after.collect()


def test_words_and_counts(docs):
    for r in docs.select("text", common.words(F.col("text")).alias("w"), common.word_count(F.col("text")).alias("n")).collect():
        expected = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert (r.w, r.n) == (expected, len(expected))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 140), 100) | {200: 200, 201: 200}


def test_language_of_held_out_documents(spark):
    found = language.document_languages(spark, data_dir("sf0.01"))
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found.collect())


def test_language_of_odd_texts(spark, docs):
    rows = {r.doc_id: r for r in language.identify(docs, language.trained_network(docs)).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 5)] == ["und", "und", "und", "en"]
    assert language.identify(docs.limit(0), None).collect() == []
    signs = docs.limit(1).select(F.lit(1).alias("doc_id"), F.lit("² ½ ① 12 _").alias("text"))
    assert language.identify(signs, language.trained_network(docs)).first().lang_pred == "und"
    assert {r.doc_id for r in same_columns(docs, language.keep_identified(spark, docs, ""))}.isdisjoint({0, 1, 2})


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    crowd = [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)]
    values = list({*crowd, *(rng.getrandbits(64) for _ in range(200)), 0, 7})
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    links = simhash_near.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    bits = np.array(values, np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 3
    label = np.array(signed)
    while (lower := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = lower
    assert [found.get(v, v) for v in signed] == label.tolist()


def test_crowded_signatures_give_the_same_groups(spark, monkeypatch):
    prints = spark.createDataFrame([(i ^ (i >> 1),) for i in range(90)], "fp long")
    monkeypatch.setattr(simhash_near, "CROWDED", 4)
    monkeypatch.setattr(simhash_near, "BLOCK_SIZE", 8)
    found = components.connected_components(simhash_near.near_links(prints)).collect()
    assert {r.component for r in found} == {0} and len(found) == 90


def test_links_between_fingerprints_are_never_broadcast(spark, capsys):
    prints = common.stored(spark.range(200).select(F.xxhash64("id").alias("fp")), "prints")
    links = simhash_near.near_links(prints)
    links.explain()
    components.connected_components(links).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastExchange" not in plans


def test_near_documents_keep_one_of_each_group(spark, docs):
    groups = {r.doc_id: r for r in simhash_near.group_near_documents(docs).collect()}
    assert [groups[i].component_id for i in (0, 1, 2, 5, 6)] == [0, 0, 2, 5, 5] and groups[0].fp == 0
    kept = [r.doc_id for r in same_columns(docs, simhash_near.keep_one_of_each_group(spark, docs, ""))]
    assert sorted(kept, key=str) == sorted([0, 2, 3, 4, 5, 7, 8, 9, None], key=str)
    assert simhash_near.group_near_documents(docs.limit(0)).collect() == []


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "A b c D e f"
    shingles = ["a b c", "b c d", "c d e", "d e f"]
    hashed = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    expected = sum(1 << b for b in range(64) if 2 * sum(h[0] >> b & 1 for h in hashed) > len(shingles))
    assert simhash_near.fingerprint_text(text) == expected


def test_tiles_cover_reordered_passages(spark):
    item = prose(21, 40).split()
    moved = " ".join([*item[20:], "between", *item[:20]])
    rows = [(1, "start " + moved + " end"), (2, " ".join(item[:20])), (3, prose(22, 300)), (4, None), (5, ""), (6, " ".join(item).upper() + "!")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", None), ("c", ""), ("a2", " ".join(item))], "item_id string, text string")
    found = table.select("doc_id", F.explode(decontamination.leaked_items(spark, F.col("text"), items)).alias("l")).select("doc_id", "l.*").collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [(1, "a", 1.0, 2), (1, "a2", 1.0, 2), (6, "a", 1.0, 1), (6, "a2", 1.0, 1)]
    assert table.select(decontamination.leaked_items(spark, F.col("text"), items.limit(0)).alias("l")).where("size(l) > 0").count() == 0


def test_blocks_of_items_find_what_one_block_finds(spark):
    items = spark.createDataFrame([(str(i), prose(i, 20)) for i in range(30)], "item_id string, text string")
    blocks = list(decontamination.item_blocks(items, 100))
    assert len(blocks) > 3 and sorted(i for b in blocks for i, _ in b) == sorted(str(i) for i in range(30))


def test_targets_and_flow():
    sizes = {"a": 100, "b": 10, None: 50}
    targets = mixing.source_targets(sizes)
    assert targets["b"] == 20 and sum(targets.values()) == pytest.approx(240)
    assert targets["a"] == pytest.approx(220 * 3 / 5) and targets[None] == pytest.approx(220 * 2 / 5)
    assert mixing.cheapest_flow({("a", "b"): 100, ("a",): 50}, {"a": 100, "b": 60}) == {("a", "b"): 110, ("a",): 50}


def test_mixture_meets_targets(docs):
    rows = mixing.mix(docs.drop("size"), F.array("source"), common.word_count(F.col("text"))).collect()
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].source_size == sum(r["size"] for r in own)
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)


def test_backoff_model_counts_and_normalisation(spark):
    train = [(i, prose(i % 5, 30) + " the end of " + prose(i, 5)) for i in range(40)]
    vocabulary = sorted({w for _, t in train for w in t.split()})
    single = [(1000 + i, w) for i, w in enumerate([*vocabulary, "neverseen"])] + [(3000, None), (3001, "")]
    table = spark.createDataFrame([*train, *single], "doc_id long, text string")
    rows = {r.doc_id: r for r in backoff_model.score(table, F.col("doc_id") < 1000).collect()}
    counts = Counter(w for _, t in train for w in [*t.split(), "\n"])
    total, types = sum(counts.values()), len(counts)
    for i, text in single[:20] + single[-3:]:
        tokens = [*(text or "").split(), "\n"]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert rows[i].base_score == pytest.approx(base)
    assert rows[3000].score == rows[3001].score
    assert len(rows) == len(train) + len(single)


def test_scores_do_not_depend_on_how_many_words_tasks_hold(spark, monkeypatch):
    tokens = [f"w{i}" for i in range(1500) for _ in range(3 if i < 600 else 2 if i < 1100 else 1)]
    random.Random(5).shuffle(tokens)
    rows = [(i, " ".join(tokens[i::20])) for i in range(20)] + [(100, "w1 w1200"), (101, "w1 w900"), (102, "w1 neverseen"), (103, "w1300 w1400 w2")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        full = {r.doc_id: r.score for r in backoff_model.score(table, F.col("doc_id") < 100).collect()}
        monkeypatch.setattr(backoff_model, "NAMED_WORDS", 700)
        few = {r.doc_id: r.score for r in backoff_model.score(table, F.col("doc_id") < 100).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == pytest.approx(full, rel=1e-5) and few[101] > few[100]


def katz_scores(train: list[str], texts: list[str]) -> list[float]:
    """The same model worked out pair by pair from plain dictionaries."""
    cut = [[*t.split(), "\n"] for t in train]
    single = Counter(w for t in cut for w in t)
    pairs = Counter(p for t in cut for p in zip(["", *t], t, strict=False))
    followed = Counter()
    for (first, _), n in pairs.items():
        followed[first] += n

    def taken_off(counts: Counter) -> list[float]:
        return backoff_model.discounts(np.array([sum(n == r for n in counts.values()) for r in range(7)])).tolist()

    d1, d2, total = taken_off(single), taken_off(pairs), sum(single.values())
    raw = {w: n * d1[min(n, 6)] / total for w, n in single.items()}
    left = max(1 - sum(raw.values()), 0.5 / (total + 1))
    scale = sum(raw.values()) + left

    def word(w: str) -> float:
        return raw.get(w, left) / scale

    def chance(first: str, w: str) -> float:
        if n := pairs[first, w]:
            return n * d2[min(n, 6)] / (followed[first] + 1)
        after = {s: n for (f, s), n in pairs.items() if f == first}
        spent = sum(n * d2[min(n, 6)] / (followed[first] + 1) for n in after.values())
        return (1 - spent) / (1 - sum(map(word, after))) * word(w)

    return [sum(math.log10(chance(f, w)) for f, w in zip(["", *t.split()], [*t.split(), "\n"], strict=True)) for t in texts]


@pytest.mark.parametrize("partitions", ["4", "32"])
def test_scores_equal_a_plain_model_however_pairs_are_dealt(spark, monkeypatch, partitions):
    pick = random.Random(7)
    texts = [" ".join(f"w{int(pick.paretovariate(0.3)) % 1900}" for _ in range(90)) for _ in range(60)] + ["", "w1 neverseen w2", "neverseen w1"]
    monkeypatch.setattr(backoff_model, "NAMED_WORDS", 600)  # of about 700, so words seen once are left to the joined counts
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.score for r in backoff_model.score(table, F.col("doc_id") < 40).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [found[i] for i in range(len(texts))] == pytest.approx(katz_scores(texts[:40], texts), rel=1e-5)


def test_word_probabilities_after_any_word_add_up_to_one():
    """Chances after one frequent first word, over all known words and one unknown class."""
    hashes = np.arange(1, 301, dtype=np.uint64)
    table = backoff_model.WordTable(3000, 300, 50, hashes, np.sort(np.random.default_rng(1).integers(1, 20, 300))[::-1].astype(float))
    assert table.shares.sum() + table.unnamed_share == pytest.approx(1)
    pairs = np.zeros((backoff_model.TOP_WORDS + 1, backoff_model.TOP_WORDS))
    pairs[0, :8] = [1, 1, 1, 2, 2, 3, 1, 1]
    factors = backoff_model.discounts(backoff_model.counts_of_counts(pairs.ravel()))
    logs, weight = backoff_model.frequent_logs(table, pairs, np.zeros((backoff_model.TOP_WORDS + 1, backoff_model.DISCOUNTED_COUNTS + 2)), factors)
    after = 10 ** logs.reshape(pairs.shape)[0, :300]
    assert after.sum() + 10 ** weight[0] * table.unnamed_share == pytest.approx(1)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def settled_spans(text: str) -> str:
    """The four settled kinds by the plain forms of their formats."""
    formats = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, pattern) in enumerate(formats.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


# Addresses and numbers below are made up for the tests.
PRIVATE = [
    "write a.b@mail.example.com_c@x.example.org or +1 (469) 555-8958.", "漢字 1.2.3.4.5 and 300.1.1.1, 010.001.000.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 23", "call me on phone (469) 555-0199 today", "1 2 3 4 5 6 7 8 9 0 " * 900, "a" * 30_000 + "@", "", None, "@@a@b.c@d.e ++1234567890",
]


def test_private_spans_match_plain_formats(spark, tmp_path):
    spark.createDataFrame([*enumerate(PRIVATE), (0, PRIVATE[0]), (None, PRIVATE[0])], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = private_data.document_private_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(PRIVATE) + 2
    for r in rows:
        expected = settled_spans((PRIVATE[r.doc_id or 0]) or "")
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), r
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))


def test_masking_keeps_all_other_text(spark, docs):
    table = docs.limit(0).unionByName(spark.createDataFrame([(i, t, None, None, 0, 0, "r") for i, t in enumerate(PRIVATE)], DOCS))
    rows = {r.doc_id: r for r in same_columns(table, private_data.mask_private_data(spark, table, ""))}
    assert rows[0].text == "write <EMAIL><EMAIL> or <PHONE>." and rows[0].n_chars == len(rows[0].text)
    assert rows[2].text == "<CARD> and 4111-1111-1111-1112" and rows[8].text is None and rows[7].text == ""


def test_labelers_that_agree_are_trusted():
    found = private_data.vote_probabilities({(1, 1, 0): 80, (1, 0, 1): 40, (-1, 0, 0): 90, (-1, 0, -1): 30, (1, 0, 0): 20})
    assert found[(1, 1, 0)] > 0.9 and found[(-1, 0, -1)] < 0.1


def test_fingerprints_of_edited_texts(docs, spark):
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.edited_and_next(table).collect()}
    ordered = sorted(((r.doc_id, r.text or "") for r in table.collect()), reverse=True)
    for k, (i, text) in enumerate(ordered):
        following, half = ordered[(k + 1) % len(ordered)], len(text) // 2
        edited = text[: len(text) - half] + following[1][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].next == rows[following[0]].own and rows[i].n_chars == len(text)
    assert rows[5].own == rows[6].own and rows[0].own == rows[1].own
    assert fingerprints.edited_and_next(docs).count() == docs.count() and fingerprints.edited_and_next(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spare", [1, 2])
def test_block_tables_find_every_near_fingerprint(spark, spare):
    rng = random.Random(9)
    centre = rng.getrandbits(128)
    values = [centre ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 6))) for _ in range(80)] + [rng.getrandbits(128) for _ in range(50)]
    halves = {v: tuple(h - (1 << 64) * (h >> 63) for h in (v >> 64, v & ((1 << 64) - 1))) for v in values}
    prints = spark.createDataFrame(list(halves.values()), "high long, low long")
    found = {tuple(r) for r in fingerprints.within_radius(prints.limit(20), prints, 3, spare).collect()}
    queries = {tuple(r) for r in prints.limit(20).collect()}
    assert found == {(*halves[a], *halves[b]) for a in values for b in values if halves[a] in queries and (a ^ b).bit_count() <= 3}
    company = {tuple(r)[:2] for r in fingerprints.within_radius(prints, prints, 3, spare).collect() if tuple(r)[:2] != tuple(r)[2:]}
    assert company == {halves[a] for a in values if any(a != b and (a ^ b).bit_count() <= 3 for b in values)}


def test_changed_bits_find_every_fingerprint_within_the_radius(spark):
    rng = random.Random(10)
    centre = rng.getrandbits(128)
    values = [centre ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 13))) for _ in range(60)]
    halves = {v: tuple(h - (1 << 64) * (h >> 63) for h in (v >> 64, v & ((1 << 64) - 1))) for v in values}
    prints = spark.createDataFrame(list(halves.values()), "high long, low long")
    found = {tuple(r) for r in fingerprints.within_radius(prints, prints, flips=fingerprints.FLIPS).collect()}
    assert found == {(*halves[a], *halves[b]) for a in values for b in values if (a ^ b).bit_count() <= fingerprints.RADIUS}


def test_near_documents_are_listed(spark, tmp_path):
    words = prose(51, 200).split()
    edited = " ".join("changed" if i in (40, 90, 150) else w for i, w in enumerate(words))
    rows = [(20, " ".join(words)), (21, edited), (40, prose(52, 200)), (60, prose(53, 90)), (61, prose(53, 90)), (80, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert (int(found[20].fingerprint, 16) ^ int(found[21].fingerprint, 16)).bit_count() > 3
    assert {i: r.near_links for i, r in found.items()} == {20: 1, 21: None, 40: 0, 60: 1, 61: None, 80: 0}
    near = min(found[20].fingerprint, found[21].fingerprint)
    assert {i: r.near_group for i, r in found.items()} == {i: near if i in (20, 21) else r.fingerprint for i, r in found.items()}


def test_large_groups_of_near_fingerprints_are_linked_without_listing_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_SIZE", 50)
    rng = random.Random(12)
    centres = [rng.getrandbits(128) for _ in range(3)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 9))) for c in centres for _ in range(150)})
    halves = {v: tuple(h - (1 << 64) * (h >> 63) for h in (v >> 64, v & ((1 << 64) - 1))) for v in values}
    queries = values[::5]
    tables = [spark.createDataFrame([halves[v] for v in vs], "high long, low long") for vs in (queries, [*values, values[0]])]
    found = {int(r.fingerprint, 16): r for r in fingerprints.near_groups(*tables).collect()}
    near = {q: {v for v in values if v != q and (q ^ v).bit_count() <= fingerprints.RADIUS} for q in queries}
    assert {q: found[q].links if q in found else 0 for q in queries} == {q: len(near[q]) + (q == values[0]) for q in queries}
    group = {v: v for v in values}
    for q, company in near.items():
        joined = {group[v] for v in (q, *company)}
        group = {v: min(joined) if g in joined else g for v, g in group.items()}
    assert {v: int(found[v].near_group, 16) if v in found and found[v].near_group else v for v in values} == group
    company = spark.createDataFrame([(0, *[[halves[v] for v in vs] for vs in (queries, values)])], "table int, asked array<struct<high:long,low:long>>, others array<struct<high:long,low:long>>")
    links = company.select(F.inline(fingerprints.spanning_links())).agg(F.sum("links").alias("near"), F.sum(F.size("others")).alias("listed")).first()
    assert links.near == sum(map(len, near.values())) > 3 * links.listed


def test_url_parts_and_rules(spark):
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/"), "https://x.com/fr/2#a": ("x.com", "/fr/2", "com/fr/"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "ftp://notexample.org/es/1": ("notexample.org", "/es/1", "org/"), "x.org/a": ("", "", None), None: ("", "", None), "a://": ("", "", None),
        "http://x.org": ("x.org", "", None), "http://h?a/b": ("h", "", None), "x?u=http://b.net/c://d": ("b.net", "/c://d", None),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_filter.host_of(F.col("url")).alias("h"), url_filter.path_of(F.col("url")).alias("p"))
    for r in table.select("*", url_filter.matching_rule(F.col("h"), F.col("p")).alias("rule")).collect():
        assert (r.h, r.p, r.rule) == cases[r.url]


def test_reputation_needs_evidence(spark):
    outcomes = [("bad.spam.net", 1)] * 60 + [("good.ok.net", 0)] * 60 + [("one.ok.net", 1), ("new.spam.net", None), ("", None)]
    found = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert found["bad.spam.net"].lower_bound > 0.5 > found["one.ok.net"].lower_bound and found["good.ok.net"].bad_share < 0.1
    assert found["new.spam.net"].bad_share > found["one.ok.net"].bad_share


def template(*paragraphs: str) -> str:
    menu = "".join(f"<div>Menu entry {i}</div>" for i in range(4))
    return f"<html><head><title>t</title></head><body>{menu}{''.join(f'<p>{p}</p>' for p in paragraphs)}<p>Imprint of the site</p></body></html>"


def test_main_text(spark):
    marked = ("<nav>menu</nav><article><h1>T &amp; t</h1><p>One<br>two  <b>b</b>old<script>var a='</p>';</script><div class='share-box'>Share</div><p>Last"
              "<section id=comments><p>Nice!</p></section></article><aside>Ad</aside><footer>&copy; x</footer>")
    pages = [(1, "http://h/a/1", marked), (2, "http://h/b/1", template(prose(1, 40), "Own")), (3, "http://h/b/2", template(prose(2, 40))),
             (4, "http://h/b/3", template(prose(2, 40))), (5, None, None), (6, "http://k/b/1", ""), (7, "http://z/1", template("Alone"))]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "T & t\n\nOne two bold\n\nLast" and found[2] == prose(1, 40) + "\n\nOwn"
    assert found[3] == prose(2, 40) and found[5] == found[6] == "" and "Alone" in found[7]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p class='advert'>Buy<p>Own <span class='ad'>now <b>!</b></span>text</p>", ["Own text"]),
        ("<h2 id='social-life'>Social life</h2><p class='notice-period'>Of bees</p>", ["Social life", "Of bees"]),
        ("<div class='top-menu'><a>One</a></div><ul class='big comment-list'><li>Nice</ul>Rest", ["Rest"]),
        ("<p>One<div id=a>Two</div><p>Three <a href='/x' class='share'>Send</a>", ["One", "Two", "Three"]),
    ],
)
def test_names_decide_as_a_whole_on_every_element(page, blocks):
    assert main_text.read_blocks(f"<article>{page}</article>") == (blocks, []) and main_text.read_blocks(page) == ([], blocks)


def test_menus_go_from_pages_with_many_copies(spark):
    copies = [(i, "http://a.org/b/copy", template(prose(1, 40), prose(2, 40), f"Seen {i}")) for i in range(9)]
    pages = [*copies, (20, "http://a.org/b/other", template(prose(3, 40))), (21, "http://b.org/b/copy", template(prose(4, 40)))]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{prose(1, 40)}\n\n{prose(2, 40)}\n\nSeen {i}" for i in range(9)} | {20: prose(3, 40), 21: found[21]} and "Menu" in found[21]


def test_pages_that_mark_an_article_are_compared_too(spark):
    def page(*paragraphs: str) -> str:
        marked = "".join(f"<p>{p}</p>" for p in paragraphs[1:])
        return f"<div>Menu entry</div><p>{paragraphs[0]}</p><article>{marked}</article><div>Imprint</div>"

    pages = [(1, "http://h/a/1", page("First lead", prose(1, 40), "Yes.", "End")), (2, "http://h/a/2", page("Second lead", "Yes.", prose(2, 40))),
             (3, "http://k/a/1", page("Lead of a host's only page", prose(3, 40)))]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: f"First lead\n\n{prose(1, 40)}\n\nYes.\n\nEnd", 2: f"Second lead\n\nYes.\n\n{prose(2, 40)}", 3: prose(3, 40)}


def test_common_blocks_is_a_longest_common_subsequence():
    assert main_text.common_blocks(list("xaybzc"), list("abqc")) == {1, 3, 5} and main_text.common_blocks([], ["a"]) == set()
