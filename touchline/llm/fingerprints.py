"""SimHash document fingerprints and the search for near ones, on built-in functions.

Terms are a text's adjacent word pairs, weighted by how long the first word is
and by how often they occur.  Each term's 128-bit hash votes for or against
every bit; the sign of the sum is the fingerprint.  Equal texts have equal
fingerprints; null texts and texts without a word have the fingerprint zero.

Near fingerprints are found in permuted block tables: the bits are cut into
blocks, and every choice of ``spare`` blocks is the key of one table.  A query
also visits the keys that differ from its own in up to ``flips`` bits a block.
Two fingerprints within ``radius`` bits differ by more than that in at most
``radius // (flips + 1)`` blocks; with ``spare`` blocks more than these they meet
in some table, where their distance is checked.

``within_radius`` lists the pairs it finds.  In a large group of near copies there
are too many, so ``near_groups`` compares the members of a key in blocks and keeps
only how many fingerprints are near a query and enough links to connect them all.

Nine of ten pairs of texts that share four fifths of their five-word shingles or
more are at most ``RADIUS`` bits apart, texts that share under a fifth are farther.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import WHITE_SPACE, read_table, stored
from touchline.llm.components import connected_components

BITS = 128
RADIUS = 15
FLIPS = 2
QUERY_STEP = 20  # documents whose id it divides are looked up among all
BLOCK_SIZE = 4096  # fingerprints of one key that are compared in one row
LANES = range(BITS // 2)
LOWEST = -(1 << 63)


def terms(text: Column) -> Column:
    """Pairs (first, second) of adjacent words; the last word stands alone."""
    body = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    found = F.split(body, WHITE_SPACE)
    return F.when(body != "", F.arrays_zip(found.alias("first"), F.slice(found, 2, F.size(found)).alias("second")))


def votes() -> list[Column]:
    """Sums of term weights per set bit, two bits to a number: 32 bits hold any weight a text can gather."""
    weight = F.octet_length("term.first").cast("long")
    hashes = [F.xxhash64("term.first", "term.second"), F.xxhash64(F.lit(1), "term.first", "term.second")]
    pair = F.lit((1 << 32) | 1)
    return [F.sum(weight * F.shiftrightunsigned(hashes[i // 32], i % 32).bitwiseAND(pair)).alias(f"v{i}") for i in LANES] + [
        F.sum(weight).alias("weight")
    ]


def signs(half: int) -> Column:
    """64 bits of the fingerprint: those that more than half of the weight voted for."""
    def bit(count: Column, at: int) -> Column:
        return F.when(2 * count > F.col("weight"), F.lit((1 << at) - (1 << 64) * (at == 63))).otherwise(F.lit(0))

    lanes = [(F.col(f"v{32 * half + i}"), i) for i in range(32)]
    bits = [bit(v.bitwiseAND(F.lit(0xFFFFFFFF)), i) for v, i in lanes] + [bit(F.shiftrightunsigned(v, 32), i + 32) for v, i in lanes]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints (structs of two numbers)."""
    return 1 - (F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))) / F.lit(BITS)


def shown(fingerprint: str) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(f"{fingerprint}.{part}")), 16, "0") for part in ("high", "low")]))


def dealt_in_order(docs: DataFrame) -> DataFrame:
    """(stretch, place, guest, doc_id, text, next_text): documents by descending id in stretches that tasks share out.

    The first document of each stretch also visits the one before as a guest,
    so every document finds its successor without a global sort; after the
    last document comes the first.  The driver holds one id per stretch.
    Rows of the same id follow each other by text; null ids come last.
    """
    key = F.coalesce("doc_id", F.lit(LOWEST))
    stretches = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / stretches) for i in range(1, stretches + 1)])
    cuts = docs.agg(F.percentile_approx(key, shares, 10_000).alias("cuts"), F.max(key).alias("top")).first()
    firsts = sorted({*(cuts["cuts"] or []), cuts["top"] or 0}, reverse=True)
    heads = F.array(*map(F.lit, firsts))
    stretch = F.size(F.filter(heads, lambda h: h >= key))
    visited = F.when(stretch == 1, len(firsts)).otherwise(stretch - 1)
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("guest"))
    visit = F.struct(visited.alias("stretch"), F.lit(True).alias("guest"))
    seats = F.explode(F.when(F.array_contains(heads, key), F.array(own, visit)).otherwise(F.array(own)))
    order = Window.partitionBy("stretch").orderBy("guest", F.desc("key"), "text")
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"), seats.alias("seat")).select("*", "seat.*")
    return dealt.select(
        "stretch", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"),
    )


def edited_and_next(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its fingerprint, that of its edited text, and that of the next document.

    The edited text has its second half replaced by the start of the next document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    rows = dealt_in_order(docs).withColumn("n_chars", F.length("text")).withColumn("edited", edited)
    place = ["stretch", "place"]
    about = ["guest", "doc_id", "n_chars", "edited_sha256"]
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("body")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("body")))
    sides = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*place, *about, F.explode(sides).alias("s"))
    voted = sides.select(*place, *about, "s.side", F.explode_outer(terms(F.col("s.body"))).alias("term")).groupBy(*place, *about, "side").agg(*votes())
    zero = F.coalesce
    prints = voted.select(*place, *about, "side", F.struct(zero(signs(1), F.lit(0)).alias("high"), zero(signs(0), F.lit(0)).alias("low")).alias("print"))
    paired = prints.groupBy(*place, *about).agg(
        F.max(F.when(F.col("side") == 0, F.col("print"))).alias("own"), F.max(F.when(F.col("side") == 1, F.col("print"))).alias("edited")
    )
    following = F.lead("own").over(Window.partitionBy("stretch").orderBy("place"))
    return paired.withColumn("next", following).where(~F.col("guest")).select("doc_id", "n_chars", "edited_sha256", "own", "edited", "next")


def bit_blocks(count: int) -> list[range]:
    return [range(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def halves(bits: Iterable[int]) -> str:
    """The two numbers, high and low, in which ``bits`` are set."""
    values = [sum(1 << (i % 64) for i in bits if i // 64 == half) for half in (1, 0)]
    return ", ".join(f"{v}L" if v < 1 << 63 else f"~{(1 << 64) - 1 - v}L" for v in values)


def visits(radius: int, spare: int, flips: int, asked: bool) -> Column:
    """Per table the bits of its key, and for queries every change of up to ``flips`` bits a block."""
    blocks_of_bits = bit_blocks(radius // (flips + 1) + spare)
    found = []
    for table, blocks in enumerate(combinations(blocks_of_bits, spare)):
        changes = [[c for n in range(flips * asked + 1) for c in combinations(block, n)] for block in blocks]
        key = halves(sum(map(tuple, blocks), ()))
        found += [f"struct({table}, {key}, {halves(sum(change, ()))})" for change in product(*changes)]
    return F.expr(f"array({', '.join(found)})")


def block_tables(prints: DataFrame, radius: int, spare: int, flips: int, asked: bool = False) -> DataFrame:
    """Each fingerprint (high, low) under its keys in every permuted table: (table, key, high, low)."""
    visited = prints.select("high", "low", F.inline(visits(radius, spare, flips, asked)).alias("table", "in_high", "in_low", "flip_high", "flip_low"))
    parts = [F.col(half).bitwiseAND(F.col(f"in_{half}")).bitwiseXOR(F.col(f"flip_{half}")) for half in ("high", "low")]
    return visited.select("table", F.xxhash64("in_high", "in_low", *parts).alias("key"), "high", "low")


def near(radius: int) -> Column:
    return F.bit_count(F.col("high").bitwiseXOR(F.col("other_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("other_low"))) <= radius


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, spare: int = 1, flips: int = 0) -> DataFrame:
    """All pairs of a query fingerprint and a fingerprint at most ``radius`` bits away (high, low, other_high, other_low)."""
    others = block_tables(prints.distinct(), radius, spare, flips).drop("table").withColumnsRenamed({"high": "other_high", "low": "other_low"})
    asked = block_tables(queries.distinct(), radius, spare, flips, asked=True).drop("table")
    met = asked.hint("merge").join(others, "key").where(near(radius))  # never broadcast: both sides grow with the documents
    return met.select("high", "low", "other_high", "other_low").distinct()


def first_met(a: Column, b: Column) -> Column:
    """Whether two fingerprints are different, near, and meet in ``table`` but in none before it."""
    high, low = a["high"].bitwiseXOR(b["high"]), a["low"].bitwiseXOR(b["low"])
    found = (F.bit_count(high) + F.bit_count(low)).between(1, RADIUS)
    for table, block in enumerate(bit_blocks(RADIUS // (FLIPS + 1) + 1)):
        in_high, in_low = map(F.expr, halves(block).split(", "))
        changed = F.bit_count(high.bitwiseAND(in_high)) + F.bit_count(low.bitwiseAND(in_low))
        found &= (F.col("table") <= table) | (changed > FLIPS)
    return found


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def spanning_links() -> Column:
    """(own, links, others) for each query in ``asked`` that is near any: how many of ``others`` are near, and enough of them to connect all.

    Each fingerprint is linked to the first query near it.  A query links to those it is first for, and to one of those of every other.
    """
    def reached(near: Column, at: Column) -> Column:
        own = F.filter(near, lambda o: o["first"] == at)
        firsts = F.array_distinct(F.transform(F.filter(near, lambda o: o["first"] != at), lambda o: o["first"]))
        return F.transform(F.concat(own, F.transform(firsts, lambda f: F.filter(near, lambda o: o["first"] == f)[0])), lambda o: o["print"])

    def links(others: Column) -> Column:
        return F.transform("asked", lambda q, i: bound(
            F.filter(others, lambda o: first_met(q, o["print"])),
            lambda near: F.struct(q.alias("own"), F.size(near).alias("links"), reached(near, i + 1).alias("others")),
        ))

    first = F.transform("others", lambda o: F.struct(F.array_position(F.transform("asked", lambda q: first_met(q, o)), True).alias("first"), o.alias("print")))
    return F.filter(bound(first, links), lambda q: q["links"] > 0)


def near_groups(queries: DataFrame, prints: DataFrame) -> DataFrame:
    """(fingerprint, near_group, links) of every fingerprint that is near a query, or repeated.

    ``links`` counts the different fingerprints of ``prints`` within ``RADIUS`` bits of a query, and its own if another row has it
    too.  ``near_group`` is the smallest fingerprint reachable over such links; it is null for a fingerprint without any.
    """
    counted = stored(prints.groupBy("high", "low").agg((F.count("*") > 1).alias("repeated")), "distinct-prints")
    others, asked = (block_tables(p, RADIUS, 1, FLIPS, a) for p, a in ((counted.select("high", "low"), False), (queries.distinct(), True)))
    sizes = others.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("parts"))
    crowded = F.broadcast(stored(sizes.where("parts > 1"), "crowded-keys"))  # at most a row for every BLOCK_SIZE rows of ``others``
    parts = F.coalesce("parts", F.lit(1))
    dealt = others.join(crowded, "key", "left").withColumn("part", F.pmod(F.xxhash64("high", "low"), parts).cast("int"))
    copied = asked.join(crowded, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    key = ["table", "key", "part"]
    known = copied.join(dealt.select(key).hint("merge"), key, "left_semi")
    asked_lists, other_lists = (t.groupBy(key).agg(F.collect_list(F.struct("high", "low")).alias(name)) for t, name in ((known, "asked"), (dealt, "others")))
    met = asked_lists.join(other_lists.hint("merge"), key).select(F.inline(spanning_links()))
    found = stored(met.select(shown("own").alias("a"), "links", "others"), "near-links")
    named = found.select("a", F.explode("others").alias("other")).select("a", shown("other").alias("b"))
    groups = connected_components(named).select(F.col("node").alias("fingerprint"), F.col("component").alias("near_group"), F.lit(0).alias("links"))
    none = F.lit(None).cast("string").alias("near_group")
    repeated = counted.where("repeated").select(F.struct("high", "low").alias("own")).select(shown("own").alias("fingerprint"), none, F.lit(1).alias("links"))
    return groups.union(found.select("a", none, "links")).union(repeated).groupBy("fingerprint").agg(F.max("near_group").alias("near_group"), F.sum("links").alias("links"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness.

    Documents whose id ``QUERY_STEP`` divides are looked up among all others.
    ``near_links`` is how many different fingerprints are near theirs (their own
    counts if another document has it too); it is null for the rest.
    ``near_group`` is the smallest fingerprint that such links reach from a
    document's own.
    """
    found = stored(edited_and_next(read_table(spark, folder, "documents").select("doc_id", "text")), "fingerprints")
    asked = F.coalesce(F.col("doc_id") % QUERY_STEP == 0, F.lit(False))
    company = near_groups(found.where(asked).select("own.high", "own.low"), found.select("own.high", "own.low"))
    return found.withColumn("fingerprint", shown("own")).join(company, "fingerprint", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        "fingerprint", shown("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"),
        F.when(asked, F.coalesce("links", F.lit(0))).alias("near_links"), F.coalesce("near_group", "fingerprint").alias("near_group"),
    )
