"""Mixing documents to target weights per source by min-cost flow.

A document may belong to several sources.  Documents with the same set of
sources are interchangeable to the quotas, so they are summed up to one
membership pattern each.  A flow network routes the words of every pattern to
its sources: the first pass over a pattern's words costs less than the second,
so text is repeated only where a quota cannot be filled otherwise.  The
cheapest flow that fills the quotas as far as they can be filled says how many
words each pattern gives.

Inside a pattern a seeded hash picks the documents: every document is taken as
often as all can be, and those with the lowest hashes once more.  The last
document chosen may be taken in part, which makes the quota exact.

The driver holds one number per pattern and, for patterns taken in part, one
hash range; documents never gather in one task.  Null texts have size 0; a
null source is a source of its own, ordered last.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored, word_count

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
RANGES = 1 << 14
SEED = 17


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Words wanted of each source: a share by weight, at most ``max_passes`` times its size.

    What exceeds a limit is shared again among the others by weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = {}, list(order), total_share * sum(sizes.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > max_passes * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(max_passes * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return targets


def cheapest_flow(patterns: dict[tuple, int], quotas: dict[str | None, int], max_passes: int = MAX_PASSES) -> dict[tuple, int]:
    """Words that each pattern gives so that quotas are filled as far as possible at the least cost of repeats.

    Each pass over a pattern is an edge that costs more than the one before;
    augmenting along the cheapest path keeps the flow optimal throughout.
    """
    edges: list[list] = []  # from, to, room, cost; the reverse of edge i is i ^ 1
    leaving = defaultdict(list)

    def connect(a, b, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[start].append(len(edges))
            edges.append([start, end, free, price])

    for pattern, size in patterns.items():
        for repeat in range(max_passes):
            connect("start", ("pattern", pattern), size, repeat * repeat + repeat)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), max_passes * size, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)
    while True:
        cost, via, changed = {"start": 0}, {}, ["start"]
        while changed:
            node = changed.pop(0)
            for i in leaving[node]:
                _, to, room, price = edges[i]
                if room > 0 and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], via[to] = cost[node] + price, i
                    changed.append(to)
        if "end" not in via:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node]][0]
        amount = min(edges[i][2] for i in path)
        for i in path:
            edges[i][2] -= amount
            edges[i ^ 1][2] += amount
    given = dict.fromkeys(patterns, 0)
    for start, end, room, _ in edges[1::2]:  # what flows back could be undone, so it is the flow
        if end == "start":
            given[start[1]] += room
    return given


def mix(docs: DataFrame, sources: Column, size: Column) -> DataFrame:
    """``docs`` with size, source_size, target (both of its first source) and taken.

    ``sources`` is an array of the sources of each document.
    """
    columns = [F.col(c) for c in docs.columns]
    pattern = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    part = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(RANGES)).cast("int")
    rows = docs.select(F.struct(*columns).alias("_row"), pattern.alias("_pattern"), size.alias("size"), part.alias("_range"),
                       F.xxhash64("doc_id", F.lit(SEED)).alias("_hash"))
    sums = stored(rows.groupBy("_pattern", "_range").agg(F.sum("size").alias("words")), "mix-sizes")
    patterns = {tuple(r["_pattern"]): r["words"] for r in sums.groupBy("_pattern").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for found, words in patterns.items():
        for source in found:
            sizes[source] += words
    targets = source_targets(sizes)
    given = cheapest_flow(patterns, {s: round(t) for s, t in targets.items()})
    plan = [(list(p), *divmod(given[p], max(1, n)), sizes[p[0]], targets[p[0]]) for p, n in patterns.items()]
    schema = "_pattern array<string>, passes long, rest long, source_size long, target double"
    plans = docs.sparkSession.createDataFrame(plan, schema)
    # The hash range in which a pattern's last, partial pass ends, and the words of the ranges before it.
    before = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_range")) - F.col("words")
    ends = sums.withColumn("before", before).join(plans, "_pattern").where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    ends = ends.select("_pattern", F.col("_range").alias("last"), "before")
    plans = stored(plans.join(ends, "_pattern", "left"), "mix-plan")
    planned = rows.join(F.broadcast(plans), "_pattern")  # one row per pattern, as collected above
    inside = F.col("_range") == F.col("last")
    whole = planned.where(~F.coalesce(inside, F.lit(False)))
    extra = F.when(F.col("_range") < F.col("last"), F.col("size")).otherwise(0)
    order = Window.partitionBy("_pattern").orderBy("_hash", "_row.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    split = planned.where(inside).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - earlier)))
    both = whole.withColumn("extra", extra).unionByName(split)
    taken = (F.col("passes") * F.col("size") + F.col("extra")).cast("long")
    return both.select(*[F.col("_row")[c].alias(c) for c in docs.columns], "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    return mix(sized, F.array("source"), F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def take_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mixture takes, with the words it takes of each (repeats counted)."""
    names = {"size", "source_size", "target", "taken"}
    clear = docs.drop(*[c for c in docs.columns if c in names])
    return mix(clear, F.array("source"), word_count(F.col("text"))).where((F.col("taken") > 0) | (F.col("size") == 0))
