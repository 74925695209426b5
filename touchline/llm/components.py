"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (columns a and b).

    Alternates two steps until no link changes: every node hands its larger
    neighbours to its smallest one, then does the same for its smaller ones.
    Links become stars around the smallest nodes in a few passes, however long
    the chains.  Each pass is written to the shared folder, and its joins never
broadcast links, which compress too well for their size to be judged by file.  Nodes without a
    link to another node are left out.
    """
    a, b = F.col("a"), F.col("b")
    current = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while (state := current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where(b > a).join(smallest.hint("merge"), "a").select(b.alias("a"), F.col("low").alias("b")).where(a != b)
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        current = stored(small.where(a != b).distinct(), "links")
    stars = current.select(a.alias("node"), b.alias("component"))
    return stars.union(stars.select("component", "component").distinct())
