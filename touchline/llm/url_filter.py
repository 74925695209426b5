"""URL filtering by rules and by host reputation.

Rules name a host and the start of a path; the longest rule that fits a URL
decides.  Where no rule fits, the host's reputation does: labelled pages say
which hosts serve bad pages, and an empirical-Bayes model shrinks what is
known of each host towards its registered domain, that towards its suffix,
and that towards the whole web.  Each level's counts follow a beta-binomial
distribution around the level above; how strongly a level is drawn to the one
above is estimated from how much more its members differ than chance allows.

A host is blocked when even the lower bound of its share of bad pages lies
above ``MAX_BAD_SHARE``.  Hosts with few or no labels follow their domain.

A null URL, or one without ``://``, has an empty host and path.  Repeated pages
each get a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import lower_ascii, read_table, stored

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645  # one-sided 95 %
LEVELS = ["suffix", "domain", "host"]
# Second-level names under which countries register domains.
SHARED_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(after_scheme(url), F.lit("")), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_levels(hosts: DataFrame) -> DataFrame:
    """``hosts`` with the registered domain and suffix of each host, ports left aside."""
    labels = F.split(F.regexp_replace("host", r"^.*@|:[0-9]*$", ""), r"\.")
    last, second = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2))
    shared = (F.length(last) == 2) & F.coalesce(second.isin(SHARED_SECOND_LEVELS), F.lit(False)) & (F.size(labels) > 2)
    size = F.when(shared, 2).otherwise(1)

    def tail(count: Column) -> Column:
        kept = F.least(count, F.size(labels))
        return F.array_join(F.slice(labels, F.size(labels) - kept + 1, kept), ".")

    return hosts.withColumn("suffix", tail(size)).withColumn("domain", tail(size + 1))


def pull(level: DataFrame) -> float:
    """How many labelled pages the level above is worth, by matching moments.

    Members that differ no more than chance allows are drawn to the level
    above almost entirely; the correlation within members says how far not to.
    """
    pages, expected = F.col("pages"), F.col("pages") * F.col("above")
    spread = F.sum((F.col("bad") - expected) ** 2 / (F.col("above") * (1 - F.col("above"))))
    found = level.agg((spread - F.sum(pages)).alias("excess"), F.sum(pages * (pages - 1)).alias("pairs")).first()
    within = min(0.5, max(1e-3, (found["excess"] or 0) / found["pairs"])) if found["pairs"] else 0.01
    return 1 / within - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(suffix, domain, host, bad_share, lower_bound) from labelled pages: columns host and bad (0, 1 or null for no label).

    Every host of ``outcomes`` gets a row.
    """
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stored(with_levels(counted), "host-counts")
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    above = ((total["bad"] or 0) + 1) / ((total["pages"] or 0) + 2)
    shares = hosts.withColumn("above", F.lit(above))
    for level in LEVELS:
        sums = shares.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.first("above").alias("above"))
        strength = pull(sums)
        bad, good = F.col("bad") + strength * F.col("above"), F.col("pages") - F.col("bad") + strength * (1 - F.col("above"))
        mean = bad / (bad + good)
        deviation = F.sqrt(mean * (1 - mean) / (bad + good + 1))
        judged = sums.select(level, mean.alias("above"), F.greatest(F.lit(0.0), mean - BOUND_DEVIATIONS * deviation).alias("lower_bound"))
        shares = shares.drop("above", "lower_bound").join(judged, level)
    return shares.select(*LEVELS, F.col("above").alias("bad_share"), "lower_bound")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` (with host and path) plus rule, verdict, bad_share and lower_bound."""
    known = pages.select("host", F.lit(None).cast("int").alias("bad")).distinct().unionByName(outcomes.select("host", "bad"))
    reputation = host_reputation(known).select("host", "bad_share", "lower_bound")
    decided = reduce(lambda v, r: F.when(F.col("rule") == r, rules[r]).otherwise(v), rules,
                     F.when(F.col("lower_bound") > MAX_BAD_SHARE, "block").otherwise("allow"))
    ruled = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.join(reputation, "host").withColumn("verdict", decided)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    A page's path names the document it shows; pages of documents labelled
    toxic or of low quality count as bad.
    """
    url = F.col("url")
    pages = read_table(spark, folder, "pages").select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    labels = read_table(spark, folder, "labels").select("doc_id", bad.alias("bad"))
    shown = F.expr(r"try_cast(nullif(regexp_extract(path, '/([0-9]+)(?:[./]|$)', 1), '') as bigint)").alias("doc_id")
    outcomes = pages.select("host", shown).join(labels, "doc_id")
    return judge_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound")
