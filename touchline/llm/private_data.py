"""Personal data in text, found by labelers that vote and a classifier trained on their agreement.

Spans of four kinds are taken by format alone: e-mail addresses, IP addresses,
card numbers and international phone numbers.  Looser candidates (telephone
numbers without a country code, social security numbers, addresses written
with "at" and "dot") need more evidence.  Three labelers vote on every
candidate:

* format: does it pass the checks of its kind;
* gazetteer: does it hold a known mail ending, country code or number block;
* context: do the words before it announce personal data, or something else.

Expectation-maximisation estimates how reliable each labeler is and how likely
each pattern of votes means personal data, without any labelled example.  A
naive Bayes classifier is then trained on those probabilities over features of
the span, and accepts candidates from ``MIN_PROBABILITY`` on.  Spans found by
format stay in any case.

Everything runs on built-in functions.  Only candidate spans are shuffled,
never texts; the driver sees the counts of vote patterns, at most a few
hundred whatever the data.  Null and empty texts have no spans; repeated rows
are judged alike.  Positions are counted in code points, ends exclusive.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored

# Formats.  Possessive quantifiers and look-behinds only save time: they match what the plain forms match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE = (
    r"(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])"
    r"|(?<![\w+.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    r"|(?<![\w.+-])[\w.+-]{1,64}\x20?[\[(]at[\])]\x20?[\w-]{1,64}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[\w-]{1,64}){1,4}"
)
FORMATS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "loose": LOOSE}
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_phone", "social_security", "written_email"]

KNOWN_VALUE = r"(?i)(?:\.(?:com|org|net|edu|gov|de|fr|es|uk|eu|io)$|[\])]\x20?(?:com|org|net|de|fr|es)$|^\+(?:1|33|34|44|49)\b|\b555\b)"
ANNOUNCED = (
    r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|mail|e-mail|email|contact|ssn|social security|reach|write"
    r"|telefon|anruf|handy|kontakt|téléphone|appel|courriel|teléfono|llama|correo|contacto)\b[^\n]{0,20}$"
)
OTHERWISE = r"(?i)\b(?:isbn|order|invoice|version|page|serial|model|ticket|article|bestellung|rechnung|facture|pedido|factura)\b[^\n]{0,20}$"
CONTEXT_CHARS = 40
MIN_PROBABILITY = 0.8
LABELERS = ["by_format", "by_gazetteer", "by_context"]
FEATURES = ["kind", "digits", "separators", "by_gazetteer", "by_context", "line_start"]
KEY = ["doc_id", "digest"]


def text_digest(text: Column) -> Column:
    """Tells texts of one id apart; equal for equal texts."""
    return F.coalesce(F.xxhash64(text, F.length(text)), F.lit(0))


def matches_of(name: str, pattern: str, text: Column) -> Column:
    """All matches of one format in order, each with the length of the piece before it and that piece's end."""
    pieces = F.split(text, pattern, -1).alias("piece")

    def described(match: Column, place: Column) -> Column:
        return F.struct(
            F.lit(name).alias("format"), place.alias("place"), match["value"].alias("value"),
            F.length(match["piece"]).alias("gap"), F.right(match["piece"], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    return F.transform(F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), pieces), described)


def candidates(docs: DataFrame) -> DataFrame:
    """Every match of every format: doc_id, digest, format, value, start, finish and the text before it.

    Splitting a text at a format gives the pieces between its matches; their
    lengths and those of the matches add up to each match's position.
    """
    matches = [matches_of(name, pattern, F.coalesce("text", F.lit(""))) for name, pattern in FORMATS.items()]
    found = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.explode(F.flatten(F.array(*matches))).alias("m"))
    found = found.select(*KEY, "m.*").where(F.col("value").isNotNull()).dropDuplicates([*KEY, "format", "place"])
    so_far = Window.partitionBy(*KEY, "format").orderBy("place")
    finish = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return found.withColumn("finish", finish).withColumn("start", F.col("finish") - F.length("value")).drop("gap", "place")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the check-digit rule of card numbers."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def judged(found: DataFrame) -> DataFrame:
    """Candidates with their kind, whether they pass their format's checks, and the votes (1, -1, or 0 for none)."""
    value, digits = F.col("value"), F.regexp_replace("value", "[^0-9]", "")
    part_fits = F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    kind = F.when(F.col("format") != "loose", F.col("format")).when(value.rlike(r"[\[(]at[\])]"), "written_email").when(
        value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "social_security").otherwise("national_phone")
    size = F.length(digits)
    fits = (
        F.when(F.col("kind") == "ip", part_fits)
        .when(F.col("kind") == "card", size.between(14, 19) & passes_luhn(digits))
        .when(F.col("kind") == "phone", size.between(10, 15))
        .when(F.col("kind") == "social_security", ~value.rlike("^(?:000|666|9..)|-00-|-0000$"))
        .when(F.col("kind") == "national_phone", value.rlike(r"^\(?[2-9]"))
        .otherwise(True)
    )
    context = F.when(F.col("before").rlike(ANNOUNCED), 1).when(F.col("before").rlike(OTHERWISE), -1).otherwise(0)
    return found.withColumn("kind", kind).withColumn("fits", fits).select(
        *KEY, "kind", "start", "finish", "fits",
        F.when(F.col("fits"), 1).otherwise(-1).alias("by_format"),
        F.when(value.rlike(KNOWN_VALUE), 1).otherwise(0).alias("by_gazetteer"),
        context.alias("by_context"),
        F.least(size, F.lit(20)).alias("digits"),
        F.least(F.length(F.regexp_replace("value", r"[^\x20().-]", "")), F.lit(6)).alias("separators"),
        ((F.col("before") == "") | F.col("before").endswith("\n")).alias("line_start"),
    )


def vote_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that each pattern of votes means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has a chance of
    every vote for true and for false spans.  The start trusts every labeler
    moderately, which fixes which of the two classes is personal data.
    """
    votes, labelers = (-1, 0, 1), range(len(next(iter(counts), ())))
    true = [{-1: 0.1, 0: 0.4, 1: 0.5} for _ in labelers]
    false = [{-1: 0.5, 0: 0.4, 1: 0.1} for _ in labelers]
    share, posterior = 0.5, {}
    for _ in range(rounds):
        for pattern in counts:
            yes = share * prod(true[k][v] for k, v in enumerate(pattern))
            no = (1 - share) * prod(false[k][v] for k, v in enumerate(pattern))
            posterior[pattern] = yes / (yes + no)
        total = sum(counts.values())
        held = sum(n * posterior[p] for p, n in counts.items())
        share = (held + 1) / (total + 2)
        for k in labelers:
            for v in votes:
                with_vote = [(n, posterior[p]) for p, n in counts.items() if p[k] == v]
                true[k][v] = (sum(n * q for n, q in with_vote) + 1) / (held + 3)
                false[k][v] = (sum(n * (1 - q) for n, q in with_vote) + 1) / (total - held + 3)
    return posterior


def classified(spans: DataFrame) -> DataFrame:
    """``spans`` with the probability that each is personal data, by naive Bayes on the labelers' agreement."""
    counts = {tuple(r)[:-1]: r["count"] for r in spans.groupBy(*LABELERS).count().collect()}  # at most 27 patterns
    if not counts:
        return spans.withColumn("probability", F.lit(0.0))
    belief = vote_probabilities(counts)
    pattern = F.concat_ws(",", *LABELERS)
    soft = F.element_at(F.create_map(*[F.lit(x) for p, q in belief.items() for x in (",".join(map(str, p)), q)]), pattern)
    labelled = spans.withColumn("soft", soft)
    total, held = (float(x) for x in labelled.agg(F.count("*"), F.sum("soft")).first())
    odds = F.lit(0.0)
    features = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in FEATURES]))
    table = labelled.select("soft", features.alias("f")).groupBy("f.feature", "f.value").agg(F.count("*").alias("n"), F.sum("soft").alias("yes"))
    weights: dict[str, list] = {f: [] for f in FEATURES}
    for r in table.collect():  # a few dozen feature values
        ratio = ((r["yes"] + 1) / (held + 2)) / ((r["n"] - r["yes"] + 1) / (total - held + 2))
        weights[r["feature"]] += [F.lit(r["value"]), F.log(F.lit(ratio))]
    for feature, pairs in weights.items():
        odds = odds + F.element_at(F.create_map(*pairs), F.col(feature).cast("string"))
    prior = (held + 1) / (total - held + 1)
    return spans.withColumn("probability", 1 / (1 + F.exp(-(odds + F.log(F.lit(prior))))))


def private_spans(docs: DataFrame) -> DataFrame:
    """All spans of personal data: doc_id, digest, kind, start, finish and whether the format alone settles it (base).

    A span added by the classifier never overlaps one found by format.
    """
    spans = classified(stored(judged(candidates(docs)), "private-candidates"))
    base = F.col("kind").isin(BASE_KINDS)
    kept = spans.withColumn("base", base).where(F.when(base, F.col("fits")).otherwise(F.col("fits") & (F.col("probability") >= MIN_PROBABILITY)))
    order = Window.partitionBy(*KEY).orderBy("start", F.desc("base"))
    before = F.max(F.when(F.col("base"), F.col("finish"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("finish")) >= F.col("finish"))
    return kept.withColumn("clear", clear).where(F.col("base") | F.col("clear")).select(*KEY, "kind", "start", "finish", "base")


def span_list(condition: Column | None = None) -> Column:
    """The spans of a group as kind:start:end, by start and then kind, joined by commas."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "finish").alias("shown"))
    listed = F.collect_list(entry if condition is None else F.when(condition, entry))
    return F.array_join(F.transform(F.array_sort(listed), lambda s: s["shown"]), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the four settled kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE_KINDS]
    listed = private_spans(docs).groupBy(*KEY).agg(*counts, span_list(F.col("base")).alias("settled"), span_list().alias("spans"))
    listed = listed.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), *[f"n_{k}" for k in BASE_KINDS], "settled", "spans")
    every = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    joined = every.join(listed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    return joined.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.coalesce("settled", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; n_chars follows the text.

    Overlapping spans become one, named after the first.
    """
    order = Window.partitionBy(*KEY).orderBy("start", F.desc("finish"))
    reach = F.coalesce(F.max("finish").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    merged = private_spans(docs).withColumn("reach", reach).withColumn("first", F.when(F.col("start") >= F.col("reach"), F.col("start")))
    merged = merged.withColumn("first", F.last("first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy(*KEY, "first").agg(F.max("finish").alias("finish"), F.min_by("kind", "start").alias("kind"))
    cuts = merged.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("first", "finish", "kind"))).alias("_cuts"))
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "_cuts")
    joined = docs.withColumn("_own", text_digest(F.col("text"))).join(
        cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")), "left"
    )
    masked = F.expr(
        "concat(array_join(transform(_cuts, (c, i) -> concat(substring(text, int(if(i = 0, 0, _cuts[i - 1].finish)) + 1,"
        " int(c.first - if(i = 0, 0, _cuts[i - 1].finish))), '<', upper(c.kind), '>')), ''),"
        " substring(text, int(element_at(_cuts, -1).finish) + 1))"
    )
    out = joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return out.select(docs.columns)
