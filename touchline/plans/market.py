"""Transfer market analytics: spending, deals, club ledgers and season balances.

Spending groups by the destination club *name copied on the transfer*, not
by id, ignoring case and accents.  Ledgers list every club's transfers in
and out; the "recent" forms keep each club's fifty latest rows with a
``row_number`` filter that Spark pre-limits in every map task, so the
placeholder clubs on a tenth of all moves do not overload one task.

``keys`` narrows a ledger or balance to requested clubs (club_id): only their
transfers are ranked and joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import folded
from ..model import Tables
from ..operators import only_keys, top_n


def club_spending(transfers: DataFrame) -> DataFrame:
    """Total positive fees and their count per copied destination club name."""
    t = transfers.filter(F.col("transfer_fee") > 0)
    return t.groupBy(folded("to_club_name").alias("_k")).agg(
        F.min("to_club_name").alias("to_club_name"),
        F.sum("transfer_fee").alias("total_spent"),
        F.count(F.lit(1)).alias("transfer_count"),
    )


def _ranked_head(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-k), numbered from 1."""
    from pyspark.sql import Window

    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_spenders(transfers: DataFrame, n: int = 10) -> DataFrame:
    s = club_spending(transfers)
    order = [F.col("total_spent").desc(), F.col("_k").asc_nulls_first()]
    return _ranked_head(s, order, n).select("rank", "to_club_name", "total_spent", "transfer_count")


def high_spenders(transfers: DataFrame, factor: float = 0.2, n: int = 5) -> DataFrame:
    """Names whose total exceeds ``factor`` times the mean club total, top ``n`` by total."""
    s = club_spending(transfers)
    # The top n and the mean are both partial aggregates over the same totals; only n rows meet the mean.
    order = [F.col("total_spent").desc(), F.col("_k").asc_nulls_first()]
    threshold = s.agg((F.lit(factor) * F.avg("total_spent")).alias("threshold")).scalar()
    top = _ranked_head(s, order, n).withColumn("threshold", threshold)
    return top.filter(F.col("total_spent") > F.col("threshold")).select(
        "rank", "to_club_name", "total_spent", "transfer_count", "threshold"
    )


def deal_values(db: Tables) -> DataFrame:
    """Paid transfers against the player's current value: value deal or overpaid."""
    p = db.players.filter(F.col("market_value") > 0).select("player_id", "market_value")
    t = db.transfers.filter(F.col("transfer_fee") > 0).join(p, "player_id", "inner")
    diff = F.col("market_value") - F.col("transfer_fee")
    return t.select(
        "transfer_id",
        "player_id",
        "player_name",
        "transfer_date",
        "transfer_fee",
        "market_value",
        diff.alias("value_diff"),
        F.when(diff >= 0, "Value Deal").otherwise("Overpaid").alias("verdict"),
    )


def recent_deals(db: Tables, n: int = 50) -> DataFrame:
    order = [F.col("transfer_date").desc_nulls_last(), F.col("transfer_id").asc()]
    return _ranked_head(deal_values(db), order, n).select(
        "rank", "transfer_id", "player_name", "transfer_date", "transfer_fee", "market_value", "value_diff", "verdict"
    )


def club_sides(transfers: DataFrame) -> DataFrame:
    """Each transfer once per club involved: ``in`` for the destination, ``out`` for the origin."""
    sides = transfers.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.col("to_club_id").alias("club_id"), F.lit("in").alias("direction")),
                F.struct(
                    F.when(F.col("from_club_id") != F.col("to_club_id"), F.col("from_club_id"))
                    .when(F.col("to_club_id").isNull(), F.col("from_club_id"))
                    .alias("club_id"),
                    F.lit("out").alias("direction"),
                ),
            )
        ),
    )
    return sides.filter(F.col("club_id").isNotNull())


LEDGER_COLUMNS = [
    "club_id",
    "transfer_id",
    "direction",
    "transfer_date",
    "transfer_season",
    "player_name",
    "from_club_id",
    "to_club_id",
    "from_club_name",
    "to_club_name",
    "transfer_fee",
    "transfer_market_value",
    "current_market_value",
    "position",
    "country_of_citizenship",
]


def _sides(db: Tables, keys: DataFrame | None) -> DataFrame:
    return only_keys(club_sides(db.transfers.drop("from_club_name", "to_club_name")), keys, "club_id")


def ledger_sides(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Every stored club's transfers in and out, before names and player fields are attached."""
    return _sides(db, keys).join(db.clubs.select("club_id"), "club_id", "left_semi")


def enrich_ledger(sides: DataFrame, db: Tables, with_player: bool = True) -> DataFrame:
    """Attach current club names and (optionally) the player's current value, position and citizenship."""
    names_from = db.clubs.select(F.col("club_id").alias("from_club_id"), F.col("name").alias("from_club_name"))
    names_to = db.clubs.select(F.col("club_id").alias("to_club_id"), F.col("name").alias("to_club_name"))
    led = sides.join(names_from, "from_club_id", "left").join(names_to, "to_club_id", "left")
    led = led.withColumn("transfer_market_value", F.col("market_value_in_eur"))
    if with_player:
        p = db.players.select(
            "player_id",
            F.col("market_value").alias("current_market_value"),
            "position",
            "country_of_citizenship",
        )
        led = led.join(p, "player_id", "left")
    else:
        led = led.withColumns(
            {
                "current_market_value": F.lit(None).cast("double"),
                "position": F.lit(None).cast("string"),
                "country_of_citizenship": F.lit(None).cast("string"),
            }
        )
    extra = [c for c in ("rank",) if c in sides.columns]
    return led.select(LEDGER_COLUMNS + extra)


def club_ledger(db: Tables, with_player: bool = True, keys: DataFrame | None = None) -> DataFrame:
    """Every stored club's transfers in and out, with current club names and player fields."""
    return enrich_ledger(ledger_sides(db, keys), db, with_player)


def ledger_order() -> list[Column]:
    """Season text descending, then date descending (NULL last), then transfer id."""
    return [
        F.col("transfer_season").desc_nulls_last(),
        F.col("transfer_date").desc_nulls_last(),
        F.col("transfer_id").asc(),
    ]


def recent_ledger(db: Tables, n: int | None = 50, keys: DataFrame | None = None) -> DataFrame:
    """Each club's ``n`` latest ledger rows by season text, then date, both descending."""
    # Cut to n rows per club first, so names and player fields are joined to the kept rows only.
    # Ranking comes before the join to stored clubs: each map task then sends at most n rows of a hot club.
    ranked = top_n(_sides(db, keys), ["club_id"], ledger_order(), n)
    ranked = ranked.join(db.clubs.select("club_id"), "club_id", "left_semi")
    return enrich_ledger(ranked.withColumn("rank", F.col("rank").cast("int")), db)


def _season_totals(ledger: DataFrame) -> DataFrame:
    fee = F.coalesce(F.col("transfer_fee"), F.lit(0.0))
    is_in = F.col("direction") == "in"
    return ledger.groupBy("club_id", "transfer_season").agg(
        F.count_if(is_in).alias("transfers_in"),
        F.count_if(~is_in).alias("transfers_out"),
        F.sum(F.when(is_in, fee).otherwise(F.lit(0.0))).alias("spent"),
        F.sum(F.when(~is_in, fee).otherwise(F.lit(0.0))).alias("earned"),
    )


def season_balance(db: Tables, n: int = 50, keys: DataFrame | None = None) -> DataFrame:
    """Per club and season: moves in and out, spent and earned, over the club's recent ledger."""
    totals = _season_totals(recent_ledger(db, n, keys))
    ranked = top_n(totals, ["club_id"], [F.col("transfer_season").desc()], None, "season_rank")
    return ranked.withColumn("season_rank", F.col("season_rank").cast("int"))


def season_balance_full(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per club and season over all the club's transfers, with net = earned - spent."""
    totals = _season_totals(ledger_sides(db, keys))
    return totals.withColumn("net", F.col("earned") - F.col("spent"))


def euro_text(amount: Column, empty: str) -> Column:
    """'€' and whole euros with thousands separators (half to even); NULL or 0 gives ``empty``."""
    whole = F.format_number(F.bround(amount, 0), 0)
    return F.when(amount.isNull() | (amount == 0), F.lit(empty)).otherwise(F.concat(F.lit("€"), whole))


def _party_text(name: str, club: str) -> Column:
    return (
        F.when(F.col(name).isNotNull() & (F.col(name) != ""), F.col(name))
        .when(F.col(club) == F.col("club_id"), F.lit("This Club"))
        .otherwise(F.lit("-"))
    )


def ledger_display(ledger: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Report text for ledger rows: ISO dates, euro amounts and fallbacks; ``keep`` names ledger columns to show beside it."""
    return ledger.select(
        "club_id",
        "rank",
        *keep,
        F.coalesce(F.date_format("transfer_date", "yyyy-MM-dd"), F.lit("-")).alias("date_text"),
        _party_text("from_club_name", "from_club_id").alias("from_text"),
        _party_text("to_club_name", "to_club_id").alias("to_text"),
        euro_text(F.col("transfer_fee"), "Free").alias("fee_text"),
        euro_text(F.col("transfer_market_value"), "-").alias("value_text"),
        euro_text(F.col("current_market_value"), "-").alias("current_text"),
    )


def distinct_signings(transfers: DataFrame) -> DataFrame:
    """Distinct players signed and moves per destination club (exact count, two-stage aggregate)."""
    t = transfers.filter(F.col("to_club_id").isNotNull() & F.col("player_id").isNotNull())
    per_player = t.groupBy("to_club_id", "player_id").agg(F.count(F.lit(1)).alias("_m"))
    return per_player.groupBy("to_club_id").agg(
        F.count(F.lit(1)).alias("signings"), F.sum("_m").cast("long").alias("moves")
    )


def stale_name_copies(db: Tables) -> DataFrame:
    """Transfers whose copied player or club names differ from the current stored names."""
    clubs = db.clubs.select("club_id", F.col("name").alias("current"))
    players = db.players.select("player_id", F.col("name").alias("current"))
    t = db.transfers
    parts = []
    for field, id_col, names, key in (
        ("from_club_name", "from_club_id", clubs, "club_id"),
        ("to_club_name", "to_club_id", clubs, "club_id"),
        ("player_name", "player_id", players, "player_id"),
    ):
        j = t.select("transfer_id", F.col(id_col).alias(key), F.col(field).alias("copied")).join(names, key, "inner")
        stale = F.col("copied").isNull() | (folded("copied") != folded("current"))
        parts.append(j.filter(stale).select("transfer_id", F.lit(field).alias("field"), "copied", "current"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def club_report(db: Tables, n: int = 50, page_size: int = 50, keys: DataFrame | None = None) -> DataFrame:
    """Nested club pages: profile, league peers and the recent ledger by season.

    The ledger is at most ``n`` rows per club, but a club has as many peers
    as its competition has clubs, so peers are split into pages of
    ``page_size``: one row per club and peer page.  Page 1 (present for
    every stored club) carries the seasons; later pages carry only peers.
    """
    from .joins import clubs_with_competition
    from .peers import league_peers

    shown = ledger_display(recent_ledger(db, n, keys), LEDGER_COLUMNS[1:])
    seasons = shown.groupBy("club_id", "transfer_season").agg(
        F.count_if(F.col("direction") == "in").alias("transfers_in"),
        F.count_if(F.col("direction") == "out").alias("transfers_out"),
        F.sum(F.when(F.col("direction") == "in", F.coalesce("transfer_fee", F.lit(0.0))).otherwise(0.0)).alias("spent"),
        F.sum(F.when(F.col("direction") == "out", F.coalesce("transfer_fee", F.lit(0.0))).otherwise(0.0)).alias("earned"),
        F.sort_array(
            F.collect_list(
                F.struct("rank", "transfer_id", "direction", "player_name", "date_text", "from_text", "to_text", "fee_text", "value_text", "current_text")
            )
        ).alias("transfers"),
    )
    seasons = seasons.withColumns(
        {"spent_text": euro_text(F.col("spent"), "€0"), "earned_text": euro_text(F.col("earned"), "€0")}
    )
    by_club = seasons.groupBy("club_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "transfer_season", "transfers_in", "transfers_out", "spent", "earned", "spent_text", "earned_text", "transfers"
                )
            ),
            asc=False,
        ).alias("seasons")
    )
    profile = clubs_with_competition(db, keys).select(
        "club_id",
        F.struct(
            "name",
            "club_code",
            "squad_size",
            "average_age",
            "stadium_name",
            "stadium_seats",
            "url",
            "competition_id",
            "competition_name",
            "country_name",
            "competition_type",
        ).alias("profile"),
    )
    # Peers come last: their lists are built where the finished club rows are and never move.
    pages = league_peers(db.clubs, keys=keys, about=profile.join(by_club, "club_id", "left"), page_size=page_size)
    return pages.select(
        "club_id",
        "page",
        "profile",
        "peers",
        F.when(F.col("page") == 1, F.coalesce("seasons", F.array())).otherwise(F.array()).alias("seasons"),
    )
