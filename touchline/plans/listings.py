"""Searches, filters and paged listings of players, games and transfers.

A listing is ranked as a whole: every row gets its rank and page number in
one distributed job (:func:`touchline.operators.global_rank`), so any page
can be read by filtering on ``page`` instead of paying ``OFFSET`` per page.
Blank filter parameters add no predicate; given ones combine with AND.
Text matching and text ordering ignore case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import age_years, folded, text_contains, text_equals
from ..model import Tables
from ..operators import global_rank, only_keys
from .joins import games_with_clubs, players_with_club, transfers_with_player

AS_OF = "2025-06-30"

PLAYER_SORT_KEYS = ("name", "market_value", "date_of_birth", "age", "position", "country_of_citizenship", "club_name")
PLAYER_TEXT_KEYS = ("name", "position", "country_of_citizenship", "club_name")
GAME_SORT_KEYS = ("date", "season", "home_club", "away_club", "competition", "home_goals", "away_goals", "stadium", "attendance")


def _given(v) -> bool:
    return v is not None and str(v).strip() != ""


def _as_int(v) -> int | None:
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


def _page(rank: str, per_page: int) -> Column:
    return F.ceil(F.col(rank) / F.lit(per_page)).cast("long")


def search_players(db: Tables, text: str | None = "ber") -> DataFrame:
    """Players whose name, position, citizenship or club name contains ``text``."""
    p = players_with_club(db)
    if _given(text):
        p = p.filter(
            F.coalesce(text_contains("name", text), F.lit(False))
            | F.coalesce(text_contains("position", text), F.lit(False))
            | F.coalesce(text_contains("country_of_citizenship", text), F.lit(False))
            | F.coalesce(text_contains("club_name", text), F.lit(False))
        )
    return p


def filter_players(
    players: DataFrame,
    position=None,
    sub_position=None,
    country=None,
    club_id=None,
    foot=None,
    min_age=None,
    max_age=None,
    as_of: str = AS_OF,
) -> DataFrame:
    """Exact text filters (ignoring case and accents), club id and an inclusive age range."""
    p = players.withColumn("age", age_years("date_of_birth", as_of))
    for column, value in (
        ("position", position),
        ("sub_position", sub_position),
        ("country_of_citizenship", country),
        ("foot", foot),
    ):
        if _given(value):
            p = p.filter(text_equals(column, str(value)))
    club = _as_int(club_id) if _given(club_id) else None
    if club is not None:
        p = p.filter(F.col("current_club_id") == F.lit(club))
    lo = _as_int(min_age) if _given(min_age) else None
    hi = _as_int(max_age) if _given(max_age) else None
    if lo is not None:
        p = p.filter(F.col("age") >= lo)
    if hi is not None:
        p = p.filter(F.col("age") <= hi)
    return p


def filter_games(
    games: DataFrame,
    home=None,
    away=None,
    season=None,
    competition=None,
    date_from=None,
    date_to=None,
) -> DataFrame:
    """Filter games (already joined to club names) by name text, season, competition and dates."""
    g = games
    if _given(home):
        g = g.filter(text_contains("home_club", str(home)))
    if _given(away):
        g = g.filter(text_contains("away_club", str(away)))
    s = _as_int(season) if _given(season) else None
    if s is not None:
        g = g.filter(F.col("season") == F.lit(s))
    if _given(competition):
        g = g.filter(F.col("competition_id") == F.lit(str(competition)))
    if _given(date_from):
        g = g.filter(F.col("date") >= F.lit(str(date_from)).cast("date"))
    if _given(date_to):
        g = g.filter(F.col("date") <= F.lit(str(date_to)).cast("date"))
    return g


def search_transfers(transfers: DataFrame, text: str | None = "lin") -> DataFrame:
    """Transfers whose copied player name contains ``text``."""
    if not _given(text):
        return transfers
    return transfers.filter(text_contains("player_name", text))


def _ordered(c: Column, descending: bool) -> Column:
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def list_players(
    db: Tables,
    as_of: str = AS_OF,
    order_by: str = "name",
    direction: str = "asc",
    per_page: int = 50,
    search=None,
    **filters,
) -> DataFrame:
    """Every matching player with club name and age, ranked and paged."""
    base = search_players(db, search)
    p = filter_players(base, as_of=as_of, **filters)
    key = order_by if order_by in PLAYER_SORT_KEYS else "name"
    descending = str(direction).lower() == "desc"
    sort_col = folded(key) if key in PLAYER_TEXT_KEYS else F.col(key)
    ranked = global_rank(p, [_ordered(sort_col, descending), F.col("player_id").asc()])
    return ranked.select(
        "player_id",
        "name",
        "position",
        "sub_position",
        "country_of_citizenship",
        "date_of_birth",
        "age",
        "market_value",
        "current_club_id",
        "club_name",
        "rank",
        _page("rank", per_page).alias("page"),
    )


def list_games(db: Tables, sort: str = "date", order: str = "desc", per_page: int = 10, **filters) -> DataFrame:
    """Every game with both clubs stored, filtered, ranked and paged."""
    per_page = per_page if isinstance(per_page, int) and per_page >= 1 else 10
    g = filter_games(games_with_clubs(db), **filters)
    key = sort if sort in GAME_SORT_KEYS else "date"
    descending = order != "asc"
    keys = {
        "date": F.col("date"),
        "season": F.col("season"),
        "home_club": folded("home_club"),
        "away_club": folded("away_club"),
        "competition": folded("competition_id"),
        "home_goals": F.col("home_club_goals") + F.col("away_club_goals"),
        "away_goals": F.col("away_club_goals"),
        "stadium": folded("stadium"),
        "attendance": F.col("attendance"),
    }
    ranked = global_rank(g, [_ordered(keys[key], descending), F.col("game_id").desc()])
    return ranked.select(
        "game_id",
        "date",
        "season",
        "home_club",
        "away_club",
        "home_club_goals",
        "away_club_goals",
        "stadium",
        "attendance",
        "competition_id",
        "rank",
        _page("rank", per_page).alias("page"),
    )


def list_transfers(db: Tables, search=None, per_page: int = 20) -> DataFrame:
    """Every transfer newest first with the player's profile fields, ranked and paged."""
    t = search_transfers(transfers_with_player(db), search)
    ranked = global_rank(t, [F.col("transfer_date").desc_nulls_last(), F.col("transfer_id").asc()])
    return ranked.select(
        "transfer_id",
        "transfer_date",
        "transfer_season",
        "player_id",
        "player_name",
        "from_club_name",
        "to_club_name",
        "transfer_fee",
        "market_value_in_eur",
        "country_of_citizenship",
        "date_of_birth",
        "position",
        "image_url",
        "birth_year",
        "rank",
        _page("rank", per_page).alias("page"),
    )


def page_totals(df: DataFrame, per_page: int) -> DataFrame:
    """One row: ``per_page``, the row count and the page count (rounded up; 0 rows give 0 pages)."""
    n = F.count(F.lit(1))
    return df.agg(
        F.lit(per_page).cast("int").alias("per_page"),
        n.cast("long").alias("total_rows"),
        F.ceil(n / F.lit(per_page)).cast("long").alias("total_pages"),
    )


def listing_totals(db: Tables) -> DataFrame:
    """Row and page counts of the three listings under default parameters."""
    parts = [
        page_totals(db.players, 50).select(F.lit("players").alias("listing"), "*"),
        page_totals(games_with_clubs(db), 10).select(F.lit("games").alias("listing"), "*"),
        page_totals(db.transfers, 20).select(F.lit("transfers").alias("listing"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FEW_LOOKUPS = 1000
FACETS = ("position", "sub_position", "country_of_citizenship", "foot")


def _distinct_folded(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Distinct values ignoring case and accents, each shown by its smallest spelling."""
    return (
        df.filter(F.col(value).isNotNull() & (F.col(value) != ""))
        .groupBy(*group, folded(value).alias("_k"))
        .agg(F.min(value).alias(value))
    )


def player_facets(players: DataFrame) -> DataFrame:
    """Distinct position, sub-position, citizenship and foot values offered as filters."""
    long = players.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in FACETS]))
    )
    d = _distinct_folded(long, ["facet"], "value")
    from ..operators import top_n

    ranked = top_n(d, ["facet"], [F.col("_k").asc(), F.col("value").asc()], None)
    return ranked.select("facet", "value", F.col("rank").cast("long").alias("rank"))


def sub_positions(players: DataFrame, position: str | None = "Midfield") -> DataFrame:
    """Distinct non-blank sub-positions, optionally within one position."""
    p = players
    if position is not None:
        p = p.filter(text_equals("position", position))
    d = _distinct_folded(p, [], "sub_position")
    ranked = global_rank(d, [F.col("_k").asc(), F.col("sub_position").asc()])
    return ranked.select("sub_position", F.col("rank").cast("long").alias("rank"))


def entity_directory(db: Tables) -> DataFrame:
    """Id-and-name pick lists of clubs, players and competitions, plus competitions by country."""
    text_id = F.col("id_num").cast("string")
    clubs = db.clubs.select(F.lit("club").alias("kind"), F.col("club_id").alias("id_num"), "name")
    players = db.players.select(F.lit("player").alias("kind"), F.col("player_id").alias("id_num"), "name")
    out = []
    for part in (clubs, players):
        ranked = global_rank(part, [folded("name").asc_nulls_first(), F.col("id_num").asc()])
        out.append(ranked.select("kind", text_id.alias("id"), "name", F.lit(None).cast("string").alias("country_name"), "rank"))
    comps = db.competitions.select(F.col("competition_id").alias("id"), F.col("competition_name").alias("name"), "country_name")
    by_name = global_rank(comps, [folded("name").asc_nulls_first(), F.col("id").asc()])
    out.append(by_name.select(F.lit("competition").alias("kind"), "id", "name", F.lit(None).cast("string").alias("country_name"), "rank"))
    by_country = global_rank(
        comps, [folded("country_name").asc_nulls_first(), folded("name").asc_nulls_first(), F.col("id").asc()]
    )
    out.append(by_country.select(F.lit("competition_by_country").alias("kind"), "id", "name", "country_name", "rank"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.withColumn("rank", F.col("rank").cast("long"))


def lookup_by_key(players: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole stored player rows for requested ids; unknown ids give no row.

    Up to ``FEW_LOOKUPS`` ids become a filter that the scan uses to skip what
    cannot hold them; more are joined.
    """
    wanted = keys.select("player_id").dropna().distinct()
    few = [r[0] for r in wanted.limit(FEW_LOOKUPS + 1).collect()]
    if len(few) <= FEW_LOOKUPS:
        return players.filter(F.col("player_id").isin(few))
    return only_keys(players, wanted, "player_id")
