"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the stored tables, feeds and edit logs as
``<name>.parquet``.  Jobs that change tables write their results to a new
folder (see :mod:`touchline.session`) and never touch their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import model
from .functions import folded, parse_integer
from .operators import global_rank, requested
from .plans import benchmarks, doubles, ingest, listings, market, matching, peers, rivalry, seasons
from .plans.joins import clubs_with_competition as _clubs_with_competition
from .plans.joins import games_with_clubs as _games_with_clubs
from .plans.joins import players_with_club as _players_with_club
from .plans.joins import transfers_with_player as _transfers_with_player
from .session import new_output_dir
from .sources import commit_tables, feeds_from_texts, read_feed, read_json, read_tables, write_json, write_tables


def _db(spark: SparkSession, root: str) -> model.Tables:
    return model.load_tables(spark, root)


# --- club pairs -------------------------------------------------------------


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.head_to_head(model.read_table(spark, root, "games"))


def games_between_clubs(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.games_between_clubs(model.read_table(spark, root, "games"))


def last_meetings(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.last_meetings(_db(spark, root))


def biggest_win(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.biggest_win(_db(spark, root))


def top_transfer_between(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.top_transfer_between(model.read_table(spark, root, "transfers"))


def squad_values(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.squad_values(_db(spark, root))


def club_game_record(spark: SparkSession, root: str) -> DataFrame:
    return rivalry.club_game_record(model.read_table(spark, root, "games"))


def league_tables(spark: SparkSession, root: str) -> DataFrame:
    return seasons.league_tables(model.read_table(spark, root, "games"), model.read_table(spark, root, "competitions"))


def rivalry_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the nested pair reports as JSON to a new folder and return them read back."""
    report = rivalry.rivalry_report(_db(spark, root))
    path = new_output_dir(spark, "rivalry_report")
    write_json(report, path)
    return read_json(spark, path, report.schema)


def form_rivalry_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports of the club pairs that transfer forms name by id, as a desk needs them while it enters a deal."""
    forms = model.read_table(spark, root, "transfer_edits")
    pairs = forms.select(parse_integer("from_club_id", "bigint").alias("first_id"), parse_integer("to_club_id", "bigint").alias("second_id"))
    return rivalry.rivalry_report(_db(spark, root), pairs=requested(pairs.dropna()))


def export_head_to_head_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every pair's record as JSON lines with null fields kept, and read them back."""
    record = rivalry.head_to_head(model.read_table(spark, root, "games"))
    path = new_output_dir(spark, "head_to_head_json")
    write_json(record, path)
    return read_json(spark, path, record.schema)


# --- entity joins -----------------------------------------------------------


def players_with_club(spark: SparkSession, root: str) -> DataFrame:
    return _players_with_club(_db(spark, root)).select(
        "player_id", "name", "current_club_id", "club_name", "club_average_age", "club_competition_id"
    )


def games_with_clubs(spark: SparkSession, root: str) -> DataFrame:
    return _games_with_clubs(_db(spark, root))


def transfers_with_player(spark: SparkSession, root: str) -> DataFrame:
    return _transfers_with_player(_db(spark, root)).select(
        "transfer_id",
        "player_id",
        "player_name",
        "country_of_citizenship",
        "date_of_birth",
        "birth_year",
        "position",
        "image_url",
    )


def clubs_with_competition(spark: SparkSession, root: str) -> DataFrame:
    c = _clubs_with_competition(_db(spark, root))
    ranked = global_rank(c, [folded("name").asc_nulls_first(), F.col("club_id").asc()], "list_rank")
    return ranked.select(
        "club_id",
        "name",
        "competition_id",
        "competition_name",
        "country_name",
        "competition_type",
        "competition_sub_type",
        "list_rank",
    )


# --- listings ---------------------------------------------------------------


def search_players(spark: SparkSession, root: str) -> DataFrame:
    return listings.search_players(_db(spark, root)).select("player_id", "name", "club_name")


def filter_players(spark: SparkSession, root: str) -> DataFrame:
    p = model.read_table(spark, root, "players")
    out = listings.filter_players(p, position="Defender", foot="left", min_age=20, max_age=30)
    return out.select("player_id", "age")


def filter_games(spark: SparkSession, root: str) -> DataFrame:
    g = _games_with_clubs(_db(spark, root))
    out = listings.filter_games(g, home="real", season=2020, date_from="2020-01-01", date_to="2022-12-31")
    return out.select("game_id", "home_club", "away_club", "season", "date")


def search_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = model.read_table(spark, root, "transfers")
    return listings.search_transfers(t).select("transfer_id", "player_name")


def list_players(spark: SparkSession, root: str) -> DataFrame:
    return listings.list_players(_db(spark, root))


def list_games(spark: SparkSession, root: str) -> DataFrame:
    return listings.list_games(_db(spark, root))


def list_transfers(spark: SparkSession, root: str) -> DataFrame:
    return listings.list_transfers(_db(spark, root))


def listing_totals(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_totals(_db(spark, root))


def player_facets(spark: SparkSession, root: str) -> DataFrame:
    return listings.player_facets(model.read_table(spark, root, "players"))


def sub_positions(spark: SparkSession, root: str) -> DataFrame:
    return listings.sub_positions(model.read_table(spark, root, "players"))


def entity_directory(spark: SparkSession, root: str) -> DataFrame:
    return listings.entity_directory(_db(spark, root))


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored player rows for the player ids named in the player change log."""
    keys = model.read_table(spark, root, "player_edits").select("player_id").distinct()
    return listings.lookup_by_key(model.read_table(spark, root, "players"), keys)


# --- player benchmarks ------------------------------------------------------


def player_ages(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.player_ages(model.read_table(spark, root, "players"))


def player_status(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.player_status(model.read_table(spark, root, "players"))


def league_peers(spark: SparkSession, root: str) -> DataFrame:
    return peers.league_peers(model.read_table(spark, root, "clubs"))


def league_age(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.league_age(model.read_table(spark, root, "clubs")).drop("_k")


def club_active_value(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.club_active_value(model.read_table(spark, root, "players"))


def league_active_value(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.league_active_value(_db(spark, root)).drop("_k")


def player_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.player_benchmark(_db(spark, root))


def benchmark_labels(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.benchmark_labels(benchmarks.player_benchmark(_db(spark, root)))


def market_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks.market_value_quantiles(_db(spark, root))


def player_report(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested JSON page per player to a new folder and return them read back."""
    report = matching.player_report(_db(spark, root))
    path = new_output_dir(spark, "player_report")
    write_json(report, path)
    return read_json(spark, path, report.schema)


def edited_player_reports(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the players named in the player change log only, to look over what was edited."""
    keys = model.read_table(spark, root, "player_edits").select("player_id").dropna()
    return matching.player_report(_db(spark, root), keys=requested(keys))


# --- transfer market --------------------------------------------------------


def club_spending(spark: SparkSession, root: str) -> DataFrame:
    return market.club_spending(model.read_table(spark, root, "transfers")).drop("_k")


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return market.top_spenders(model.read_table(spark, root, "transfers"))


def high_spenders(spark: SparkSession, root: str) -> DataFrame:
    return market.high_spenders(model.read_table(spark, root, "transfers"))


def deal_values(spark: SparkSession, root: str) -> DataFrame:
    return market.deal_values(_db(spark, root))


def recent_deals(spark: SparkSession, root: str) -> DataFrame:
    return market.recent_deals(_db(spark, root))


def club_sides(spark: SparkSession, root: str) -> DataFrame:
    return market.club_sides(model.read_table(spark, root, "transfers")).select("transfer_id", "club_id", "direction")


def club_ledger(spark: SparkSession, root: str) -> DataFrame:
    return market.club_ledger(_db(spark, root))


def recent_ledger(spark: SparkSession, root: str) -> DataFrame:
    return market.recent_ledger(_db(spark, root)).select(
        "club_id", "rank", "transfer_id", "direction", "transfer_season", "transfer_date", "transfer_fee"
    )


def season_balance(spark: SparkSession, root: str) -> DataFrame:
    return market.season_balance(_db(spark, root))


def season_balance_full(spark: SparkSession, root: str) -> DataFrame:
    return market.season_balance_full(_db(spark, root))


def ledger_display(spark: SparkSession, root: str) -> DataFrame:
    return market.ledger_display(market.recent_ledger(_db(spark, root)))


def club_report(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested JSON page per stored club to a new folder and return them read back."""
    report = market.club_report(_db(spark, root))
    path = new_output_dir(spark, "club_report")
    write_json(report, path)
    return read_json(spark, path, report.schema)


def form_club_reports(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the clubs that transfer forms name by id only."""
    forms = model.read_table(spark, root, "transfer_edits")
    sides = forms.select(F.explode(F.array("from_club_id", "to_club_id")).alias("typed"))
    return market.club_report(_db(spark, root), keys=requested(sides.select(parse_integer("typed", "bigint").alias("club_id")).dropna()))


def career_stays(spark: SparkSession, root: str) -> DataFrame:
    return seasons.career_stays(model.read_table(spark, root, "transfers"))


def distinct_signings(spark: SparkSession, root: str) -> DataFrame:
    return market.distinct_signings(model.read_table(spark, root, "transfers"))


def stale_name_copies(spark: SparkSession, root: str) -> DataFrame:
    return market.stale_name_copies(_db(spark, root))


# --- name matching ----------------------------------------------------------


def match_names(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every typed player and club name of the transfer forms."""
    edits = model.read_table(spark, root, "transfer_edits")
    return matching.match_names(matching.typed_probes(edits), _db(spark, root))


def resolve_refs(spark: SparkSession, root: str) -> DataFrame:
    edits = model.read_table(spark, root, "transfer_edits")
    return matching.resolve_refs(edits, _db(spark, root)).drop("market_value")


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    edits = model.read_table(spark, root, "transfer_edits")
    terms = edits.select(F.col("player_manual").alias("term"))
    return matching.suggest_names(terms, model.read_table(spark, root, "players"))


def transfer_history(spark: SparkSession, root: str) -> DataFrame:
    return matching.transfer_history(_db(spark, root))


# --- loads, storage and integrity -------------------------------------------

FEEDS = {
    "competitions": "competition_feed",
    "clubs": "club_feed",
    "players": "player_feed",
    "games": "game_feed",
    "transfers": "transfer_feed",
}


def _feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_feed(spark, root, FEEDS[table])


def _commit_load(spark: SparkSession, name: str, table: str, res: ingest.LoadResult) -> DataFrame:
    report = ingest.load_report({table: res})
    out = commit_tables(spark, new_output_dir(spark, name), {table: res.table}, {"rejects": res.rejects, "report": report})
    return out[table]


def load_competitions_feed(spark: SparkSession, root: str) -> DataFrame:
    res = ingest.load_competitions(model.read_table(spark, root, "competitions"), _feed(spark, root, "competitions"))
    return _commit_load(spark, "load_competitions", "competitions", res)


def load_clubs_feed(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    res = ingest.load_clubs(db.clubs, _feed(spark, root, "clubs"), db.competitions)
    return _commit_load(spark, "load_clubs", "clubs", res)


def load_players_feed(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    res = ingest.load_players(db.players, _feed(spark, root, "players"), db.clubs)
    return _commit_load(spark, "load_players", "players", res)


def load_games_feed(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    res = ingest.load_games(db.games, _feed(spark, root, "games"), db.clubs, db.competitions)
    return _commit_load(spark, "load_games", "games", res)


def load_transfers_feed(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    res = ingest.load_transfers(db.transfers, _feed(spark, root, "transfers"), db.players, db.clubs)
    return _commit_load(spark, "load_transfers", "transfers", res)


def load_checked_all(spark: SparkSession, root: str) -> DataFrame:
    """Load all five feeds parents first; write the five tables and all rejects as one unit."""
    feeds = {t: _feed(spark, root, t) for t in model.TABLES}
    tables, rejects, results = ingest.load_checked(_db(spark, root), feeds)
    report = ingest.load_report(results)
    out = commit_tables(spark, new_output_dir(spark, "load_checked"), dict(tables.items()), {"rejects": rejects, "report": report})
    return out["report"]


def load_bulk_all(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load all five feeds without reference checks; write the tables; return loaded counts."""
    feeds = {t: _feed(spark, root, t) for t in model.TABLES}
    tables, report = ingest.load_bulk(_db(spark, root), feeds)
    out = commit_tables(spark, new_output_dir(spark, "load_bulk"), dict(tables.items()), {"report": report})
    return out["report"]


# What a loaded row is called in a load listing: its label and its amount, per table.
LISTED = {
    "competitions": ("competition_name", None),
    "clubs": ("name", "squad_size"),
    "players": ("name", "market_value"),
    "games": ("stadium", "attendance"),
    "transfers": ("player_name", "transfer_fee"),
}


def load_bulk_files(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load exports kept as CSV texts into empty tables; write the tables; list every loaded row."""
    empty = model.Tables(**{t: spark.createDataFrame([], model.schema(t)) for t in model.TABLES})
    tables, report = ingest.load_bulk(empty, feeds_from_texts(model.read_table(spark, root, "export_files")))
    out = commit_tables(spark, new_output_dir(spark, "load_bulk_files"), dict(tables.items()), {"report": report})
    listing = None
    for name, (label, amount) in LISTED.items():
        rows = out[name].select(
            F.lit(name).alias("table_name"),
            F.col(model.KEYS[name]).cast("string").alias("row_id"),
            F.col(label).alias("label"),
            (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"),
        )
        listing = rows if listing is None else listing.unionByName(rows)
    return listing


def undouble_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the player and game feeds, drop rows stored twice, and write players, games and transfers."""
    db = _db(spark, root)
    players = ingest.load_players(db.players, _feed(spark, root, "players"), db.clubs).table
    games = ingest.load_games(db.games, _feed(spark, root, "games"), db.clubs, db.competitions).table
    new, dropped = doubles.undouble(db.with_table("players", players).with_table("games", games))
    tables = {t: new.get(t) for t in ("players", "games", "transfers")}
    return commit_tables(spark, new_output_dir(spark, "undouble_loads"), tables, {"dropped": dropped})["dropped"]


def store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the five tables under their declared schemas (games by season) and read them back."""
    db = _db(spark, root)
    out = new_output_dir(spark, "store_tables")
    write_tables(db, out)
    back = read_tables(spark, out)
    rows = []
    for name, df in db.items():
        rows.append((name, df.count(), back.get(name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint")


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.integrity_audit(_db(spark, root))


def recode_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Recode Turkey to Türkiye in citizenship; write the new players table; return the changed rows."""
    table, changed = ingest.recode_citizenship(model.read_table(spark, root, "players"))
    out = commit_tables(spark, new_output_dir(spark, "recode_citizenship"), {"players": table}, {"changes": changed})
    return out["changes"]
