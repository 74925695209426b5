"""Batch changes: inserts, updates, deletes and re-keys applied as change sets.

Each function takes the stored tables and a DataFrame of changes (every
change carries a unique ``seq`` giving its order) and returns new tables
plus one outcome row per change.  Nothing is changed in place: callers
write the new tables to a new folder as one unit.

"The last valid change per key wins" is a ``max_by(..., seq)`` aggregate,
which combines map-side, so a popular key edited many times costs no more
than any other.  Updates *replace* the listed columns: a NULL in a change
clears the stored value.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from ..functions import folded, parse_double, parse_strict_ymd, strip_ws
from ..model import Tables
from ..operators import number_in_order
from ..session import materialize
from .matching import resolve_refs

AS_OF = "2025-06-30"
CREATED_AT = "2025-06-30 00:00:00"

CLUB_FIELDS = ["club_code", "name", "squad_size", "average_age", "stadium_name", "stadium_seats", "url", "competition_id"]
GAME_FIELDS = ["date", "season", "home_club_goals", "away_club_goals", "stadium", "attendance", "competition_id"]
PLAYER_UPDATE_FIELDS = ["last_season", "position", "sub_position", "foot", "market_value", "image_url"]
PLAYER_TEXT = ["name", "country_of_citizenship", "position", "sub_position", "foot", "image_url"]
PLAYER_NUMBERS = ["current_club_id", "last_season", "market_value"]
BATCH_CHANGES = 1_000_000
RUN_PIECE = 100_000


def _too_long(table: str, columns: list[str]) -> Column:
    """Any of ``columns`` longer than its declared length."""
    lengths = model.lengths(table)
    checks = [F.coalesce(F.char_length(c) > lengths[c], F.lit(False)) for c in columns if c in lengths]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def _stored_flag(df: DataFrame, column: str, parents: DataFrame, key: str, flag: str, fold: bool = False) -> DataFrame:
    """Add boolean ``flag``: ``column`` names a stored parent row."""
    if fold:
        keys = parents.select(folded(key).alias("_pk")).distinct().withColumn(flag, F.lit(True))
        j = df.withColumn("_pk", folded(column)).join(keys, "_pk", "left").drop("_pk")
    else:
        keys = parents.select(F.col(key).alias("_pk")).distinct().withColumn(flag, F.lit(True))
        j = df.withColumn("_pk", F.col(column)).join(keys, "_pk", "left").drop("_pk")
    return j.withColumn(flag, F.coalesce(flag, F.lit(False)))


def _first_accepted(d: DataFrame, key: str, missing: Column, taken: Column, failure: Column) -> DataFrame:
    """Sequential keep-first: per key, the first row that passes every check is accepted.

    Rows after it are duplicates; rows before it failed a check of their own.
    """
    d = d.withColumn("_missing", missing).withColumn("_taken", taken).withColumn("_failure", failure)
    ok = ~F.col("_missing") & ~F.col("_taken") & F.col("_failure").isNull()
    first = d.filter(ok).groupBy(key).agg(F.min("seq").alias("_first"))
    d = d.join(first, key, "left")
    reason = (
        F.when(F.col("_missing"), "missing")
        .when(F.col("_taken") | (F.col("seq") > F.col("_first")), "duplicate")
        .when(F.col("seq") == F.col("_first"), F.lit(None))
        .otherwise(F.col("_failure"))
    )
    return d.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )


# --- clubs ------------------------------------------------------------------


def insert_clubs(db: Tables, rows: DataFrame, created_at: str = CREATED_AT) -> tuple[Tables, DataFrame]:
    """Insert clubs: a non-zero id and a name are required, ids are unique, competitions must exist."""
    d = _stored_flag(rows, "club_id", db.clubs, "club_id", "_stored")
    d = _stored_flag(d, "competition_id", db.competitions, "competition_id", "_comp_ok", fold=True)
    missing = F.col("club_id").isNull() | (F.col("club_id") == 0) | F.col("name").isNull()
    failure = F.when(F.col("competition_id").isNotNull() & ~F.col("_comp_ok"), "unknown_competition").when(
        _too_long("clubs", ["club_code", "name", "stadium_name", "url", "competition_id"]), "too_long"
    )
    d = materialize(_first_accepted(d, "club_id", missing, F.col("_stored"), failure))
    accepted = d.filter(F.col("outcome") == "accepted").withColumns(
        {"squad_size": F.coalesce("squad_size", F.lit(0)), "created_at": F.lit(created_at).cast("timestamp")}
    )
    new = db.with_table("clubs", db.clubs.unionByName(model.conform(accepted, "clubs")))
    return new, d.select("seq", "club_id", "outcome", "reason")


def _latest(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the fields of the change with the highest seq."""
    return changes.groupBy(key).agg(
        F.max_by(F.struct("seq", *fields), F.col("seq")).alias("_c")
    ).select(key, "_c.*")


def _replace(stored: DataFrame, latest: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Stored rows with ``fields`` replaced (NULLs included) where a change matched."""
    renamed = latest.select(key, F.lit(True).alias("_hit"), *[F.col(f).alias(f"_new_{f}") for f in fields])
    j = stored.join(renamed, key, "left")
    for f in fields:
        j = j.withColumn(f, F.when(F.col("_hit"), F.col(f"_new_{f}")).otherwise(F.col(f)))
    return j.select(stored.columns)


def update_clubs(db: Tables, changes: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Replace every field but id and created_at from the latest valid change per club.

    Returns the new tables, the new values per changed club and the rejects.
    Transfers keep the club names they copied.
    """
    d = _stored_flag(changes, "competition_id", db.competitions, "competition_id", "_comp_ok", fold=True)
    reason = F.when(F.col("name").isNull(), "missing").when(
        F.col("competition_id").isNotNull() & ~F.col("_comp_ok"), "unknown_competition"
    )
    d = materialize(d.withColumn("reason", reason))
    valid = d.filter(F.col("reason").isNull()).join(db.clubs.select("club_id"), "club_id", "left_semi")
    latest = materialize(_latest(valid, "club_id", CLUB_FIELDS))
    new = db.with_table("clubs", _replace(db.clubs, latest, "club_id", CLUB_FIELDS))
    rejects = d.filter(F.col("reason").isNotNull()).select("seq", "club_id", "reason")
    return new, latest.select("club_id", *CLUB_FIELDS, "seq"), rejects


def delete_clubs(db: Tables, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete clubs and their home and away games; clear their ids on players and transfers."""
    k = keys.select("club_id").distinct().join(db.clubs.select("club_id"), "club_id", "left_semi")
    k = materialize(k)
    gone = k.select(F.col("club_id").alias("_gone"), F.lit(True).alias("_hit"))
    sides = db.games.select("game_id", F.explode(F.array("home_club_id", "away_club_id")).alias("_gone"))
    dead_games = sides.join(gone, "_gone", "left_semi").select("game_id").distinct()
    games = db.games.join(dead_games, "game_id", "left_anti")
    p = db.players.join(gone.withColumnRenamed("_gone", "current_club_id"), "current_club_id", "left")
    cleared_players = p.filter(F.col("_hit")).select("player_id")
    players = p.withColumn("current_club_id", F.when(F.col("_hit"), F.lit(None).cast("long")).otherwise(F.col("current_club_id"))).select(
        db.players.columns
    )
    t = db.transfers.join(
        gone.select(F.col("_gone").alias("from_club_id"), F.col("_hit").alias("_from_hit")), "from_club_id", "left"
    ).join(gone.select(F.col("_gone").alias("to_club_id"), F.col("_hit").alias("_to_hit")), "to_club_id", "left")
    fh, th = F.coalesce("_from_hit", F.lit(False)), F.coalesce("_to_hit", F.lit(False))
    t = materialize(t.withColumns({"_fh": fh, "_th": th}))
    transfers = t.withColumns(
        {
            "from_club_id": F.when(F.col("_fh"), F.lit(None).cast("long")).otherwise(F.col("from_club_id")),
            "to_club_id": F.when(F.col("_th"), F.lit(None).cast("long")).otherwise(F.col("to_club_id")),
        }
    ).select(db.transfers.columns)
    action = F.when(F.col("_fh") & F.col("_th"), "both_cleared").when(F.col("_fh"), "from_cleared").otherwise("to_cleared")
    report = (
        k.select(F.lit("clubs").alias("table_name"), F.col("club_id").alias("row_id"), F.lit("deleted").alias("action"))
        .unionByName(dead_games.select(F.lit("games").alias("table_name"), F.col("game_id").alias("row_id"), F.lit("deleted").alias("action")))
        .unionByName(cleared_players.select(F.lit("players").alias("table_name"), F.col("player_id").alias("row_id"), F.lit("club_cleared").alias("action")))
        .unionByName(
            t.filter(F.col("_fh") | F.col("_th")).select(
                F.lit("transfers").alias("table_name"), F.col("transfer_id").alias("row_id"), action.alias("action")
            )
        )
    )
    clubs = db.clubs.join(k, "club_id", "left_anti")
    return Tables(db.competitions, clubs, players, games, transfers), report


def rekey(db: Tables, table: str, mapping: DataFrame) -> tuple[Tables, DataFrame]:
    """Change the keys of ``table`` and every declared reference to them.

    ``mapping`` holds ``(old_id, new_id)``.  A row is ``not_found`` when the
    old key is not stored, ``clash`` when the new key is a stored key that
    is not itself being changed or is shared by two mapping rows, else
    ``rekeyed``.  The report counts, per mapping row and child table, the
    child rows whose reference changed (a row counts once even when two of
    its columns change).  Keys compare exactly.
    """
    key = model.KEYS[table]
    parent = db.get(table)
    m = mapping.select("old_id", "new_id")
    stored = parent.select(F.col(key).alias("_k"))
    olds = m.select(F.col("old_id").alias("_k")).distinct()
    shared = m.groupBy("new_id").agg(F.count(F.lit(1)).alias("_uses"))
    taken = stored.join(olds, "_k", "left_anti").select(F.col("_k").alias("new_id"), F.lit(True).alias("_taken"))
    d = (
        m.join(stored.select(F.col("_k").alias("old_id"), F.lit(True).alias("_known")), "old_id", "left")
        .join(shared, "new_id", "left")
        .join(taken, "new_id", "left")
    )
    outcome = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(F.col("_taken").isNotNull() | (F.col("_uses") > 1), "clash")
        .otherwise("rekeyed")
    )
    d = materialize(d.withColumn("outcome", outcome))
    ok = d.filter(F.col("outcome") == "rekeyed").select("old_id", "new_id")

    def remap(df: DataFrame, column: str) -> DataFrame:
        r = ok.select(F.col("old_id").alias(column), F.col("new_id").alias("_new"), F.lit(True).alias(f"_hit_{column}"))
        return df.join(r, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")

    new = {table: remap(parent, key).select(parent.columns)}
    children: dict[str, list[str]] = {}
    for ref in model.REFERENCES:
        if ref.parent == table:
            children.setdefault(ref.child, []).append(ref.column)
    report = d
    counted = []
    for child, cols in children.items():
        original = db.get(child)
        ckey = model.KEYS[child]
        df = original.withColumns({f"_orig_{c}": F.col(c) for c in cols})
        for c in cols:
            df = remap(df, c)
        parts = [df.filter(F.col(f"_hit_{c}")).select(ckey, F.col(f"_orig_{c}").alias("old_id")) for c in cols]
        hits = parts[0]
        for part in parts[1:]:
            hits = hits.unionByName(part)
        name = f"{child}_changed"
        report = report.join(hits.distinct().groupBy("old_id").agg(F.count(F.lit(1)).alias(name)), "old_id", "left")
        counted.append(name)
        new[child] = df.select(original.columns)
    rekeyed = F.col("outcome") == "rekeyed"
    report = report.select(
        "old_id",
        "new_id",
        "outcome",
        *[F.when(rekeyed, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c) for c in counted],
    )
    tables = db
    for name, df in new.items():
        tables = tables.with_table(name, df)
    return tables, report


def rekey_clubs(db: Tables, mapping: DataFrame) -> tuple[Tables, DataFrame]:
    """Change club ids and every reference to them on players, games and transfers."""
    return rekey(db, "clubs", mapping)


# --- competitions -----------------------------------------------------------


def delete_competitions(db: Tables, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete competitions with all their games and clear them on clubs (ids compare ignoring case and accents)."""
    k = keys.select(folded("competition_id").alias("_k")).distinct()
    comps = db.competitions.withColumn("_k", folded("competition_id"))
    dead = materialize(comps.join(k, "_k", "left_semi").select("competition_id", "_k"))
    dk = dead.select("_k").distinct().withColumn("_hit", F.lit(True))
    g = db.games.withColumn("_k", folded("competition_id")).join(dk, "_k", "left")
    dead_games = g.filter(F.col("_hit")).select("game_id")
    games = g.filter(F.col("_hit").isNull()).select(db.games.columns)
    c = db.clubs.withColumn("_k", folded("competition_id")).join(dk, "_k", "left")
    cleared = c.filter(F.col("_hit")).select("club_id")
    clubs = c.withColumn(
        "competition_id", F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("competition_id"))
    ).select(db.clubs.columns)
    competitions = comps.join(dk, "_k", "left_anti").select(db.competitions.columns)
    report = (
        dead.select(F.lit("competitions").alias("table_name"), F.col("competition_id").alias("row_id"), F.lit("deleted").alias("action"))
        .unionByName(dead_games.select(F.lit("games").alias("table_name"), F.col("game_id").cast("string").alias("row_id"), F.lit("deleted").alias("action")))
        .unionByName(cleared.select(F.lit("clubs").alias("table_name"), F.col("club_id").cast("string").alias("row_id"), F.lit("competition_cleared").alias("action")))
    )
    return Tables(competitions, clubs, db.players, games, db.transfers), report


# --- games ------------------------------------------------------------------


def insert_games(db: Tables, rows: DataFrame) -> tuple[Tables, DataFrame]:
    """Insert games with new ids M+1, M+2, ... in seq order; unknown clubs or competitions are rejected."""
    d = _stored_flag(rows, "home_club_id", db.clubs, "club_id", "_home_ok")
    d = _stored_flag(d, "away_club_id", db.clubs, "club_id", "_away_ok")
    d = _stored_flag(d, "competition_id", db.competitions, "competition_id", "_comp_ok", fold=True)
    reason = (
        F.when((F.col("home_club_id").isNotNull() & ~F.col("_home_ok")) | (F.col("away_club_id").isNotNull() & ~F.col("_away_ok")), "unknown_club")
        .when(F.col("competition_id").isNotNull() & ~F.col("_comp_ok"), "unknown_competition")
        .when(_too_long("games", ["stadium", "competition_id"]), "too_long")
    )
    d = materialize(d.withColumn("reason", reason))
    base = db.games.agg(F.max("game_id")).first()[0] or 0
    accepted = number_in_order(d.filter(F.col("reason").isNull()), "seq", "_n").withColumn("game_id", F.lit(base) + F.col("_n"))
    accepted = materialize(accepted)
    new = db.with_table("games", db.games.unionByName(model.conform(accepted, "games")))
    out = d.join(accepted.select("seq", F.col("game_id").alias("_new_id")), "seq", "left").select(
        "seq",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason",
        F.col("_new_id").alias("game_id"),
    )
    return new, out


def update_games(db: Tables, changes: DataFrame) -> tuple[Tables, DataFrame]:
    """Replace date, season, scores, stadium, attendance and competition from the latest real change per game."""
    stored = db.games.select("game_id", *[F.col(f).alias(f"_old_{f}") for f in GAME_FIELDS], F.lit(True).alias("_known"))
    d = _stored_flag(changes, "competition_id", db.competitions, "competition_id", "_comp_ok", fold=True).join(stored, "game_id", "left")
    same = F.lit(True)
    for f in GAME_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_old_{f}"))
    outcome = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(F.col("competition_id").isNotNull() & ~F.col("_comp_ok"), "unknown_competition")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    d = materialize(d.withColumn("outcome", outcome))
    latest = _latest(d.filter(F.col("outcome") == "updated"), "game_id", GAME_FIELDS)
    new = db.with_table("games", _replace(db.games, latest, "game_id", GAME_FIELDS))
    return new, d.select("seq", "game_id", "outcome")


def delete_by_key(stored: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rows by key; report each requested key as deleted or not_found."""
    k = keys.select(key).distinct()
    known = stored.select(key).withColumn("_known", F.lit(True))
    out = k.join(known, key, "left").select(
        key, F.when(F.col("_known"), "deleted").otherwise("not_found").alias("outcome")
    )
    return stored.join(k, key, "left_anti"), out


# --- transfers --------------------------------------------------------------


def _party_codes(resolved: DataFrame) -> DataFrame:
    """One row per form seq with each party's outcome, id, name and (players) value."""
    r = resolved.groupBy("seq").pivot("party", ["player", "from_club", "to_club"]).agg(
        F.first(F.struct("outcome", "resolved_id", "resolved_name", "market_value"))
    )
    return r


def _party_error(party: str) -> Column:
    o = F.col(party)["outcome"]
    bad = o.isin("conflict", "not_found", "ambiguous", "id_not_found")
    return F.when(bad, F.concat(F.lit(f"{party}_"), o))


def add_transfers(db: Tables, edits: DataFrame, as_of: str = AS_OF) -> tuple[Tables, DataFrame]:
    """Validate typed transfer forms and append the accepted ones; move players for future-dated moves."""
    forms = edits.filter(F.col("action") == "add").drop("transfer_id")
    parties = _party_codes(resolve_refs(forms, db))
    d = forms.join(parties, "seq", "left")
    pn, fn, tn = (F.col(p)["resolved_name"] for p in ("player", "from_club", "to_club"))
    same = fn.isNotNull() & tn.isNotNull() & (fn != "") & (tn != "") & (F.lower(strip_ws(fn)) == F.lower(strip_ws(tn)))

    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    missing = blank(pn) | blank(fn) | blank(tn) | blank(F.col("transfer_date")) | blank(F.col("transfer_fee"))
    fee = parse_double("transfer_fee")
    date = parse_strict_ymd(F.col("transfer_date"))
    raw_date_ok = F.col("transfer_date").rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    party = F.coalesce(_party_error("player"), _party_error("from_club"), _party_error("to_club"))
    reason = (
        F.when(party.isNotNull(), party)
        .when(same, "same_club")
        .when(missing, "missing")
        .when(fee.isNull() | (fee < 0), "bad_fee")
        .when(~raw_date_ok | date.isNull(), "bad_date")
        .when(F.col("transfer_season").isNull(), "missing_season")
    )
    d = materialize(
        d.withColumns(
            {
                "reason": reason,
                "_fee": fee,
                "_date": date,
                "_pid": F.col("player")["resolved_id"],
                "_fid": F.col("from_club")["resolved_id"],
                "_tid": F.col("to_club")["resolved_id"],
            }
        )
    )
    base = db.transfers.agg(F.max("transfer_id")).first()[0] or 0
    acc = number_in_order(d.filter(F.col("reason").isNull()), "seq", "_n").withColumn("transfer_id", F.lit(base) + F.col("_n"))
    acc = materialize(acc)
    rows = acc.select(
        "transfer_id",
        F.col("_pid").alias("player_id"),
        F.col("_date").alias("transfer_date"),
        "transfer_season",
        F.col("_fid").alias("from_club_id"),
        F.col("_tid").alias("to_club_id"),
        F.col("from_club")["resolved_name"].alias("from_club_name"),
        F.col("to_club")["resolved_name"].alias("to_club_name"),
        F.col("_fee").alias("transfer_fee"),
        F.col("player")["market_value"].alias("market_value_in_eur"),
        F.col("player")["resolved_name"].alias("player_name"),
    )
    transfers = db.transfers.unionByName(model.conform(rows, "transfers"))
    moving = acc.filter(F.col("_pid").isNotNull() & F.col("_tid").isNotNull() & (F.col("_date") >= F.lit(as_of).cast("date")))
    players = _move_players(db.players, moving.select("seq", F.col("_pid").alias("player_id"), F.col("_tid").alias("to_club_id")))
    out = d.join(acc.select("seq", "transfer_id", F.lit(True).alias("_acc")), "seq", "left").join(
        moving.select("seq", F.lit(True).alias("_moved")), "seq", "left"
    )
    out = out.select(
        "seq",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason",
        "transfer_id",
        F.col("_pid").alias("player_id"),
        F.col("_fid").alias("from_club_id"),
        F.col("_tid").alias("to_club_id"),
        F.coalesce("_moved", F.lit(False)).alias("moved_player"),
    )
    return Tables(db.competitions, db.clubs, players, db.games, transfers), out


def _move_players(players: DataFrame, moves: DataFrame) -> DataFrame:
    """Set current_club_id from the highest-seq move per player."""
    last = moves.groupBy("player_id").agg(F.max_by("to_club_id", "seq").alias("_to"))
    j = players.join(last, "player_id", "left")
    return j.withColumn("current_club_id", F.when(F.col("_to").isNotNull(), F.col("_to")).otherwise(F.col("current_club_id"))).select(
        players.columns
    )


def edit_transfers(db: Tables, edits: DataFrame, as_of: str = AS_OF) -> tuple[Tables, DataFrame]:
    """Apply typed edits to stored transfers: clubs are re-resolved; date, season and fee replaced."""
    forms = edits.filter(F.col("action") == "edit")
    parties = _party_codes(resolve_refs(forms, db))
    stored = db.transfers.select("transfer_id", F.col("player_id").alias("_stored_pid"), F.lit(True).alias("_known"))
    d = forms.join(parties, "seq", "left").join(stored, "transfer_id", "left")
    fid, tid = F.col("from_club")["resolved_id"], F.col("to_club")["resolved_id"]
    fn, tn = F.col("from_club")["resolved_name"], F.col("to_club")["resolved_name"]
    same_ids = fid.isNotNull() & tid.isNotNull() & (fid == tid)
    same_names = (fid.isNull() | tid.isNull()) & fn.isNotNull() & tn.isNotNull() & (F.lower(strip_ws(fn)) == F.lower(strip_ws(tn)))
    fee = parse_double("transfer_fee")
    raw_fee_ok = F.col("transfer_fee").isNotNull() & F.trim(F.col("transfer_fee")).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    date = parse_strict_ymd(F.col("transfer_date"))
    raw_date_ok = F.col("transfer_date").rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    reason = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(_party_error("from_club").isNotNull(), _party_error("from_club"))
        .when(_party_error("to_club").isNotNull(), _party_error("to_club"))
        .when(same_ids | same_names, "same_club")
        .when(~raw_date_ok | date.isNull(), "bad_date")
        .when(~raw_fee_ok | fee.isNull(), "bad_fee")
        .when(F.col("transfer_season").isNull(), "missing_season")
    )
    d = materialize(d.withColumns({"reason": reason, "_fee": fee, "_date": date, "_fid": fid, "_tid": tid, "_fn": fn, "_tn": tn}))
    ok = d.filter(F.col("reason").isNull())
    fields = ["_fid", "_tid", "_fn", "_tn", "_date", "transfer_season", "_fee"]
    latest = ok.groupBy("transfer_id").agg(F.max_by(F.struct("seq", *fields), F.col("seq")).alias("_c")).select("transfer_id", "_c.*")
    renamed = latest.select(
        "transfer_id",
        F.lit(True).alias("_hit"),
        F.col("_fid").alias("_n_from_club_id"),
        F.col("_tid").alias("_n_to_club_id"),
        F.col("_fn").alias("_n_from_club_name"),
        F.col("_tn").alias("_n_to_club_name"),
        F.col("_date").alias("_n_transfer_date"),
        F.col("transfer_season").alias("_n_transfer_season"),
        F.col("_fee").alias("_n_transfer_fee"),
    )
    j = db.transfers.join(renamed, "transfer_id", "left")
    for c in ("from_club_id", "to_club_id", "from_club_name", "to_club_name", "transfer_date", "transfer_season", "transfer_fee"):
        j = j.withColumn(c, F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)))
    transfers = j.select(db.transfers.columns)
    moving = ok.filter(F.col("_stored_pid").isNotNull() & F.col("_tid").isNotNull() & (F.col("_date") >= F.lit(as_of).cast("date")))
    players = _move_players(db.players, moving.select("seq", F.col("_stored_pid").alias("player_id"), F.col("_tid").alias("to_club_id")))
    out = d.join(moving.select("seq", F.lit(True).alias("_moved")), "seq", "left").select(
        "seq",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason",
        "transfer_id",
        F.col("_stored_pid").alias("player_id"),
        F.col("_fid").alias("from_club_id"),
        F.col("_tid").alias("to_club_id"),
        F.coalesce("_moved", F.lit(False)).alias("moved_player"),
    )
    return Tables(db.competitions, db.clubs, players, db.games, transfers), out


def delete_transfers(db: Tables, edits: DataFrame) -> tuple[Tables, DataFrame]:
    """Remove transfers named by delete edits: deleted, already_deleted or not_found per edit."""
    dels = edits.filter(F.col("action") == "delete").select("seq", "transfer_id")
    known = db.transfers.select("transfer_id").withColumn("_known", F.lit(True))
    d = dels.join(known, "transfer_id", "left")
    first = d.filter(F.col("_known")).groupBy("transfer_id").agg(F.min("seq").alias("_first"))
    d = materialize(d.join(first, "transfer_id", "left"))
    outcome = (
        F.when(F.col("_known").isNull(), "not_found").when(F.col("seq") == F.col("_first"), "deleted").otherwise("already_deleted")
    )
    out = d.select("seq", "transfer_id", outcome.alias("outcome"))
    transfers = db.transfers.join(first.select("transfer_id"), "transfer_id", "left_anti")
    return db.with_table("transfers", transfers), out


def replay_transfer_edits(db: Tables, edits: DataFrame, as_of: str = AS_OF) -> tuple[Tables, DataFrame]:
    """Apply the whole transfer form log in ``seq`` order, as if one form at a time, in three set-based steps.

    Whether an add is accepted depends on players' and clubs' names alone, so
    all adds come first and fix when each transfer came to be.  The first
    delete after that ends it, and an edit counts if it falls in between; the
    last accepted edit of a transfer decides its fields.  Players end in the
    club of their last accepted moving form, deleted transfers included.
    Returns the new tables and the rejected forms with their reason.
    """
    added, adds = add_transfers(db, edits, as_of)
    adds = materialize(adds)
    born = db.transfers.select("transfer_id", F.lit(None).cast("long").alias("_born")).unionByName(
        adds.filter(F.col("outcome") == "accepted").select("transfer_id", F.col("seq").alias("_born"))
    )
    later = edits.filter(F.col("action").isin("edit", "delete")).join(born.withColumn("_known", F.lit(True)), "transfer_id", "left")
    later = later.withColumn("_known", F.coalesce("_known", F.lit(False)) & (F.col("_born").isNull() | (F.col("_born") < F.col("seq"))))
    ends = later.filter((F.col("action") == "delete") & F.col("_known")).groupBy("transfer_id").agg(F.min("seq").alias("_end"))
    # Forms without an id name no transfer; only forms that name one meet the table of first deletes.
    named = later.filter("_known").join(ends, "transfer_id", "left")
    later = materialize(named.unionByName(later.filter("NOT _known").withColumn("_end", F.lit(None).cast("long"))))
    present = F.col("_known") & (F.col("_end").isNull() | (F.col("seq") < F.col("_end")))
    edited, edit_rows = edit_transfers(added, later.filter((F.col("action") == "edit") & present).select(edits.columns), as_of)
    edit_rows = materialize(edit_rows)
    moves = adds.unionByName(edit_rows).filter("moved_player").select("seq", "player_id", "to_club_id")
    final = edited.transfers.join(ends.select("transfer_id"), "transfer_id", "left_anti").select(db.transfers.columns)
    absent = F.when(F.col("_end").isNotNull(), "already_deleted").otherwise("not_found")
    unmet = later.filter(~present & ((F.col("action") == "edit") | ~F.col("_known") | (F.col("seq") > F.col("_end"))))
    rejects = unmet.select("seq", F.when(F.col("action") == "edit", "not_found").otherwise(absent).alias("reason")).unionByName(
        adds.unionByName(edit_rows).filter(F.col("outcome") == "rejected").select("seq", "reason")
    )
    return Tables(db.competitions, db.clubs, _move_players(db.players, moves), db.games, final), rejects


def sync_current_club(db: Tables, as_of: str = AS_OF) -> tuple[Tables, DataFrame]:
    """Move each player to the destination of the latest-written stored transfer dated on or after ``as_of``."""
    moving = db.transfers.filter(
        F.col("player_id").isNotNull() & F.col("to_club_id").isNotNull() & (F.col("transfer_date") >= F.lit(as_of).cast("date"))
    )
    last = moving.groupBy("player_id").agg(F.max_by(F.struct("transfer_id", "to_club_id"), F.col("transfer_id")).alias("_t"))
    j = db.players.join(last, "player_id", "inner")
    report = j.select(
        "player_id",
        F.col("current_club_id").alias("old_club_id"),
        F.col("_t")["to_club_id"].alias("new_club_id"),
        F.col("_t")["transfer_id"].alias("transfer_id"),
    )
    players = _move_players(db.players, last.select("player_id", F.col("_t")["transfer_id"].alias("seq"), F.col("_t")["to_club_id"].alias("to_club_id")))
    return db.with_table("players", players), report


# --- players ----------------------------------------------------------------


def blank_player_changes(changes: DataFrame) -> DataFrame:
    """In player changes, empty text and numeric 0 mean no value; the text '0' stays."""
    cols = {c: F.nullif(F.col(c), F.lit("")) for c in PLAYER_TEXT if c in changes.columns}
    cols.update({c: F.nullif(F.col(c), F.lit(0)) for c in PLAYER_NUMBERS if c in changes.columns})
    return changes.withColumns(cols)


def _insert_reasons(inserts: DataFrame, clubs: DataFrame) -> DataFrame:
    d = _stored_flag(inserts, "current_club_id", clubs, "club_id", "_club_ok")
    reason = (
        F.when(F.col("name").isNull(), "missing_name")
        .when(F.col("current_club_id").isNotNull() & ~F.col("_club_ok"), "unknown_club")
        .when(_too_long("players", ["name", "country_of_citizenship", "position", "sub_position", "foot", "image_url"]), "too_long")
    )
    return d.withColumn("reason", reason)


def insert_players(db: Tables, edits: DataFrame) -> tuple[Tables, DataFrame]:
    """Insert players from change rows with new ids M+1, M+2, ... in seq order."""
    rows = blank_player_changes(edits.filter(F.col("action") == "insert"))
    d = materialize(_insert_reasons(rows, db.clubs))
    base = db.players.agg(F.max("player_id")).first()[0] or 0
    acc = materialize(
        number_in_order(d.filter(F.col("reason").isNull()), "seq", "_n").withColumn("player_id", F.lit(base) + F.col("_n"))
    )
    players = db.players.unionByName(model.conform(acc, "players"))
    out = d.drop("player_id").join(acc.select("seq", "player_id"), "seq", "left").select(
        "seq", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"), "reason", "player_id"
    )
    return db.with_table("players", players), out


def update_players(db: Tables, edits: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Replace last season, position, sub-position, foot, value and image from the latest valid update."""
    rows = blank_player_changes(edits.filter(F.col("action") == "update"))
    d = _stored_flag(rows, "player_id", db.players, "player_id", "_known")
    reason = F.when(~F.col("_known"), "not_found").when(
        _too_long("players", ["position", "sub_position", "foot", "image_url"]), "too_long"
    )
    d = materialize(d.withColumn("reason", reason))
    latest = materialize(_latest(d.filter(F.col("reason").isNull()), "player_id", PLAYER_UPDATE_FIELDS))
    players = _replace(db.players, latest, "player_id", PLAYER_UPDATE_FIELDS)
    rejects = d.filter(F.col("reason").isNotNull()).select("seq", "player_id", "reason")
    return db.with_table("players", players), latest.select("player_id", *PLAYER_UPDATE_FIELDS, "seq"), rejects


def delete_players(db: Tables, edits: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Delete players named by delete changes and every transfer carrying their ids."""
    dels = edits.filter(F.col("action") == "delete").select("seq", "player_id")
    known = db.players.select("player_id").withColumn("_known", F.lit(True))
    d = materialize(dels.join(known, "player_id", "left"))
    gone = d.filter(F.col("_known")).select("player_id").distinct()
    dead_transfers = db.transfers.join(gone, "player_id", "left_semi").select("transfer_id")
    players = db.players.join(gone, "player_id", "left_anti")
    transfers = db.transfers.join(gone, "player_id", "left_anti")
    report = gone.select(F.lit("players").alias("table_name"), F.col("player_id").alias("row_id")).unionByName(
        dead_transfers.select(F.lit("transfers").alias("table_name"), F.col("transfer_id").alias("row_id"))
    )
    not_found = d.filter(F.col("_known").isNull()).select("seq", "player_id", F.lit("not_found").alias("outcome"))
    return Tables(db.competitions, db.clubs, players, db.games, transfers), report, not_found


def _id_runs(events: Iterator[pd.DataFrame], inserts: int) -> Iterator[pd.DataFrame]:
    """Ids of the inserts as runs (first, last, shift): insert number n of a run gets the id n + shift.

    ``events`` holds stored ids by size, then deletes in order with the number
    of inserts before them.  Present ids are kept as ranges; an insert
    lengthens the last one, and a delete cuts the range that it falls into.
    """
    starts, ends, done, runs = [], [], 0, []

    def insert_up_to(count: int) -> None:
        nonlocal done
        if count > done:
            top = ends[-1] if ends else 0
            if runs and runs[-1][2] == top - done:
                runs[-1][1] = count
            else:
                runs.append([done + 1, count, top - done])
            if ends:
                ends[-1] += count - done
            else:
                starts.append(1)
                ends.append(count - done)
            done = count

    for batch in events:
        for stored, key, before in zip(batch["stored"].tolist(), batch["player_id"].tolist(), batch["before"].tolist(), strict=True):
            if stored:
                starts.append(key)
                ends.append(key)
                continue
            insert_up_to(before)
            at = bisect_right(starts, key) - 1
            if at >= 0 and key <= ends[at]:
                left, right = (starts[at], key - 1), (key + 1, ends[at])
                parts = [r for r in (left, right) if r[0] <= r[1]]
                starts[at : at + 1], ends[at : at + 1] = [r[0] for r in parts], [r[1] for r in parts]
    insert_up_to(inserts)
    pieces = [(n, min(n + RUN_PIECE - 1, last), shift) for first, last, shift in runs for n in range(first, last + 1, RUN_PIECE)]
    yield pd.DataFrame(pieces, columns=["first", "last", "shift"]).astype("int64")


def _with_new_ids(players: DataFrame, inserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Valid inserts under the id each gets in its turn: one above the largest id present at that moment.

    Ids up to the largest stored one that no change deletes never decide a
    new id.  Only deletes above it are followed in order; usually these are
    the few that take back players added by the same log.
    """
    inserts = materialize(number_in_order(inserts.drop("player_id"), "seq", "_n"))
    count = inserts.count()
    top = players.agg(F.max("player_id")).first()[0] or 0
    floor = players.join(deletes, "player_id", "left_anti").agg(F.max("player_id")).first()[0]
    above = F.lit(True) if floor is None else F.col("player_id") > F.lit(floor)
    high = materialize(deletes.filter(above & (F.col("player_id") <= F.lit(max(top, 0) + count))))
    if high.isEmpty():
        return inserts.withColumn("player_id", F.lit(top) + F.col("_n")).drop("_n")
    marked = inserts.select("seq", F.lit(None).cast("long").alias("player_id")).unionByName(high.select("seq", "player_id"))
    placed = number_in_order(marked, "seq", "_all").filter(F.col("player_id").isNotNull())
    placed = number_in_order(placed, "seq", "_own").select(F.lit(False).alias("stored"), "player_id", (F.col("_all") - F.col("_own")).alias("before"))
    kept = players.filter(above if floor is None else F.col("player_id") >= F.lit(floor)).filter(F.col("player_id").isNotNull())
    kept = kept.select(F.lit(True).alias("stored"), "player_id", F.lit(0).cast("long").alias("before")).distinct()
    order = [F.desc("stored"), "before", "_turn"]
    turns = kept.withColumn("_turn", F.col("player_id")).unionByName(placed.withColumn("_turn", F.lit(0).cast("long")))
    events = turns.repartition(1).sortWithinPartitions(*order).drop("_turn")
    runs = materialize(events.mapInPandas(lambda rows: _id_runs(rows, count), "first long, last long, shift long"))
    ids = runs.repartition("first").select(F.explode(F.sequence("first", "last")).alias("_n"), "shift")
    return inserts.join(ids, "_n").withColumn("player_id", F.col("_n") + F.col("shift")).drop("_n", "shift")


def _apply_round(players: DataFrame, clubs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of player changes; returns the new players and the ids deleted in this batch.

    Once every insert has its id, each id stands alone: a row stays if no
    delete of its id follows it, and takes the latest valid update after it.
    """
    deletes = materialize(rows.filter((F.col("action") == "delete") & F.col("player_id").isNotNull()).select("seq", "player_id"))
    valid = _insert_reasons(rows.filter(F.col("action") == "insert"), clubs).filter(F.col("reason").isNull())
    born = materialize(_with_new_ids(players, valid, deletes))
    last = deletes.groupBy("player_id").agg(F.max("seq").alias("_last"))
    added = born.join(last, "player_id", "left").filter(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
    present = players.join(last, "player_id", "left_anti").unionByName(model.conform(added, "players"))
    ups = rows.filter((F.col("action") == "update") & ~_too_long("players", ["position", "sub_position", "foot", "image_url"]))
    ups = ups.join(added.select("player_id", F.col("seq").alias("_born")), "player_id", "left")
    latest = _latest(ups.filter(F.col("_born").isNull() | (F.col("seq") > F.col("_born"))), "player_id", PLAYER_UPDATE_FIELDS)
    firsts = born.groupBy("player_id").agg(F.min("seq").alias("_first"))
    stored = last.join(players, "player_id", "left_semi").select("player_id")
    gone = stored.union(last.join(firsts, "player_id").filter(F.col("_last") > F.col("_first")).select("player_id")).distinct()
    return _replace(present, latest, "player_id", PLAYER_UPDATE_FIELDS), gone


def _round_end(log: DataFrame, players: DataFrame) -> int | None:
    """Last seq of the next batch, or None when the rest fits.

    A batch holds about as many changes as there are players, so saving the
    players after each one costs no more than the log itself.
    """
    size, count = max(BATCH_CHANGES, players.count()), log.count()
    return None if count <= size else log.agg(F.percentile_approx("seq", size / count, 10000)).first()[0]


def replay_player_edits(db: Tables, edits: DataFrame, progress: str | None = None) -> tuple[Tables, DataFrame]:
    """Apply the whole player change log in seq order, each change seeing the earlier ones.

    A long log is cut into large batches (see ``_round_end``); each batch is applied with set operations and its result is written to
    ``progress`` (when given), so a stopped replay resumes after the last
    finished batch.  Deleted players' transfers are removed too.
    Returns the new tables and the ids of all deleted players.
    """
    spark = edits.sparkSession
    log = materialize(blank_player_changes(edits))
    players, deleted, done, batch = db.players, None, None, 0
    if progress:
        state = _read_progress(spark, progress)
        if state is not None:
            players, deleted, done, batch = state
    while True:
        rest = log if done is None else log.filter(F.col("seq") > F.lit(done))
        last = rest.agg(F.max("seq")).first()[0]
        if last is None:
            break
        end = _round_end(rest, players)
        rows = rest if end is None else rest.filter(F.col("seq") <= F.lit(end))
        players, gone = _apply_round(players, db.clubs, rows)
        deleted = gone if deleted is None else deleted.unionByName(gone)
        done = last if end is None else end
        batch += 1
        if progress:
            # The written batch is the next state: the write also cuts the lineage.
            players, deleted = _write_progress(spark, progress, batch, players, deleted, done)
        else:
            players, deleted = materialize(players), materialize(deleted)
    transfers = db.transfers if deleted is None else db.transfers.join(deleted.distinct(), "player_id", "left_anti")
    gone = deleted if deleted is not None else db.players.select("player_id").limit(0)
    return Tables(db.competitions, db.clubs, players, db.games, transfers), gone


def _write_progress(spark, root: str, batch: int, players: DataFrame, deleted: DataFrame, done: int) -> tuple[DataFrame, DataFrame]:
    """Commit one finished batch; returns the players and deleted ids read back."""
    from ..sources import commit_tables

    marker = spark.createDataFrame([(batch, done)], "batch long, done long")
    out = commit_tables(spark, f"{root.rstrip('/')}/batch-{batch:08d}", {"players": players}, {"deleted": deleted, "state": marker})
    return out["players"], out["deleted"]


def _read_progress(spark, root: str):
    """The latest committed batch under ``root``: players, deleted ids, last seq and batch number."""
    from ..sources import is_committed

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch-"))
    for name in reversed(names):
        folder = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, folder):
            state = spark.read.parquet(f"{folder}/state.parquet").first()
            players = spark.read.parquet(f"{folder}/players.parquet")
            deleted = spark.read.parquet(f"{folder}/deleted.parquet")
            return players, deleted, state["done"], state["batch"]
    return None
