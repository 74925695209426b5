"""Loading raw exports into the stored tables.

Each loader cleans a whole feed with native column expressions (no per-cell
Python), decides every row's fate with set operations, and returns the new
table plus a reject table ``(table, seq, outcome, reason, raw)``.  Fates are
decided on the row number, the key and the references alone; the other fields
are fetched by row number at the end, and the raw row only for rejects.

* *skipped*: a required field is missing, or the key is already taken;
* *error*: a reference names no parent row.

Feed order is the export's row order (``seq``, see
:func:`touchline.sources.read_feed`).  "The first row per key wins" is a
``min(seq)`` aggregate per key, which combines map-side, and rows learn about
their key through :func:`touchline.operators.join_facts`, so a key repeated in
a third of the feed is still spread over all tasks.  New ids are numbered in
feed order with :func:`touchline.operators.number_in_order`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import model
from ..functions import clean_text, folded, parse_date, parse_double, parse_integer
from ..model import Tables
from ..operators import join_facts, number_in_order
from ..session import materialize

LOAD_TIME = "2025-06-30 00:00:00"
LARGEST_ID = (1 << 63) - 1

# Target column -> (raw column, kind); kinds: id, int, double, date, text (cut to the declared length).
FEED_COLUMNS: dict[str, dict[str, tuple[str, str]]] = {
    "competitions": {
        "competition_id": ("competition_id", "text"),
        "competition_name": ("name", "text"),
        "competition_sub_type": ("sub_type", "text"),
        "competition_type": ("type", "text"),
        "country_name": ("country_name", "text"),
    },
    "clubs": {
        "club_id": ("club_id", "id"),
        "club_code": ("club_code", "text"),
        "name": ("name", "text"),
        "squad_size": ("squad_size", "int"),
        "average_age": ("average_age", "double"),
        "stadium_name": ("stadium_name", "text"),
        "stadium_seats": ("stadium_seats", "int"),
        "url": ("url", "text"),
        "competition_id": ("domestic_competition_id", "text"),
    },
    "players": {
        "player_id": ("player_id", "id"),
        "name": ("name", "text"),
        "current_club_id": ("current_club_id", "id"),
        "last_season": ("last_season", "int"),
        "country_of_citizenship": ("country_of_citizenship", "text"),
        "date_of_birth": ("date_of_birth", "date"),
        "position": ("position", "text"),
        "sub_position": ("sub_position", "text"),
        "foot": ("foot", "text"),
        "market_value": ("market_value_in_eur", "double"),
        "image_url": ("image_url", "text"),
    },
    "games": {
        "game_id": ("game_id", "id"),
        "home_club_id": ("home_club_id", "id"),
        "away_club_id": ("away_club_id", "id"),
        "season": ("season", "int"),
        "date": ("date", "date"),
        "home_club_goals": ("home_club_goals", "int"),
        "away_club_goals": ("away_club_goals", "int"),
        "stadium": ("stadium", "text"),
        "attendance": ("attendance", "int"),
        "competition_id": ("competition_id", "text"),
    },
    "transfers": {
        "player_id": ("player_id", "id"),
        "transfer_date": ("transfer_date", "date"),
        "transfer_season": ("transfer_season", "text"),
        "from_club_id": ("from_club_id", "id"),
        "to_club_id": ("to_club_id", "id"),
        "from_club_name": ("from_club_name", "text"),
        "to_club_name": ("to_club_name", "text"),
        "transfer_fee": ("transfer_fee", "double"),
        "market_value_in_eur": ("market_value_in_eur", "double"),
        "player_name": ("player_name", "text"),
    },
}


def _parsed(raw: Column, kind: str, length: int | None) -> Column:
    if kind == "id":
        return parse_integer(raw, "bigint")
    if kind == "int":
        return parse_integer(raw, "int")
    if kind == "double":
        return parse_double(raw)
    if kind == "date":
        return parse_date(raw)
    return clean_text(raw, length)


def clean_feed(feed: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Typed, cleaned columns of ``table`` (all, or those named) from a raw export, plus ``seq``."""
    lengths = model.lengths(table)
    present = set(feed.columns)
    cols = [F.col("seq")]
    for target, (source, kind) in FEED_COLUMNS[table].items():
        if columns is None or target in columns:
            raw = F.col(source) if source in present else F.lit(None).cast("string")
            cols.append(_parsed(raw, kind, lengths.get(target)).alias(target))
    return feed.select(cols)


def _parent_check(df: DataFrame, column: str, parents: DataFrame, parent_key: str, fold: bool = False) -> DataFrame:
    """Add ``_bad_<column>``: the non-NULL reference names no parent row."""
    flag = f"_bad_{column}"
    if fold:
        keys = parents.select(folded(parent_key).alias("_pk")).distinct().withColumn(flag, F.lit(False))
        j = df.withColumn("_pk", folded(column)).join(keys, "_pk", "left").drop("_pk")
    else:
        keys = parents.select(F.col(parent_key).alias(column)).distinct().withColumn(flag, F.lit(False))
        j = df.join(keys, column, "left")
    return j.withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull())


@dataclass(frozen=True)
class LoadResult:
    """A loader's outcome.

    ``decided`` has one narrow row per feed row: seq, key, outcome and reason.
    ``ids`` holds the keys of the new table, for the loads that refer to it.
    ``added`` holds the rows that the load put into the table.
    """

    table: DataFrame
    rejects: DataFrame
    decided: DataFrame
    ids: DataFrame
    added: DataFrame


def _accepted_rows(feed: DataFrame, table: str, fates: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """The accepted rows of a feed with all their fields, under the keys they were given."""
    key = model.KEYS[table]
    given = fates.filter(F.col("outcome") == "accepted").select("seq", F.col(key).alias("_key"))
    rows = clean_feed(feed, table).join(given, "seq").withColumn(key, F.col("_key"))
    return model.conform(rows.withColumns(defaults or {}), table)


def _rejects(feed: DataFrame, table: str, fates: DataFrame) -> DataFrame:
    """Rejected feed rows with their raw fields as JSON."""
    refused = fates.filter(F.col("outcome") != "accepted").select("seq", "outcome", "reason")
    rows = feed.select("seq", F.struct(*[c for c in feed.columns if c != "seq"]).alias("_fields"))
    return rows.join(refused, "seq").select(F.lit(table).alias("table"), "seq", "outcome", "reason", F.to_json("_fields").alias("raw"))


def _result(stored: DataFrame, feed: DataFrame, table: str, fates: DataFrame, defaults: dict[str, Column] | None = None) -> LoadResult:
    key = model.KEYS[table]
    ids = stored.select(key).unionByName(fates.filter(F.col("outcome") == "accepted").select(key))
    added = _accepted_rows(feed, table, fates, defaults)
    return LoadResult(stored.unionByName(added), _rejects(feed, table, fates), fates, ids, added)


def _key_facts(rows: DataFrame, stored: DataFrame, key: str, ok: Column) -> DataFrame:
    """Per key of ``rows``: ``_first``, its lowest seq among rows that pass ``ok``, and ``_stored``, if it is taken already."""
    taken = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    firsts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.when(ok, F.col("seq"))).alias("_first"))
    return firsts.join(taken, key, "left")


def _decide_keep_first(
    rows: DataFrame, stored: DataFrame, key: str, missing: Column, error_reason: Column | None = None
) -> DataFrame:
    """Skip missing rows and taken keys; the first row per key passing the checks is accepted.

    A key is taken when it is stored or an earlier row with it was accepted.
    Rows before that first good row fail a check and are errors.
    """
    error_reason = F.lit(None).cast("string") if error_reason is None else error_reason
    rows = materialize(rows.select("seq", key, missing.alias("_missing"), error_reason.alias("_error")))
    facts = _key_facts(rows, stored, key, ~F.col("_missing") & F.col("_error").isNull())
    taken = F.coalesce("_stored", F.lit(False)) | F.coalesce(F.col("seq") > F.col("_first"), F.lit(False))
    reason = F.when(F.col("_missing"), "missing").when(taken, "duplicate").when(F.col("seq") == F.col("_first"), F.lit(None)).otherwise(F.col("_error"))
    outcome = F.when(F.col("_missing") | taken, "skipped").when(F.col("seq") == F.col("_first"), "accepted").otherwise("error")
    return materialize(join_facts(rows, facts, key).select("seq", key, outcome.alias("outcome"), reason.alias("reason")))


def load_competitions(stored: DataFrame, feed: DataFrame) -> LoadResult:
    """Add new competitions; blank ids and ids taken after the 10-character cut are skipped."""
    keys = clean_feed(feed, "competitions", ["competition_id"])
    return _result(stored, feed, "competitions", _decide_keep_first(keys, stored, "competition_id", F.col("competition_id").isNull()))


def _club_defaults(load_time: str) -> dict[str, Column]:
    return {"squad_size": F.coalesce("squad_size", F.lit(0)), "created_at": F.lit(load_time).cast("timestamp")}


def load_clubs(stored: DataFrame, feed: DataFrame, competitions: DataFrame, load_time: str = LOAD_TIME) -> LoadResult:
    """Add new clubs: id and name required, first row per id wins, competition must exist."""
    rows = _parent_check(clean_feed(feed, "clubs", ["club_id", "name", "competition_id"]), "competition_id", competitions, "competition_id", fold=True)
    missing = F.col("club_id").isNull() | F.col("name").isNull()
    fates = _decide_keep_first(rows, stored, "club_id", missing, F.when(F.col("_bad_competition_id"), "unknown_competition"))
    return _result(stored, feed, "clubs", fates, _club_defaults(load_time))


def _id_base(stored: DataFrame, rows: DataFrame, key: str, seq_range: tuple[int, int] | None) -> int:
    """The largest stored or given id that leaves room for a new id for each row."""
    room = LARGEST_ID - (seq_range[1] - seq_range[0] + 1 if seq_range else 0)
    ids = stored.select(F.col(key).alias("_id")).unionByName(rows.select(F.col(key).alias("_id")))
    return ids.filter(F.col("_id") <= room).agg(F.max("_id")).first()[0] or 0


def _seq_range(rows: DataFrame) -> tuple[int, int] | None:
    found = rows.agg(F.min("seq"), F.max("seq")).first()
    return None if found[0] is None else (int(found[0]), int(found[1]))


def _repair_ids(
    rows: DataFrame, stored: DataFrame, key: str, eligible: Column, limit: int | None = None, base: int | None = None
) -> DataFrame:
    """Keep the first eligible row's id when it is new; number the rest M+1, M+2, ... in feed order.

    ``M`` is the largest stored or cleaned feed id (ids too large to count on
    from are kept, but passed over).  Rows needing a new id: NULL, repeated
    among eligible rows, stored, or (with ``limit``) at or above ``limit``.
    ``base`` overrides ``M`` (new ids are ``base`` + 1, + 2, ...).  The row's
    own id stays as ``_orig``; ``_keeps`` tells whether it was kept.
    """
    rows = materialize(rows.withColumn("_eligible", eligible))
    keeps = F.col("_eligible") & F.col("_stored").isNull() & (F.col("seq") == F.col("_first"))
    if limit is not None:
        keeps = keeps & (F.col(key) < F.lit(limit))
    d = join_facts(rows, _key_facts(rows, stored, key, F.col("_eligible")), key)
    d = materialize(d.withColumn("_keeps", F.coalesce(keeps, F.lit(False))).drop("_first", "_stored"))
    seq_range = _seq_range(rows)
    if base is None:
        base = _id_base(stored, rows, key, seq_range) if limit is None else limit - 1
    needs = d.filter(F.col("_eligible") & ~F.col("_keeps")).select("seq")
    numbered = number_in_order(needs, "seq", "_n", seq_range).select("seq", (F.lit(base) + F.col("_n")).alias("_new"))
    d = d.join(numbered, "seq", "left").withColumn("_orig", F.col(key))
    return d.withColumn(key, F.when(F.col("_keeps"), F.col("_orig")).otherwise(F.col("_new")))


def load_players(stored: DataFrame, feed: DataFrame, clubs: DataFrame) -> LoadResult:
    """Add players: nameless rows are skipped, clashing ids get new ids, unknown clubs are errors."""
    rows = clean_feed(feed, "players", ["player_id", "name", "current_club_id"]).withColumn("_named", F.col("name").isNotNull()).drop("name")
    d = _parent_check(_repair_ids(rows, stored, "player_id", F.col("_named")), "current_club_id", clubs, "club_id")
    outcome = F.when(~F.col("_named"), "skipped").when(F.col("_bad_current_club_id"), "error").otherwise("accepted")
    reason = F.when(~F.col("_named"), "missing").when(F.col("_bad_current_club_id"), "unknown_club")
    fates = materialize(d.select("seq", "player_id", "_orig", outcome.alias("outcome"), reason.alias("reason")))
    return _result(stored, feed, "players", fates)


def check_games(d: DataFrame, clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Outcome and reason of cleaned game rows against stored clubs and competitions."""
    d = _parent_check(d, "home_club_id", clubs, "club_id")
    d = _parent_check(d, "away_club_id", clubs, "club_id")
    d = _parent_check(d, "competition_id", competitions, "competition_id", fold=True)
    bad_club = F.col("_bad_home_club_id") | F.col("_bad_away_club_id")
    reason = F.when(bad_club, "unknown_club").when(F.col("_bad_competition_id"), "unknown_competition")
    return d.withColumn("reason", reason).withColumn("outcome", F.when(reason.isNull(), "accepted").otherwise("error"))


def load_games(
    stored: DataFrame,
    feed: DataFrame,
    clubs: DataFrame,
    competitions: DataFrame,
    id_limit: int | None = None,
    new_id_base: int | None = None,
    refused_ids: DataFrame | None = None,
) -> LoadResult:
    """Add games: nothing is required; clashing ids get new ids; unknown clubs or competitions are errors.

    With ``id_limit``, feed ids at or above it also get new ids, numbered
    from ``new_id_base`` + 1 (default ``id_limit``).  ``refused_ids`` holds
    ids that rejected rows of earlier loads used up.
    """
    rows = clean_feed(feed, "games", ["game_id", "home_club_id", "away_club_id", "competition_id"])
    used = stored.select("game_id")
    if refused_ids is not None:
        used = used.unionByName(refused_ids)
    d = _repair_ids(rows, used, "game_id", F.lit(True), id_limit, new_id_base)
    fates = materialize(check_games(d, clubs, competitions).select("seq", "game_id", "_keeps", "outcome", "reason"))
    return _result(stored, feed, "games", fates)


def check_transfers(clean: DataFrame, players: DataFrame, clubs: DataFrame, rejected_players: DataFrame | None = None) -> DataFrame:
    """Skip rows without season or player name; unknown players or clubs are errors."""
    d = _parent_check(clean, "player_id", players, "player_id")
    d = _parent_check(d, "from_club_id", clubs, "club_id")
    d = _parent_check(d, "to_club_id", clubs, "club_id")
    bad_player = F.col("_bad_player_id")
    if rejected_players is not None:
        r = rejected_players.select(F.col("player_id")).filter(F.col("player_id").isNotNull()).distinct()
        d = d.join(r.withColumn("_rejected_player", F.lit(True)), "player_id", "left")
        bad_player = bad_player | F.coalesce(F.col("_rejected_player"), F.lit(False))
    missing = F.col("transfer_season").isNull() | F.col("player_name").isNull()
    bad_club = F.col("_bad_from_club_id") | F.col("_bad_to_club_id")
    reason = F.when(missing, "missing").when(bad_player, "unknown_player").when(bad_club, "unknown_club")
    outcome = F.when(missing, "skipped").when(reason.isNotNull(), "error").otherwise("accepted")
    return d.withColumn("outcome", outcome).withColumn("reason", reason)


def load_transfers(
    stored: DataFrame,
    feed: DataFrame,
    players: DataFrame,
    clubs: DataFrame,
    rejected_players: DataFrame | None = None,
    base_id: int | None = None,
) -> LoadResult:
    """Append transfers with new ids M+1, M+2, ... in feed order, M the largest stored id."""
    columns = ["player_id", "from_club_id", "to_club_id", "transfer_season", "player_name"]
    checked = check_transfers(clean_feed(feed, "transfers", columns), players, clubs, rejected_players)
    fates = materialize(checked.select("seq", "outcome", "reason"))
    if base_id is None:
        base_id = stored.agg(F.max("transfer_id")).first()[0] or 0
    accepted = fates.filter(F.col("outcome") == "accepted")
    numbered = number_in_order(accepted, "seq", "_n").withColumn("transfer_id", F.lit(base_id) + F.col("_n")).drop("_n")
    fates = materialize(numbered.unionByName(fates.filter(F.col("outcome") != "accepted"), allowMissingColumns=True))
    return _result(stored, feed, "transfers", fates)


def load_checked(db: Tables, feeds: dict[str, DataFrame], load_time: str = LOAD_TIME) -> tuple[Tables, DataFrame, DataFrame]:
    """Load all five feeds parents first, each checked against the new parent tables.

    Returns the new tables, all rejects and a report of inserted, skipped
    and error counts with the next free id per table.
    """
    comp = load_competitions(db.competitions, feeds["competitions"])
    clubs = load_clubs(db.clubs, feeds["clubs"], comp.ids, load_time)
    players = load_players(db.players, feeds["players"], clubs.ids)
    games = load_games(db.games, feeds["games"], clubs.ids, comp.ids)
    rejected = players.decided.filter(F.col("outcome") != "accepted").select(F.col("_orig").alias("player_id"))
    transfers = load_transfers(db.transfers, feeds["transfers"], players.ids, clubs.ids, rejected)
    new = Tables(comp.table, clubs.table, players.table, games.table, transfers.table)
    results = {"competitions": comp, "clubs": clubs, "players": players, "games": games, "transfers": transfers}
    rejects = None
    for name, res in results.items():
        rejects = res.rejects if rejects is None else rejects.unionByName(res.rejects)
    return new, rejects, results


def load_report(results: dict[str, LoadResult]) -> DataFrame:
    """Per table: inserted, skipped and error counts and one above the largest id (NULL for competitions)."""
    parts = []
    for name, res in results.items():
        counts = res.decided.agg(
            F.count_if(F.col("outcome") == "accepted").alias("inserted"),
            F.count_if(F.col("outcome") == "skipped").alias("skipped"),
            F.count_if(F.col("outcome") == "error").alias("errors"),
        )
        if name == "competitions":
            nxt = F.lit(None).cast("long")
        else:
            nxt = res.ids.agg(F.try_add(F.coalesce(F.max(model.KEYS[name]), F.lit(0)), F.lit(1)).cast("long")).scalar()
        parts.append(counts.select(F.lit(name).alias("table_name"), "inserted", "skipped", "errors", nxt.alias("next_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recode_citizenship(players: DataFrame, old: str = "Turkey", new: str = "Türkiye") -> tuple[DataFrame, DataFrame]:
    """Replace whole citizenship values equal to ``old`` (ignoring case and accents) with ``new``.

    Returns the new players table and one row per changed player.
    """
    hit = F.coalesce(folded("country_of_citizenship") == folded(F.lit(old)), F.lit(False))
    changed = players.filter(hit).select(
        "player_id", F.col("country_of_citizenship").alias("old_value"), F.lit(new).alias("new_value")
    )
    table = players.withColumn(
        "country_of_citizenship", F.when(hit, F.lit(new)).otherwise(F.col("country_of_citizenship"))
    )
    return table, changed


def _zero_blank_numbers(df: DataFrame, table: str) -> DataFrame:
    """Missing non-key numbers as 0, the way a lenient bulk load stores blank or junk numbers."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType)
    keys = {model.KEYS[table]} | {r.column for r in model.REFERENCES if r.child == table}
    cols = {
        name: F.coalesce(F.col(name), F.lit(0).cast(dtype))
        for name, dtype, _ in model.COLUMNS[table]
        if isinstance(dtype, numeric) and name not in keys
    }
    return df.withColumns(cols)


def _fill_required_text(df: DataFrame, table: str) -> DataFrame:
    """Required text columns (names, seasons) that came blank hold the empty text, never NULL."""
    text = {name for name, dtype, _ in model.COLUMNS[table] if isinstance(dtype, T.StringType)}
    needed = [c for c in model.REQUIRED[table] if c in text and c != model.KEYS[table]]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in needed})


def load_bulk(db: Tables, feeds: dict[str, DataFrame], blank_as_zero: bool = False) -> tuple[Tables, DataFrame]:
    """Load all five feeds without reference checks, as a bulk load does.

    Rows whose key is already taken (stored, or earlier in the feed) are
    dropped; players and games without an id get new ones; transfer ids
    are generated in feed order; citizenship ``Turkey`` becomes ``Türkiye``.
    Blank required text is stored as ``''``, an unknown squad size as 0; other
    blank numbers stay NULL unless ``blank_as_zero``.  Returns the new
    tables and a per-table count of loaded rows.
    """
    new, report = {}, None
    for name in model.TABLES:
        feed, stored, key = feeds[name], db.get(name), model.KEYS[name]
        if name == "transfers":
            base = stored.agg(F.max(key)).first()[0] or 0
            rows = number_in_order(feed.select("seq"), "seq", "_n").select("seq", (F.lit(base) + F.col("_n")).alias(key))
            fates = materialize(rows.withColumn("outcome", F.lit("accepted")))
        else:
            rows = clean_feed(feed, name, [key])
            if name in ("players", "games"):
                rows = _fill_missing_ids(materialize(rows), stored, key)
            fates = _decide_keep_first(rows, stored, key, F.col(key).isNull())
        loaded = _accepted_rows(feed, name, fates, _club_defaults(LOAD_TIME) if name == "clubs" else None)
        loaded = _fill_required_text(loaded, name)
        new[name] = stored.unionByName(_zero_blank_numbers(loaded, name) if blank_as_zero else loaded)
        counts = fates.agg(F.count_if(F.col("outcome") == "accepted").alias("loaded"), F.count(F.lit(1)).alias("feed_rows"))
        counts = counts.select(F.lit(name).alias("table_name"), "loaded", "feed_rows")
        report = counts if report is None else report.unionByName(counts)
    new["players"], _ = recode_citizenship(new["players"])
    return Tables(**new), report


def _fill_missing_ids(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows without an id get M+1, M+2, ... in feed order (an auto-increment key)."""
    seq_range = _seq_range(rows)
    base = _id_base(stored, rows, key, seq_range)
    missing = number_in_order(rows.filter(F.col(key).isNull()).select("seq"), "seq", "_n", seq_range).select(
        "seq", (F.lit(base) + F.col("_n")).alias("_new")
    )
    return rows.join(missing, "seq", "left").withColumn(key, F.coalesce(F.col(key), F.col("_new"))).drop("_new")


def integrity_audit(db: Tables) -> DataFrame:
    """Every stored row whose non-NULL reference names no parent row, over all eight references."""
    parts = []
    for ref in model.REFERENCES:
        child = db.get(ref.child)
        parent = db.get(ref.parent)
        pkey = model.KEYS[ref.parent]
        ckey = model.KEYS[ref.child]
        rows = child.select(F.col(ckey).alias("child_id"), F.col(ref.column).alias("_v")).filter(F.col("_v").isNotNull())
        if ref.parent == "competitions":
            keys = parent.select(folded(pkey).alias("_pk")).distinct()
            missing = rows.join(keys, folded("_v") == F.col("_pk"), "left_anti")
        else:
            keys = parent.select(F.col(pkey).alias("_v")).distinct()
            missing = rows.join(keys, "_v", "left_anti")
        parts.append(
            missing.select(
                F.lit(ref.child).alias("child_table"),
                F.lit(ref.column).alias("child_column"),
                F.col("child_id").cast("long").alias("child_id"),
                F.col("_v").cast("string").alias("missing_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
