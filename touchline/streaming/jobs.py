"""Incremental loads and running totals over exports that arrive as a stream.

Structured Streaming reads an export folder (or file) as it grows; every
micro-batch is handed to ``foreachBatch``, which applies the same cleaning,
id and reference rules as the batch loaders against the state left by the
previous batches, and commits what it adds as a versioned folder named after
the batch id.  The first version also holds the rows stored before; a table
is the rows of all committed versions, so no batch rewrites earlier rows.
The jobs take ``BATCH_BYTES`` of files at a time, however many files the
export comes in, because every batch checks its rows against the whole state.
The stream's checkpoint remembers which batches are done; a
batch that is replayed after a crash finds its version already committed
and is skipped, so a stop and restart neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import model
from ..functions import folded
from ..plans import ingest
from ..session import materialize, progress_dir
from ..sources import commit_tables, is_committed

NEW_GAME_IDS = 2**62
BATCH_BYTES = 2**30


def _attempts(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """State folders under ``root`` as ``(batch_id, folder)``, newest first (one listing, no reads)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v-"):
            out.append((int(name.split("-")[1]), f"{root.rstrip('/')}/{name}"))
    return sorted(out, reverse=True)


def _latest(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """The newest committed state (before batch ``below``), checking manifests from the newest down.

    A crashed attempt has no manifest and is passed over; usually the first
    folder looked at is the answer, so each batch reads one manifest, not all.
    """
    for batch_id, folder in _attempts(spark, root):
        if below is not None and batch_id >= below:
            continue
        if is_committed(spark, folder):
            return batch_id, folder
    return None


def _version_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at a batch; a crashed attempt's leftovers are never reused."""
    return f"{root.rstrip('/')}/v-{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _read_parts(spark: SparkSession, root: str, parts: list[str], name: str) -> DataFrame:
    """The rows that the versions ``parts`` under ``root`` hold of one table."""
    return spark.read.parquet(*[model.table_path(f"{root.rstrip('/')}/{part}", name) for part in parts])


def _read_state(spark: SparkSession, root: str, below: int | None = None):
    """The state row of the newest committed version; its ``parts`` name every version that makes up the tables."""
    last = _latest(spark, root, below)
    return spark.read.parquet(model.table_path(last[1], "state")).first() if last else None


def _done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return any(b == batch_id and is_committed(spark, f) for b, f in _attempts(spark, root))


def _numbered(batch: DataFrame, start: int) -> DataFrame:
    """Feed row numbers for a micro-batch: file order, then row order, counting on from ``start``."""
    files = batch.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # One row per file of the batch.
    return (
        batch.join(F.broadcast(offsets), "_file")
        .withColumn("seq", (F.lit(start) + F.col("_off") + F.col("_row") + 1).cast("long"))
        .drop("_file", "_row", "_off")
    )


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """A raw export read as a stream of files, with each row's file and position.

    A batch takes ``files_per_batch`` files, or with None as many as ``BATCH_BYTES`` allow.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hpath):
        # A stream source lists a folder: watch the one file through a glob in its folder.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        reader.parquet(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    )


_BOUND_REACHED = "touchline: batch bound reached"


def _run(stream: DataFrame, work: str, handle, max_batches: int | None = None) -> None:
    """Run the stream over everything available and stop.

    With ``max_batches``, the run ends when batch ``max_batches`` would
    start: that batch fails before doing any work, exactly as a crash
    would, so it is replayed by the next run.  Stopping a query from
    outside can interrupt a batch half way; this never does.
    """

    def bounded(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and batch_id >= max_batches:
            raise RuntimeError(_BOUND_REACHED)
        handle(batch, batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(bounded)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as err:
        if _BOUND_REACHED not in str(err):
            raise


def load_games_stream(
    spark: SparkSession, feed_path: str, db: model.Tables, work: str, max_batches: int | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream a game export into the games table; returns the games of all committed batches."""
    state_root = f"{work}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _done(spark, state_root, batch_id):
            return
        target = _version_path(state_root, batch_id)
        prior = _read_state(spark, state_root, below=batch_id)
        if prior:
            seen, next_id, parts = prior["rows_seen"], prior["next_new_id"], prior["parts"]
            games, refused = (_read_parts(spark, state_root, parts, name) for name in ("games", "refused_ids"))
        else:
            games, seen, next_id, parts, refused = db.games, 0, NEW_GAME_IDS, [], None
        rows = materialize(_numbered(batch, seen))
        n_rows = rows.count()
        res = ingest.load_games(games, rows, db.clubs, db.competitions, id_limit=NEW_GAME_IDS, new_id_base=next_id - 1, refused_ids=refused)
        used = res.decided.filter(~F.col("_keeps")).count()
        parts = [*parts, target.rsplit("/", 1)[1]]
        state = spark.createDataFrame([(seen + n_rows, next_id + used, parts)], "rows_seen long, next_new_id long, parts array<string>")
        # An id first used by a rejected row stays used: a later row with it gets a new one, as in a batch load.
        spent = res.decided.filter(F.col("_keeps") & (F.col("outcome") != "accepted")).select("game_id")
        commit_tables(spark, target, {"games": res.added if prior else res.table}, {"rejects": res.rejects, "state": state, "refused_ids": spent})

    _run(feed_stream(spark, feed_path, files_per_batch), work, handle, max_batches)
    last = _read_state(spark, state_root)
    return _read_parts(spark, state_root, last["parts"], "games") if last else db.games


def load_transfers_stream(
    spark: SparkSession, feed_path: str, db: model.Tables, work: str, max_batches: int | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream a transfer export onto the transfers table; ids continue in feed order across batches."""
    state_root = f"{work}/state"
    first_base = db.transfers.agg(F.max("transfer_id")).first()[0] or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _done(spark, state_root, batch_id):
            return
        target = _version_path(state_root, batch_id)
        prior = _read_state(spark, state_root, below=batch_id)
        seen, base, parts = (prior["rows_seen"], prior["last_id"], prior["parts"]) if prior else (0, first_base, [])
        rows = materialize(_numbered(batch, seen))
        n_rows = rows.count()
        res = ingest.load_transfers(db.transfers, rows, db.players, db.clubs, base_id=base)
        accepted = res.decided.filter(F.col("outcome") == "accepted").count()
        parts = [*parts, target.rsplit("/", 1)[1]]
        state = spark.createDataFrame([(seen + n_rows, base + accepted, parts)], "rows_seen long, last_id long, parts array<string>")
        commit_tables(spark, target, {"transfers": res.added if prior else res.table}, {"rejects": res.rejects, "state": state})

    _run(feed_stream(spark, feed_path, files_per_batch), work, handle, max_batches)
    last = _read_state(spark, state_root)
    return _read_parts(spark, state_root, last["parts"], "transfers") if last else db.transfers


def club_spending_stream(
    spark: SparkSession, feed_path: str, work: str, max_batches: int | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """Running positive-fee totals per destination club name over a streamed transfer export.

    Exact repeated rows count once: each batch keeps only rows whose hash of
    all raw fields has not been seen, and commits their hashes beside the
    running totals; the hashes of all versions are the set of seen rows.
    """
    state_root = f"{work}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _done(spark, state_root, batch_id):
            return
        target = _version_path(state_root, batch_id)
        raw_cols = [c for c in batch.columns if c not in ("_file", "_row")]
        rows = batch.select(*raw_cols, F.xxhash64(F.to_json(F.struct(*raw_cols))).alias("_h"), F.to_json(F.struct(*raw_cols)).alias("_raw"))
        fresh = rows.dropDuplicates(["_raw"])
        prior = _read_state(spark, state_root, below=batch_id)
        parts = prior["parts"] if prior else []
        totals = _read_parts(spark, state_root, parts[-1:], "totals") if parts else None
        if parts:
            fresh = fresh.join(_read_parts(spark, state_root, parts, "seen"), ["_h", "_raw"], "left_anti")
        fresh = materialize(fresh)
        clean = ingest.clean_feed(fresh.withColumn("seq", F.lit(0).cast("long")).drop("_h", "_raw"), "transfers")
        paid = clean.filter(F.col("transfer_fee") > 0).select(
            folded("to_club_name").alias("_k"), "to_club_name", "transfer_fee"
        )
        part = paid.groupBy("_k").agg(
            F.min("to_club_name").alias("to_club_name"),
            F.sum("transfer_fee").alias("total_spent"),
            F.count(F.lit(1)).alias("transfer_count"),
        )
        if totals is not None:
            both = totals.withColumn("_k", folded("to_club_name")).drop("_k").select(
                folded("to_club_name").alias("_k"), "to_club_name", "total_spent", "transfer_count"
            ).unionByName(part)
            part = both.groupBy("_k").agg(
                F.min("to_club_name").alias("to_club_name"),
                F.sum("total_spent").alias("total_spent"),
                F.sum("transfer_count").cast("long").alias("transfer_count"),
            )
        state = spark.createDataFrame([([*parts, target.rsplit("/", 1)[1]],)], "parts array<string>")
        commit_tables(spark, target, {}, {"totals": part.drop("_k"), "seen": fresh.select("_h", "_raw"), "state": state})

    _run(feed_stream(spark, feed_path, files_per_batch), work, handle, max_batches)
    last = _latest(spark, state_root)
    if last is None:
        return spark.createDataFrame([], "to_club_name string, total_spent double, transfer_count bigint")
    return spark.read.parquet(model.table_path(last[1], "totals"))


def stream_game_feed_load(spark: SparkSession, root: str) -> DataFrame:
    db = model.load_tables(spark, root)
    return load_games_stream(spark, model.table_path(root, "game_feed"), db, progress_dir(spark, "stream_games"), files_per_batch=None)


def stream_transfer_feed_load(spark: SparkSession, root: str) -> DataFrame:
    db = model.load_tables(spark, root)
    return load_transfers_stream(spark, model.table_path(root, "transfer_feed"), db, progress_dir(spark, "stream_transfers"), files_per_batch=None)


def live_club_spending(spark: SparkSession, root: str) -> DataFrame:
    return club_spending_stream(spark, model.table_path(root, "transfer_feed"), progress_dir(spark, "live_spending"), files_per_batch=None)


__all__ = [
    "club_spending_stream",
    "feed_stream",
    "live_club_spending",
    "load_games_stream",
    "load_transfers_stream",
    "stream_game_feed_load",
    "stream_transfer_feed_load",
]
