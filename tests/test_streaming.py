"""Streamed loads survive a stop and restart and equal the batch load."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from touchline import model
from touchline.model import Tables
from touchline.plans import ingest, market
from touchline.sources import read_feed
from touchline.streaming.jobs import NEW_GAME_IDS, club_spending_stream, live_club_spending, load_games_stream, load_transfers_stream

from .conftest import as_bag, data_dir


def _split_feed(spark, root, name, parts):
    """Write a feed as ``parts`` files, in row order, into a new folder."""
    folder = tempfile.mkdtemp(prefix="run-feed-")
    feed = read_feed(spark, root, name).collect()
    cols = [c for c in read_feed(spark, root, name).columns if c != "seq"]
    schema = model.read_table(spark, root, name).schema
    size = len(feed) // parts + 1
    for i in range(parts):
        chunk = [tuple(r[c] for c in cols) for r in feed[i * size : (i + 1) * size]]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def test_transfer_stream_restarts_without_loss(spark):
    root = data_dir("sf0.001")
    db = model.load_tables(spark, root)
    folder = _split_feed(spark, root, "transfer_feed", 4)
    work = tempfile.mkdtemp(prefix="run-stream-")
    load_transfers_stream(spark, f"{folder}/*", db, work, max_batches=2)
    streamed = load_transfers_stream(spark, f"{folder}/*", db, work)
    whole = spark.read.parquet(f"{folder}/*")
    batch = ingest.load_transfers(db.transfers, ingest_feed(whole), db.players, db.clubs).table
    cols = model.column_names("transfers")
    assert as_bag(streamed.collect(), cols) == as_bag(batch.collect(), cols)


def ingest_feed(df):
    from touchline.sources import with_row_number

    return with_row_number(df)


def test_live_spending_counts_repeats_once(spark):
    root = data_dir("sf0.001")
    folder = _split_feed(spark, root, "transfer_feed", 3)
    work = tempfile.mkdtemp(prefix="run-live-")
    club_spending_stream(spark, f"{folder}/*", work, max_batches=1)
    live = club_spending_stream(spark, f"{folder}/*", work)
    raw = model.read_table(spark, root, "transfer_feed").dropDuplicates()
    clean = ingest.clean_feed(raw.withColumn("seq", F.lit(0).cast("long")), "transfers")
    expected = market.club_spending(clean).drop("_k")
    cols = ["to_club_name", "total_spent", "transfer_count"]
    assert as_bag(live.collect(), cols) == as_bag(expected.collect(), cols)


def test_game_stream_in_parts_equals_the_batch_load_but_for_new_ids(spark):
    root = data_dir("sf0.001")
    stored = model.load_tables(spark, root)
    # Half the clubs are unknown, so many ids are first used by rejected rows.
    db = Tables(stored.competitions, stored.clubs.filter("club_id % 2 = 1"), stored.players, stored.games, stored.transfers)
    folder = _split_feed(spark, root, "game_feed", 3)
    streamed = load_games_stream(spark, f"{folder}/*", db, tempfile.mkdtemp(prefix="run-games-"))
    batch = ingest.load_games(db.games, ingest_feed(spark.read.parquet(f"{folder}/*")), db.clubs, db.competitions, id_limit=NEW_GAME_IDS).table
    same_new_id = F.least("game_id", F.lit(NEW_GAME_IDS)).alias("game_id")
    cols = model.column_names("games")
    streamed, batch = (t.withColumn("game_id", same_new_id) for t in (streamed, batch))
    assert as_bag(streamed.collect(), cols) == as_bag(batch.collect(), cols)


def test_a_named_work_folder_resumes_a_job(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-work-")
    spark.conf.set("touchline.work.dir", work)
    try:
        first = live_club_spending(spark, root)
        again = live_club_spending(spark, root)
    finally:
        spark.conf.unset("touchline.work.dir")
    assert first.inputFiles() == again.inputFiles()
    assert all(work in f for f in again.inputFiles())


def test_a_batch_writes_only_the_rows_it_adds(spark):
    root = data_dir("sf0.001")
    db = model.load_tables(spark, root)
    games, transfers, live = (tempfile.mkdtemp(prefix="run-parts-") for _ in range(3))
    load_games_stream(spark, f"{_split_feed(spark, root, 'game_feed', 3)}/*", db, games)
    folder = _split_feed(spark, root, "transfer_feed", 3)
    load_transfers_stream(spark, f"{folder}/*", db, transfers)
    club_spending_stream(spark, f"{folder}/*", live)
    for work, table, stored in ((games, "games", db.games.count()), (transfers, "transfers", db.transfers.count()), (live, "seen", 0)):
        sizes = [spark.read.parquet(str(f)).count() for f in sorted(Path(work).glob(f"state/v-*/{table}.parquet"))]
        assert len(sizes) == 3 and sizes[0] >= stored
        assert sum(sizes[1:]) <= model.read_table(spark, root, "game_feed" if table == "games" else "transfer_feed").count()


def test_jobs_take_many_small_files_in_one_batch(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-small-")
    model.read_table(spark, root, "transfer_feed").repartition(6).write.parquet(f"{folder}/transfer_feed.parquet")
    spark.conf.set("touchline.work.dir", f"{folder}/work")
    try:
        live_club_spending(spark, folder)
    finally:
        spark.conf.unset("touchline.work.dir")
    assert len(list(Path(folder).glob("work/live_spending/state/v-*"))) == 1
