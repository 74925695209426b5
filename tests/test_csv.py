"""Reading raw CSV exports by header and by position, in row order.

The CSV text below is made up for the test: quoted commas, doubled quotes, a
quoted newline, reordered headers, short rows and a \\N null.
"""

from __future__ import annotations

import os
import tempfile

from touchline.sources.csv import read_csv_by_header, read_csv_by_position

TEXT = (
    'name,player_id,extra\n'
    '"Lee, Ana",1,x\n'
    '"Jo ""JJ"" Muller",2,y\n'
    '"Two\nLines",3\n'
    'Solo,\\N,z\n'
)


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "players.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_by_header_binds_names_and_keeps_order(spark):
    df = read_csv_by_header(spark, _file(TEXT), ["player_id", "name", "missing"])
    rows = [(r["seq"], r["player_id"], r["name"], r["missing"]) for r in df.orderBy("seq").collect()]
    assert rows == [
        (1, "1", "Lee, Ana", None),
        (2, "2", 'Jo "JJ" Muller', None),
        (3, "3", "Two\nLines", None),
        (4, "\\N", "Solo", None),
    ]


def test_read_by_position_ignores_header_names(spark):
    df = read_csv_by_position(spark, _file(TEXT), ["a", "b", "c"])
    rows = [(r["seq"], r["a"], r["b"], r["c"]) for r in df.orderBy("seq").collect()]
    assert rows == [(1, "Lee, Ana", "1", "x"), (2, 'Jo "JJ" Muller', "2", "y"), (3, "Two\nLines", "3", None), (4, "Solo", None, "z")]


def test_csv_exports_load_like_the_same_feeds(spark):
    from touchline import model
    from touchline.plans import ingest
    from touchline.sources import feeds_from_csv, read_feed

    from .conftest import data_dir

    root = data_dir("sf0.001")
    names = {"competitions": "competition_feed", "clubs": "club_feed", "players": "player_feed", "games": "game_feed", "transfers": "transfer_feed"}
    folder = tempfile.mkdtemp(prefix="run-csv-")
    paths = {}
    for table, feed in names.items():
        path = os.path.join(folder, table)
        model.read_table(spark, root, feed).coalesce(1).write.option("header", "true").option("escape", '"').option(
            "quoteAll", "true"
        ).csv(path)
        paths[table] = path
    db = model.load_tables(spark, root)
    from_csv = ingest.load_checked(db, feeds_from_csv(spark, paths))
    from_parquet = ingest.load_checked(db, {t: read_feed(spark, root, f) for t, f in names.items()})
    assert ingest.load_report(from_csv[2]).collect() == ingest.load_report(from_parquet[2]).collect()
    for table in model.TABLES:
        assert from_csv[0].get(table).exceptAll(from_parquet[0].get(table)).count() == 0


def test_row_numbers_follow_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    for i in range(3):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("v\n" + "".join(f"{i}-{j}\n" for j in range(200)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        df = read_csv_by_header(spark, folder, ["v"], multiline=False)
        assert df.rdd.getNumPartitions() >= 1
        got = [r["v"] for r in df.orderBy("seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [f"{i}-{j}" for i in range(3) for j in range(200)]
    assert sorted(r["seq"] for r in df.collect()) == list(range(1, 601))
