"""Results that several steps read are written once, compressed."""

from __future__ import annotations

from pathlib import Path

from touchline.session import OUTPUT_DIR_CONF, materialize


def test_intermediate_results_are_compressed(spark, tmp_path):
    rows = spark.range(100_000).selectExpr("id", "repeat('club ', 20) as name", "if(id % 3 = 0, null, array(id % 5)) as sides")
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        kept = materialize(rows)
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert 0 < sum(f.stat().st_size for f in Path(tmp_path).rglob("*.parquet")) < 2_000_000
    assert kept.schema.names == rows.schema.names
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 100_000
