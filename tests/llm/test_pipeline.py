"""The whole pipeline on odd rows, and what its near-duplicate stage keeps where ids repeat."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from touchline.llm.simhash_near import keep_one_of_each_group


def test_unrelated_texts_under_one_id_stay(spark):
    one, two = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    rows = [(1, one, "x"), (1, two, "x"), (1, one, "x"), (2, two, "y"), (3, one, "y"), (None, one, "z"), (4, None, "z"), (5, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=str) == sorted([(1, one, "x"), (1, two, "x"), (None, one, "z"), (4, None, "z")], key=str)


def test_pipeline_on_odd_rows(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    found = corpus_pipeline.run(spark, data_dir("odd"))
    rows = found.collect()
    assert set(docs.columns) <= set(found.columns)
    assert 0.3 * docs.count() < len({r.doc_id for r in rows}) and {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
