"""Cleans and mixes a corpus of documents for training, stage by stage.

Each stage takes what the one before kept, does its own work over all of it,
and returns documents; every result is written to shared storage and read
back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.common import read_table, stored
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language import keep_identified
from touchline.llm.mixing import take_mixture
from touchline.llm.private_data import mask_private_data
from touchline.llm.simhash_near import keep_one_of_each_group

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("private_data", mask_private_data),
    ("mixture", take_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of ``folder`` to the mixture taken from them."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
