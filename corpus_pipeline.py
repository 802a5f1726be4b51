"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a run that fails loses one stage at most. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.common import stored, table
from panelwright.llm.decontaminate import drop_contaminated
from panelwright.llm.jaccard_join import one_of_each
from panelwright.llm.mixing import mix
from panelwright.llm.sharding import assign_shards
from panelwright.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target weights: a document comes as often as it is drawn."""
    return mix(docs).select(*docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with the shard it belongs to."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
