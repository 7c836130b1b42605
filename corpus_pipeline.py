"""Prepare a folder of documents for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the columns they came with; the last
adds the shard and the training order. Equal rows are treated alike, rows without an id or text stay where the stage does not say otherwise, and an
empty table gives an empty result. `run` writes the result of each stage under spark.checkpoint.dir, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm.decontaminate import find_leaks
from waypoint.llm.language_id import UNKNOWN, fit_language_model, predict_languages
from waypoint.llm.mixing import mix_sources, training_order
from waypoint.llm.near_duplicates import near_duplicate_groups
from waypoint.llm.sharding import shard_documents
from waypoint.operators.graph import IterationStore

#: Below this probability a document's language counts as unclear.
LEAST_SURE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without one clear language."""
    found = predict_languages(docs, fit_language_model(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return docs.join(near_duplicate_groups(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in training order, each once and those of favoured sources twice.

    Half as many words again as there are go to repeats, shared out by the weights of the sources.
    """
    return training_order(mix_sources(docs, least=1.0, whole=True))


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document, and its place in the training order: by order_file, then order_row.

    The order is that of the stored files; documents that do not come from files have none.
    """
    if docs.inputFiles():
        docs = docs.select("*", F.col("_metadata.file_name").alias("order_file"), F.col("_metadata.row_index").alias("order_row"))
    return shard_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`."""
    store = IterationStore(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        done = store.save(stage(spark, docs, data_dir))
        if number:
            store.release(docs)
        docs = done
    return docs
