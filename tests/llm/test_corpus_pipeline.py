"""The whole pipeline and all jobs over the smallest and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waypoint.llm import jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    before = docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == before.dtypes
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] and counts[3] < counts[4] < 2 * counts[3]


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    assert "shard" in out.columns and out.count() > 100
    assert out.select("order_file", "order_row").distinct().count() == out.count()


def test_empty_table(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{name}.parquet")).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.pseudonymised_texts, jobs.document_shards, jobs.document_languages, jobs.token_counts, jobs.language_model_scores, jobs.toxicity, jobs.document_fingerprints, jobs.near_duplicates], ids=lambda j: j.__name__)
def test_jobs_return_each_document(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = jobs.documents(spark, folder).select("doc_id")
    out = job(spark, folder).select("doc_id", F.lit(1))
    assert sorted(r[0] for r in out.collect()) == sorted(r[0] for r in ids.collect())
