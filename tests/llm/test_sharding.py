"""Sharding of small made-up tables: nothing lost, and every shard within its limit."""

import pytest

from waypoint.llm.sharding import shard_documents, write_shards


@pytest.mark.parametrize("limit", [50, 400, 100_000])
def test_shards_fit(spark, limit):
    rows = [(i, "x" * (i * 13 % 60), "old") for i in range(500)] + [(900, "long " * 100, None), (901, None, None), (None, "é", None)]
    rows += [(7, "same text here", "r")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    out = shard_documents(docs, limit).toPandas()
    assert sorted(map(str, zip(out["doc_id"], out["text"]))) == sorted(map(str, docs.select("doc_id", "text").toPandas().itertuples(index=False, name=None)))
    out["bytes"] = out["text"].map(lambda t: len((t or "").encode()))
    sums = out.groupby("shard")["bytes"].agg(["sum", "size"])
    assert ((sums["sum"] <= limit) | (sums["size"] == 1)).all()
    names = [n.split("-")[0] for n in sums.index if n != "all"]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_only_full_buckets_split(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * 10) for i in range(64)] + [(99, "y" * 500)], "doc_id long, text string")
    out = shard_documents(docs, 300)
    assert len({len(r["shard"]) for r in out.select("shard").distinct().collect()}) > 1
    write_shards(out, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 65
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
