"""The manifest against a plain Merkle tree over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from waypoint.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """(root, for each leaf its siblings from leaf to root)"""
    below, paths = [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    paths[i] += [leaves[j] for j in run if j != k]
        below = [[i for k in run for i in below[k]] for run in runs]
        leaves = [digest(*(leaves[k] for k in run)) for run in runs]
    return leaves[0], paths


@pytest.mark.parametrize("span", [3, 9, manifest.SPAN])
def test_matches_plain_tree(spark, span):
    rng = random.Random(span)
    sizes = {None: 1, "": 2, "web": 40, "é": 9, "z": 10, "Z": 28}
    rows = [(source, text) for source, n in sizes.items() for text in rng.choices(["a\nb", "", None, "é\n", "long " * 9000], k=n)]
    ids = rng.sample(range(-50, 5000), len(rows))
    rows = [(i, text, source, "old") for i, (source, text) in zip(ids, rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, root string").repartition(5)
    found = manifest.add_proofs(docs.withColumn("leaf", manifest.record_digest("doc_id", "source", "text")), span=span)
    found = found.withColumns({"siblings": manifest.siblings(F.col("proof")), "folded": manifest.fold_proof(F.col("leaf"), F.col("proof"))})
    expected, subroots = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        group = sorted((r for r in rows if r[2] == source), key=lambda r: r[0])
        leaves = [digest(field(r[0]), field(source), field(r[1])) for r in group]
        subroot, paths = plain_tree(leaves)
        subroots.append(subroot)
        expected |= {r[0]: [leaf, subroot, path, len(subroots) - 1] for r, leaf, path in zip(group, leaves, paths)}
    root, above = plain_tree(subroots)
    out = {r["doc_id"]: (r["leaf"], r["subroot"], r["siblings"], r["root"], r["folded"]) for r in found.collect()}
    assert out == {i: (leaf, subroot, "".join(path + above[n]), root, root) for i, (leaf, subroot, path, n) in expected.items()}


def test_odd_rows(spark):
    schema = "doc_id long, source string, leaf string"
    one = manifest.add_proofs(spark.createDataFrame([(5, None, "aa")], schema)).first()
    assert (one["subroot"], one["root"], one["proof"]) == ("aa", "aa", [])
    rows = [(None, "x", "b"), (None, "x", "a"), (3, "x", "c"), (3, "x", "c")]
    out = manifest.add_proofs(spark.createDataFrame(rows, schema)).collect()
    top = digest(digest("a", "b", "c"), digest("c"))
    assert len(out) == 4 and {r["root"] for r in out} == {top}
    assert manifest.add_proofs(spark.createDataFrame([], schema)).count() == 0
