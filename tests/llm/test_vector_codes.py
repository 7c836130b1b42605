"""Vector codes against plain rounds that compare every part with every entry."""

import math
import random

import pytest
from pyspark.sql import functions as F

from waypoint.llm.vector_codes import encode_vectors


def plain_codes(rows):
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(vectors.values()))) // 8
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(8)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return {i: [min((distance(x, e), n) for n, e in enumerate(books[p])) for p, x in enumerate(own)] for i, own in parts.items()}

    for _ in range(6):
        found = assign()
        for p in range(8):
            for n in range(len(books[p])):
                mine = [parts[i][p] for i in parts if found[i][p][1] == n]
                if mine:
                    books[p][n] = tuple(sum(x) // len(mine) for x in zip(*mine))
    return assign(), books


@pytest.mark.parametrize("n, width", [(5, 8), (300, 16), (700, 24)])
def test_matches_plain_rounds(spark, n, width):
    rng = random.Random(n)
    # Few different values, so that many distances are equal.
    rows = [(i, [rng.choice([-0.001, 0.0, 0.001, 0.0013, rng.gauss(0, 0.01)]) for _ in range(width)]) for i in rng.sample(range(-900, 900), n)]
    odd = [(5000, None), (-5000, [math.nan] * width), (5001, [None] * width), (-5001, [math.inf] * width), (5002, [0.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("codes", F.lit("old")).repartition(7)
    out, books = encode_vectors(table)
    found, expected_books = plain_codes(rows)
    assert {r["vec_id"]: list(zip(r["errors"], r["codes"])) for r in out.collect()} == found
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected_books


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    out, books = encode_vectors(spark.createDataFrame([], schema))
    assert out.count() == 0 and books.size == 0
    same = [(None, [0.5] * 8), (3, [1e30] * 8), (3, [1e30] * 8)]
    assert [r["errors"] for r in encode_vectors(spark.createDataFrame(same, schema))[0].collect()] == [[0] * 8] * 3
