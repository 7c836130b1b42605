"""Source mixing on small made-up tables, against the targets and order worked out by hand or step by step."""

import pytest
from pyspark.sql import functions as F

from waypoint.llm.mixing import mix_sources, schedule_area, schedule_time, training_order


def targets_by_steps(sizes, weights, passes, most):
    """Share by weight, stop full sources, share the excess again."""
    left, target = passes * sum(sizes), [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free and left > 1e-9:
        total = sum(weights[i] for i in free)
        add = {i: left * weights[i] / total for i in free}
        left = 0.0
        for i in sorted(free):
            target[i] += add[i]
            if target[i] > most * sizes[i]:
                left += target[i] - most * sizes[i]
                target[i] = most * sizes[i]
                free.discard(i)
    return target


def made_up(spark):
    rows = [(i, "w " * (1 + i * 7 % 23), None if i % 11 == 0 else "abcde"[i % 5 if i % 3 else 0], "clash") for i in range(300)]
    rows += [(1000, None, "b", None), (1001, " \t", "b", None), (None, "x y", "c", None), (5, rows[5][1], rows[5][2], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_sources_meet_their_targets(spark):
    docs = made_up(spark)
    found = mix_sources(docs).select("doc.source", "doc.doc_id", "size", "source_size", "target", "taken").toPandas()
    assert len(found) == docs.count()
    by_source = found.groupby("source", dropna=False, sort=True).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    expected = targets_by_steps(by_source["size"].tolist(), [5, 2, 1, 5, 2, 1], 1.5, 2)
    assert by_source["target"].tolist() == pytest.approx(expected)
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert (found["taken"] <= 2 * found["size"]).all()


def test_whole_copies_keep_every_document_once(spark):
    mixed = mix_sources(made_up(spark), least=1.0, whole=True).toPandas()
    words = mixed[mixed["size"] > 0]
    assert (words["taken"] % words["size"] == 0).all() and words["taken"].ge(words["size"]).mean() > 0.97
    assert (mixed["taken"] <= 2 * mixed["size"]).all()


def test_time_inverts_the_area(spark):
    schedule = F.array(*map(F.lit, [1.0, 3.0, 0.0, 2.0]))
    row = spark.range(101).select((F.col("id") / 100).alias("part"), schedule_time(schedule, F.col("id") / 100).alias("time"), schedule_area(schedule).alias("area"))
    knots = [1.0, 3.0, 0.0, 2.0]

    def area(t):
        steps = 3000
        at = [(i + 0.5) / steps for i in range(steps) if (i + 0.5) / steps < t]
        return sum(knots[int(x * 3)] + (knots[int(x * 3) + 1] - knots[int(x * 3)]) * (x * 3 % 1) for x in at) / steps

    for r in row.collect():
        assert r["area"] == pytest.approx(4.5 / 3)
        assert area(r["time"]) / r["area"] == pytest.approx(r["part"], abs=2e-3)


def test_order_follows_the_schedules(spark):
    rows = [(i, "w w w w", "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r["source"] for r in training_order(mix_sources(docs, schedules=((2.0, 0.0), (0.0, 2.0)), passes=1.0)).collect()]
    assert len(order) == 2000
    assert order[:500].count("a") > 400 and order[-500:].count("b") > 400


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
