"""Fingerprints of made-up texts against the generalised Jaccard similarity, and the next document against plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from waypoint.llm import fingerprints as fp


def jaccard(a, b):
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def made_up(n, seed):
    rng = random.Random(seed)
    words = [chr(0x61 + i // 26) + chr(0x61 + i % 26) for i in range(300)]
    rows = [(7 * i - 500, " ".join(rng.choices(words[: rng.choice([5, 300])], k=rng.choice([1, 30, 200])))) for i in range(n)]
    return [*rows, (10_000, None), (10_001, ""), (-10_000, "é ü 日本 x"), (-10_001, rows[0][1])]


@pytest.mark.parametrize("per_bucket", [1000, 7])
def test_against_plain_python(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(fp, "ROWS_PER_BUCKET", per_bucket)
    rows = made_up(250, 1)
    out = fp.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).toPandas().set_index("doc_id")
    rows = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(out) == len(rows)
    errors = []
    for (i, text), (j, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert out.n_chars[i] == len(text)
        assert out.edited_sha256[i] == hashlib.sha256(edited.encode()).hexdigest()
        if text and after:
            errors += [out.near_edited[i] - jaccard(text, edited), out.near_next[i] - jaccard(text, after)]
        assert (out.near_next[i] == 1) >= (text == after)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 1.1 * np.sqrt(0.25 / fp.SAMPLES)
    assert out.fingerprint[rows[-1][0]] == out.fingerprint[-500]


def test_few_and_odd_rows(spark):
    schema = "doc_id long, text string"
    assert fp.compare_with_next(spark.createDataFrame([], schema)).count() == 0
    assert fp.compare_with_next(spark.createDataFrame([(1, "a b c")], schema)).first()["near_next"] == 1
    assert fp.compare_with_next(spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], schema)).count() == 4
