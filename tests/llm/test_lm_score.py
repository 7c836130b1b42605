"""Language-model scores: the base against plain counting, the model as a probability and on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waypoint.llm import lm_score


def made_up():
    """Two invented languages whose words differ in their last letters."""
    rng = random.Random(4)
    words = [["".join(rng.choices("abcdef", k=3)) + e for e in ends for _ in range(30)] for ends in ("xyz", "uvw")]
    texts = [" ".join(rng.choices(rng.choice(words), k=rng.choice([2, 20, 200]))) for _ in range(300)]
    return [(i, t, 1) for i, t in enumerate(texts)] + [(300, None, 1), (301, "", 1), (302, "New WORDS here " * 3, 1), (303, "aé", None)]


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


@pytest.mark.parametrize("frequent", [lm_score.FREQUENT, 20])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT", frequent)
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    out = lm_score.score_texts(docs, F.col("doc_id") % 4 != 0).toPandas().set_index("doc_id")
    counts = Counter(t for i, text, _ in rows if i % 4 for t in tokens(text))
    total = sum(counts.values())
    assert len(out) == len(rows)
    for i, text, _ in rows:
        own = tokens(text)
        assert (out.n_tokens[i], out.n_known[i], out.train_tokens[i]) == (len(own), sum(t in counts for t in own), total)
        assert out.base_score[i] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held_out = out[out.index % 4 == 0]
    assert held_out.score.sum() > held_out.base_score.sum() + 0.15 * held_out.n_tokens.sum()


def test_classes_add_up():
    weights = np.random.default_rng(1).normal(size=(lm_score.FEATURES, lm_score.CLASSES))
    assert np.exp(lm_score.class_scores(weights, np.arange(500))).sum(1) == pytest.approx(np.ones(500))


def test_order_of_words_counts(spark):
    """Words with the same last letter, each of which has one successor: only the words themselves tell what comes next."""
    rng = random.Random(7)
    ring = ["".join(rng.choices("abcdef", k=5)) + "x" for _ in range(60)]
    starts = [rng.randrange(60) for _ in range(400)]
    rows = [(i, " ".join(ring[(s + k) % 60] for k in range(30))) for i, s in enumerate(starts)]
    rows += [(1000 + i, " ".join(rng.sample(text.split(), 30))) for i, text in rows[:100]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    out = lm_score.score_texts(docs, F.col("doc_id").between(100, 999)).toPandas().set_index("doc_id")
    ordered, mixed = out[out.index < 100], out[out.index >= 1000]
    assert ordered.score.sum() > ordered.base_score.sum() + 0.5 * ordered.n_tokens.sum()
    assert ordered.score.sum() > mixed.score.sum() + 0.5 * ordered.n_tokens.sum()


def test_leaves_add_up():
    rng = np.random.default_rng(2)
    leaves = rng.integers(1, 50, 256).astype(float)
    first = lm_score._log_odds(rng.random((4, lm_score.CLASSES)) + 0.1)
    tree = lm_score.WordTree(first, lm_score._log_odds(leaves), leaves, rng.normal(size=1 << lm_score.CELL_BITS).astype(np.float32))
    before = [np.full(256, x, np.uint64) for x in (5, 6, 7)]
    assert np.exp(tree.scores(np.arange(256), np.full(256, 3), before)).sum() == pytest.approx(1, abs=1e-5)


def test_empty_table(spark):
    assert lm_score.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
