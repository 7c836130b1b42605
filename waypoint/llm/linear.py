"""Sparse linear classifiers trained by follow-the-regularised-leader with elastic-net penalties."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Penalty:
    """Step size and penalties: `l1` sets rare evidence to zero, `l2` keeps weights small."""

    step: float = 0.5
    l1: float = 0.5
    l2: float = 1.0


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, features: int, classes: int, penalty: Penalty, passes: int = 2) -> np.ndarray:
    """Weights (features, classes) of a multinomial logistic regression on sparse rows (indices, values).

    The rows are taken in an order that only their number fixes.
    """
    lead, squares = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - penalty.l1, 0)
        return -pull / ((1 + np.sqrt(squares[at])) / penalty.step + penalty.l2)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            more = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / penalty.step * now
            squares[at] = more
    return weights(slice(None))


def sampled(rows: DataFrame, label: str, key: Column, limit: int) -> DataFrame:
    """About `limit` rows of each label value, or all if there are fewer, chosen by a hash of `key`.

    Rows with equal keys and labels count as one.
    """
    keyed = rows.withColumn("sample_key", F.xxhash64(F.lit("sample"), key))
    counts = {r[0]: r[1] for r in keyed.groupBy(label).agg(F.approx_count_distinct("sample_key", 0.02)).collect()}
    part = F.lit(0.0)
    for value, count in counts.items():
        part = F.when(F.col(label) == F.lit(value), F.lit(1.0 if count <= limit else limit / count)).otherwise(part)
    return keyed.filter(F.col("sample_key") / 2.0**64 + 0.5 < part).dropDuplicates([label, "sample_key"]).drop("sample_key")
