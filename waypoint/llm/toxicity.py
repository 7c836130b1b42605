"""Toxicity categories of documents by a chain of linear classifiers.

The categories are predicted one after another from the words of the whole text, and each model also
sees the probabilities of the categories before it. While training, those come from models that have not
seen the row (out-of-fold), so a later model learns how far it can trust them. The models learn from a
bounded sample of labelled documents and then score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from waypoint.llm import words
from waypoint.llm.linear import Penalty, sampled, softmax, train

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SAMPLE = 12_000
FOLDS = 3
PENALTY = Penalty(step=1.0, l1=4.0, l2=0.05)
MARKS = 4


def _word_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, buckets, bounds): buckets of all words of some rows, in order, those of a row between two bounds."""
    for first, data, offsets in words.text_slices(texts):
        hashes, bounds = words.word_hashes(data, offsets, words.PUNCTUATION)
        yield first, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), bounds


def _marks(texts: pa.Array) -> list[pa.Array]:
    """Smallest shingle hashes of each text under MARKS orders; near copies share most of them, other texts none."""
    out = np.zeros((MARKS, len(texts)), np.int64)
    for first, data, offsets in words.text_slices(texts):
        hashes, rows = words.shingle_hashes(*words.word_hashes(data, offsets))
        for k in range(MARKS):
            least = np.full(len(offsets) - 1, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, rows, words.mix(hashes + np.uint64(k)))
            out[k, first : first + len(least)] = least.astype(np.int64)
    return [pa.array(x) for x in out]


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(buckets[a:b]) for _, buckets, bounds in _word_sets(batch.column(0)) for a, b in zip(bounds[:-1], bounds[1:])]
        names = ["at", *batch.schema.names[1:], *(f"mark_{k}" for k in range(MARKS))]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:], *_marks(batch.column(0))], names=names)


@dataclass
class Chain:
    """For each category, in order: weights of the word buckets, then of a constant and of the earlier probabilities."""

    categories: list[str]
    weights: list[np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities (texts x categories)."""
        out = np.zeros((len(texts), len(self.categories)))
        for first, buckets, bounds in _word_sets(texts):
            rows = len(bounds) - 1
            row = np.repeat(np.arange(rows), np.diff(bounds))
            useful = np.any([w[buckets] != 0 for w in self.weights], axis=0)
            # A word counts once in a text, however often it occurs.
            pairs = np.unique(row[useful] * BUCKETS + buckets[useful])
            for k, weights in enumerate(self.weights):
                sums = np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], rows) + weights[BUCKETS]
                sums += out[first : first + rows, :k] @ weights[BUCKETS + 1 :]
                out[first : first + rows, k] = 1 / (1 + np.exp(-sums))
        return out


def _fit(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> np.ndarray:
    extra = np.arange(BUCKETS, BUCKETS + 1 + earlier.shape[1])
    sparse = [(np.concatenate([at, extra]), np.concatenate([np.ones(len(at) + 1), more])) for at, more in zip(rows, earlier)]
    both = train(sparse, labels, BUCKETS + len(extra), 2, PENALTY)
    return both[:, 1] - both[:, 0]


def _chances(rows: list[np.ndarray], earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sums = np.array([weights[at].sum() for at in rows]) + weights[BUCKETS] + earlier @ weights[BUCKETS + 1 :]
    return softmax(np.stack([np.zeros_like(sums), sums], 1))[:, 1]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Chain:
    """Learn the `categories` (0/1 columns of `labels`) in order, from about `sample` labelled documents.

    Labels with a NULL id or category are left out, as are repeated ones of an id. Without labels, every probability is 0.5.
    """
    wanted = labels.select(F.col(id_col).alias("labelled"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)]).dropna()
    chosen = sampled(wanted.withColumn("all", F.lit(0)), "all", F.col("labelled"), sample).drop("all").dropDuplicates(["labelled"])
    # At most about `sample` rows of a few numbers.
    joined = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled"]).select(docs[text_col], "labelled", *[f"label_{i}" for i in range(len(categories))])
    schema = ["at array<int>", "labelled long", *(f"label_{i} int" for i in range(len(categories))), *(f"mark_{k} long" for k in range(MARKS))]
    found = joined.mapInArrow(_sparse_rows, ", ".join(schema)).toPandas().sort_values("labelled")
    # One wrong label on a text with many near copies would else look like strong evidence.
    for k in range(MARKS):
        found = found.drop_duplicates(f"mark_{k}")
    found = found.reset_index(drop=True)
    rows = [np.asarray(x, np.int64) for x in found["at"]]
    weights, earlier = [], np.zeros((len(rows), 0))
    fold = np.arange(len(rows)) % FOLDS
    for k in range(len(categories)):
        truth = found[f"label_{k}"].to_numpy()
        weights.append(_fit(rows, earlier, truth))
        if k + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for part in range(FOLDS):
                inside, outside = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
                model = _fit([rows[i] for i in inside], earlier[inside], truth[inside])
                unseen[outside] = _chances([rows[i] for i in outside], earlier[outside], model) if len(outside) else 0
            earlier = np.column_stack([earlier, unseen])
    return Chain(list(categories), weights)


def score_toxicity(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Add <category>_score, a probability, for each category of the chain; columns of these names are replaced.

    NULL and empty texts get the score of a text without any telling word.
    """
    names = [f"{c}_score" for c in chain.categories]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x) for x in scores.T)], names=[*batch.schema.names, *names])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, *(StructField(n, DoubleType()) for n in names)]))
