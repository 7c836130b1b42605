"""Language of documents from the character n-grams of their whole text.

A sparse multinomial logistic regression on hashed bigrams and trigrams, weighted by TF-IDF, is trained by
follow-the-regularised-leader with elastic-net penalties; a temperature then fits its probabilities to documents that the
training left out. Document frequencies come from all learning documents, the weights from a
bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from waypoint.llm.linear import Penalty, sampled, softmax, train

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Labelled documents of each language that the weights are learned from.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
SLICE_CHARS = 1 << 19
#: Between two texts: one character belongs to the end of the first, one to the start of the second.
_GAP = "\n\n"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint64)


def _ngrams(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, buckets, bounds): n-grams of the rows, those of a row between two bounds.

    Runs of other characters stand as gaps; n-grams without a letter are left out.
    """
    first = 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size + len(texts[end] or "") <= SLICE_CHARS):
            size += len(texts[end] or "") + len(_GAP)
            end += 1
        codes = np.frombuffer(("\n" + _GAP.join([*(t or "" for t in texts[first:end]), ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _letters()[codes]
        starts = np.cumsum([0, *(len(t or "") + len(_GAP) for t in texts[first:end])])
        pairs = letters[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] + letters[2:] * np.uint64(0x165667B19E3779F9)
        at = np.flatnonzero((letters[:-2] > 0) | (letters[1:-1] > 0)) if len(letters) > 2 else np.empty(0, np.int64)
        both = np.stack([pairs[at], triples[at] ^ np.uint64(0x5555555555555555)], 1).ravel()
        buckets = ((both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        yield first, end, buckets, 2 * np.searchsorted(at, starts)
        first = end


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            for _, _, buckets, bounds in _ngrams(batch.column(0).slice(start, 500).to_pylist()):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    seen = np.zeros(BUCKETS, bool)
                    seen[buckets[a:b]] = True
                    found += seen
                    rows += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1), pa.int32()), pa.array(np.append(found, rows))], names=["bucket", "found"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, counts = [], []
        for _, _, buckets, bounds in _ngrams(batch.column(1).to_pylist()):
            for a, b in zip(bounds[:-1], bounds[1:]):
                where, often = np.unique(buckets[a:b], return_counts=True)
                at.append(where)
                counts.append((often / max(1, b - a)).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], names=["lang", "at", "part"])


@dataclass
class LanguageModel:
    """`weights` (n-gram buckets x languages) already hold the IDF factors and the temperature."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; `und` and 0 without a letter."""
        names, scores = [], np.zeros(len(texts))
        for first, _, buckets, bounds in _ngrams(texts):
            sizes = np.diff(bounds)
            sums = np.zeros((len(sizes), len(self.languages)))
            used = np.flatnonzero(sizes)
            if len(used) and self.languages:
                sums[used] = np.add.reduceat(self.weights[buckets], bounds[:-1][used], axis=0) / sizes[used, None]
                chances = softmax(sums)
                best = chances.argmax(1)
            for i, size in enumerate(sizes):
                if size and self.languages:
                    names.append(self.languages[best[i]])
                    scores[first + i] = chances[i, best[i]]
                else:
                    names.append(UNKNOWN)
        return names, scores


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor by which scores must grow for their probabilities to fit the labels best."""
    factors = np.geomspace(0.05, 20, 121)
    losses = [-np.log(np.maximum(softmax(scores * f)[np.arange(len(labels)), labels], 1e-12)).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents with a language. Without any, the model answers `und` to everything."""
    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    totals = known.select("text").mapInArrow(_document_frequencies, "bucket int, found long").groupBy("bucket").agg(F.sum("found").alias("found")).toPandas()
    frequencies = np.zeros(BUCKETS + 1)
    frequencies[totals["bucket"]] = totals["found"]
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 0.1
    sample = sampled(known, "lang", F.col("text"), per_language).mapInArrow(_sparse_rows, "lang string, at array<int>, part array<float>").toPandas()
    sample = sample[sample["at"].map(len) > 0]
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    labels = np.searchsorted(languages, sample["lang"])
    rows, norms = [], []
    for at, part in zip(sample.pop("at"), sample.pop("part")):
        values = np.asarray(part) * idf[at]
        norms.append(np.sqrt((values**2).sum()))
        rows.append((np.array(at), (values / norms[-1]).astype(np.float32)))
    # A fifth stays out of the training and sets the temperature.
    aside = np.arange(len(rows)) % 5 == 4
    kept = [i for i in range(len(rows)) if not aside[i]] or list(range(len(rows)))
    weights = train([rows[i] for i in kept], labels[kept], BUCKETS, len(languages), Penalty(step=1.0, l1=0.05, l2=0.1)) / np.median(norms)
    tests = np.flatnonzero(aside) if aside.any() else np.arange(len(rows))
    scores = np.array([norms[i] * (rows[i][1] @ weights[rows[i][0]]) for i in tests])
    weights *= idf[:, None]
    return LanguageModel(languages, (weights * _temperature(scores, labels[tests])).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred (a learned language, or `und` for texts that are NULL or have no letter) and score (0 to 1).

    Columns of these names that `docs` already has are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                names, scores = shared.value.predict(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*part.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)
