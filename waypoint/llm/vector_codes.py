"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over all vectors, in whole numbers, so that every run and every split of the input
gives the same codes. A round stores each part's entry and its exact distance. In the next one, a part whose entry stayed where it was
is compared only with the entries that moved; the others are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.graph import IterationStore

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component is rounded down to whole multiples of 1/SCALE.
SCALE = 4096
#: Components count as this at most, so that distances stay within 64 bits.
LARGEST = 1 << 15
#: Vectors compared at once; bounds the memory of a task.
SLICE = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), PARTS, width)


def nearest(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, books: np.ndarray, moved: np.ndarray) -> None:
    """Bring `codes` and `errors` (rows x PARTS) up to date with `books`, of which the `moved` entries have changed.

    Of entries equally near, the one with the lowest number is taken.
    """
    for p in range(parts.shape[1]):
        active = np.flatnonzero(moved[p])
        for rows, entries in ((moved[p][codes[:, p]], np.arange(len(books[p]))), (~moved[p][codes[:, p]], active)):
            rows = np.flatnonzero(rows)
            if not len(rows) or not len(entries):
                continue
            distances = ((parts[rows, p, None, :] - books[p][None, entries]) ** 2).sum(2)
            best = distances.argmin(1)
            found, distance = entries[best], distances[np.arange(len(rows)), best]
            if entries is active:
                old, code = errors[rows, p], codes[rows, p]
                better = (distance < old) | (distance == old) & (found < code)
                rows, found, distance = rows[better], found[better], distance[better]
            codes[rows, p], errors[rows, p] = found, distance


def _assign(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows (row, vector, codes, errors) with the entries that `books` gives them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                codes, errors = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(-1, PARTS).copy() for i in (2, 3))
                nearest(_matrix(batch.column(1), books.shape[2]), codes, errors, books, moved)
                ends = pa.array(np.arange(0, codes.size + 1, PARTS, dtype=np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (codes, errors)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=batch.schema.names)

    return coded.mapInArrow(assign, coded.schema)


def _sums(coded: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry has, and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            codes, parts = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, PARTS), _matrix(batch.column(1), shape[2])
            for p in range(PARTS):
                counts[p] += np.bincount(codes[:, p], minlength=shape[1])
                np.add.at(sums[p], codes[:, p], parts[:, p])
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts.ravel()[used]), *(pa.array(sums.reshape(-1, shape[2])[used, i]) for i in range(shape[2]))]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["entry", "n", *(f"x{i}" for i in range(shape[2]))]
    added = coded.select("codes", "vector").mapInArrow(add, ", ".join(f"{n} long" for n in names))
    totals = added.groupBy("entry").agg(*(F.sum(n).alias(n) for n in names[1:])).toPandas().to_numpy(np.int64)
    counts, sums = np.zeros(shape[0] * shape[1], np.int64), np.zeros((shape[0] * shape[1], shape[2]), np.int64)
    counts[totals[:, 0]], sums[totals[:, 0]] = totals[:, 1], totals[:, 2:]
    return counts.reshape(shape[:2]), sums.reshape(shape)


def encode_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode each; returns the coded rows and the codebooks (part, entry, component).

    The rows have the columns of `rows` but the vector, and `codes` (one entry number for each part) and `errors` (the
    squared distance of each part to its entry); existing columns of these names are replaced. Rows are dropped whose vector is NULL or empty,
    holds NULL or non-finite components, or has another length than that of the first row by id. The codebooks start from
    the vectors with the ENTRIES smallest ids (repeated ones in order of their components); with fewer rows there are fewer entries.
    """
    store = IterationStore(rows.sparkSession, "vector-codes")
    rows = rows.drop(*({"codes", "errors"} - {id_col, vector_col}))
    kept = [F.col(f"`{c}`") for c in rows.columns if c != vector_col]
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    whole = F.transform(vector_col, lambda x: F.floor(F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double"))) * SCALE).cast("int"))
    zeros = F.array_repeat(F.lit(0).cast("long"), PARTS)
    vectors = rows.filter((F.size(vector_col) > 0) & usable).select(F.struct(*kept).alias("row"), whole.alias("vector"), zeros.alias("codes"), zeros.alias("errors"))
    coded = store.save(vectors)
    by_id = [F.asc_nulls_last(f"row.`{id_col}`"), F.col("vector")]
    first = coded.orderBy(*by_id).select("vector").first()
    length = len(first["vector"]) if first else PARTS
    if length % PARTS or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    coded = coded.filter(F.size("vector") == length)
    start = [r["vector"] for r in coded.orderBy(*by_id).limit(ENTRIES).select("vector").collect()]
    books = np.array(start, np.int64).reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    for turn in range(ROUNDS + 1):
        if not moved.any():
            break
        updated = store.save(_assign(coded, books, moved))
        if turn:
            store.release(coded)
        coded = updated
        if turn < ROUNDS:
            counts, sums = _sums(coded, books.shape)
            means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
            moved, books = (means != books).any(2), means
    return coded.select("row.*", "codes", "errors"), books
