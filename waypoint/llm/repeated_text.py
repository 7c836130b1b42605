"""Text that also occurs elsewhere in the corpus, found in suffix order and cut out of the documents.

A suffix is a place in a document with all that follows it. Sorted by their first `length` bytes, suffixes with a common start lie side
by side, in order of their positions; the previous one is the earlier match of a suffix, which is how the longest previous factor
shows that `length` bytes from there on have been seen before.

Sorting a suffix for every byte would take many times the space of the texts, so most are settled beforehand:

1. Of every `length` bytes, the half-as-long piece with the smallest hash is the anchor. Equal texts have equal anchors in the same
   place, so only suffixes with a common anchor can match. There is about one anchor for every hundred bytes.
2. Anchors are sorted by their piece and by all the text that suffixes of this anchor may reach. Where both agree, all their suffixes match;
   where no other anchor has the piece, none does.
3. The suffixes of the other anchors, those at the edge of common passages, are sorted one by one.

Copies within one batch are settled at once and only the first is sent on, so no text is frequent enough to
fill a task. A suffix is sorted as the hashes of its anchor and of its first `length` bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from waypoint.llm import words
from waypoint.operators.graph import IterationStore

LENGTH = 400
#: Longer texts are worked on in pieces of this size.
PIECE = 1 << 21
_PLACE = np.uint64((1 << 23) - 1)
#: Suffixes lo to hi of the row `at`. With a key they are still to be compared (`twice`: a copy is known), without one they repeat
#: (`later`: an earlier copy exists).
_SUFFIXES = "anchor long, text long, at long, lo int, hi int, twice boolean, later boolean"
_NAMES = ["anchor", "text", "at", "lo", "hi", "twice", "later"]


def _anchors(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of suffixes with one anchor: row, lo, hi, hash of the anchor, hash of the text around it.

    Row i has the bytes from begin[i] to end[i], of which the suffixes from first[i] to last[i] are looked at.
    """
    gram, slack = length - length // 2, length // 2
    if len(data) < length:
        return [np.empty(0, np.int64)] * 5
    hashes = words.SpanHashes(data)
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, None)) & ~_PLACE | np.arange(len(data) - gram + 1, dtype=np.uint64)
    # The smallest of each slack + 1 neighbours, from the running minima of blocks of that size in both directions.
    blocks = np.full((len(grams) // (slack + 1) + 1) * (slack + 1), np.iinfo(np.uint64).max)
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, slack + 1)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[slack : len(grams)]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[: len(ahead)]
    anchor = (np.minimum(ahead, behind) & _PLACE).astype(np.int64)
    used = np.zeros(len(anchor) + 1, np.int8)
    some = last >= first
    np.add.at(used, first[some], 1)
    np.add.at(used, last[some] + 1, -1)
    places = np.flatnonzero(np.cumsum(used[:-1]))
    if not len(places):
        return [np.empty(0, np.int64)] * 5
    change = np.flatnonzero((np.diff(anchor[places]) != 0) | (np.diff(places) > 1)) + 1
    lo, hi = places[np.concatenate([[0], change])], places[np.concatenate([change - 1, [len(places) - 1]])]
    row, at = np.searchsorted(begin, lo, "right") - 1, anchor[lo]
    left, right = np.maximum(at - slack, begin[row]), np.minimum(at + length, end[row])
    around = words.mix(hashes.of(left, right) + (at - left).astype(np.uint64))
    return [row, lo - begin[row], hi - begin[row], hashes.of(at, at + gram).astype(np.int64), around.astype(np.int64)]


def _all_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[list[np.ndarray]]:
    """The runs of `_anchors` for all rows; a long row is worked on in pieces, cut where the anchor changes."""
    if len(offsets) > 2 or len(data) <= 2 * PIECE:
        # A text after an empty one starts at the same byte, and its suffixes belong to the last of these rows.
        yield _anchors(data, offsets[:-1], offsets[1:], offsets[:-1], offsets[1:] - length, length)
        return
    start, slack = 0, length // 2
    while start + length <= len(data):
        end, left = min(len(data), start + PIECE), max(0, start - slack)
        one = lambda x: np.array([x])
        piece = data[left : end + slack]
        found = _anchors(piece, one(0), one(len(piece)), one(start - left), one(end - length - left), length)
        found[1], found[2] = found[1] + left, found[2] + left
        if end == len(data):
            yield found
            return
        start = int(found[1][-1])
        yield [x[:-1] for x in found]


def _same_as_before(*keys: np.ndarray) -> np.ndarray:
    same = np.zeros(len(keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return same


def _rows(anchor: np.ndarray, text: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray, twice: np.ndarray, later: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    """The rows as Arrow; `known` ones have no key, and those that follow each other become one."""
    rest, order = np.flatnonzero(~known), np.flatnonzero(known)
    order = order[np.lexsort((lo[order], at[order]))]
    begin = ~(_same_as_before(at[order], later[order]) & (lo[order] == np.roll(hi[order], 1) + 1))
    ends = np.flatnonzero(np.append(begin[1:], True)) if len(order) else order
    take = np.concatenate([rest, order[begin]])
    no_key = np.arange(len(take)) >= len(rest)
    hi = np.concatenate([hi[rest], hi[order[ends]]])
    columns = [pa.array(anchor[take], mask=no_key), pa.array(text[take], mask=no_key), pa.array(at[take]), pa.array(lo[take].astype(np.int32)), pa.array(hi.astype(np.int32)), pa.array(twice[take]), pa.array(later[take])]
    return pa.RecordBatch.from_arrays(columns, names=_NAMES)


def _first_copies(anchor: np.ndarray, text: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
    """Settle all rows with an earlier copy among these; only first ones keep their keys."""
    order = np.lexsort((lo, at, text, anchor))
    anchor, text, at, lo, hi = (x[order] for x in (anchor, text, at, lo, hi))
    later = _same_as_before(anchor, text)
    return _rows(anchor, text, at, lo, hi, np.append(later[1:], False)[: len(later)], later, later)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle sorted anchors whose whole surroundings agree, and drop those that no other has.

    What the rows before and after a batch hold is not known; anchors that may go on there are compared suffix by suffix.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, text, at, lo, hi, twice = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        later, known_anchor = _same_as_before(anchor, text), _same_as_before(anchor)
        group = np.cumsum(~known_anchor) - 1
        several = np.bincount(group, ~later) > 1
        several[[0, -1]] = True
        ask = ~later & several[group]
        repeats = later | twice | np.append(later[1:], False)
        take = np.concatenate([np.flatnonzero(ask), np.flatnonzero(repeats)])
        yield _rows(*(x[take] for x in (anchor, text, at, lo, hi, repeats, later)), np.arange(len(take)) >= ask.sum())


def _suffixes(data: np.ndarray, lo: np.ndarray, hi: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(run, start, hash of the first `length` bytes) of the suffixes from lo to hi of each run."""
    part = lo // PIECE
    for p in np.unique(part):
        runs = np.flatnonzero(part == p)
        left = lo[runs].min()
        sizes = hi[runs] - lo[runs] + 1
        run = np.repeat(runs, sizes)
        start = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lo[run]
        hashes = words.SpanHashes(data[left : hi[runs].max() + length])
        yield run, start, hashes.of(start - left, start - left + length).astype(np.int64)


def _in_buckets(store: IterationStore, rows: DataFrame, key: str) -> DataFrame:
    """Write the rows once, dealt out by `key`: joins by it then move only the other side."""
    spark = rows.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid.uuid4().hex}"
    rows.repartition(count, key).write.bucketBy(count, key).option("path", f"{store.root}/{name}").saveAsTable(name)
    stored = spark.table(name)
    # The name is no longer needed; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def cut_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, text_col: str = "text") -> DataFrame:
    """Cut out of each text all bytes covered by `length` bytes that also start anywhere else, in the same text or another.

    With `keep_first`, the first of several copies stays (in the order in which Spark reads the rows), but for bytes that a later one covers. Matches are judged on
    the texts as they come, and never cross from one to the next. Adds `removed`, the cut spans as (start, end) in UTF-8
    bytes, and `kept`, the bytes left; a cut may fall inside a character. Existing columns of these names are replaced. NULL texts
    count as empty.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    store = IterationStore(docs.sparkSession, "repeated-text")
    docs = docs.drop(*({"removed", "kept"} - {text_col}))
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0)])
    rows = _in_buckets(store, docs.select(row.alias("row"), F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("at")), "at")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in words.text_slices(batch.column(1)):
                for row, lo, hi, anchor, text in _all_anchors(data, offsets, length):
                    yield _first_copies(anchor, text, ids[first + row], lo, hi)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(), batch.column(2)
            bounds = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            anchor, lo, hi = (x.to_numpy() for x in runs.flatten().flatten())
            for first, data, offsets in words.text_slices(batch.column(1)):
                mine = slice(bounds[first], bounds[first + len(offsets) - 1])
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[first : first + len(offsets)]))
                for run, start, text in _suffixes(data, lo[mine] + offsets[row], hi[mine] + offsets[row], length):
                    start = start - offsets[row[run]]
                    # Half of the anchor's hash is enough beside that of the text, and takes less space.
                    yield _first_copies(anchor[mine][run] & 0xFFFFFFFF, text, ids[first + row[run]], start, start)

    anchors = store.save(rows.select("at", "text").mapInArrow(find, _SUFFIXES))
    by_text = ["anchor", "text", "at", "lo"]
    ordered = anchors.filter("anchor is not null").repartitionByRange(*by_text).sortWithinPartitions(*by_text)
    settled = store.save(ordered.mapInArrow(_settle, _SUFFIXES).union(anchors.filter("anchor is null")))
    store.release(anchors)
    runs = settled.filter("anchor is not null").groupBy("at").agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("runs"))
    suffixes = store.save(rows.select("at", "text").join(runs, "at").select("at", "text", "runs").mapInArrow(compare, _SUFFIXES))
    in_order = Window.partitionBy("anchor", "text").orderBy("at", "lo")
    neighbours = suffixes.filter("anchor is not null").select("anchor", "text", "at", "lo", "hi", "twice").withColumns({"later": F.lag("at").over(in_order).isNotNull(), "next": F.lead("at").over(in_order).isNotNull()})
    matches = neighbours.filter("later or next or twice").select("at", "lo", "hi", "later")
    for table in (settled, suffixes):
        matches = matches.union(table.filter("anchor is null").select("at", "lo", "hi", "later"))
    matches = store.save(matches.filter("later") if keep_first else matches)
    store.release(settled)
    store.release(suffixes)
    spans = matches.groupBy("at").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, texts, counts = [], [], [], []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                text = text.as_py()
                if found.is_valid:
                    lo, hi = (x.to_numpy() for x in found.values.flatten())
                    order = np.argsort(lo)
                    lo, hi = lo[order], np.maximum.accumulate(hi[order]) + length
                    new = np.append(True, lo[1:] > hi[:-1])
                    lo, hi = lo[new], hi[np.append(new[1:], True)]
                    text = b"".join(text[a:b] for a, b in zip([0, *hi.tolist()], [*lo.tolist(), len(text)]))
                    starts.append(lo)
                    ends.append(hi)
                texts.append(text)
                counts.append(len(lo) if found.is_valid else 0)
            both = [pa.array(np.concatenate([*x, np.empty(0, np.int32)]).astype(np.int32)) for x in (starts, ends)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            removed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(both, names=["start", "end"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), removed, pa.array(texts, pa.binary())], names=["row", "removed", "kept"])

    span = StructType().add("start", IntegerType()).add("end", IntegerType())
    schema = rows.select("row").schema.add("removed", ArrayType(span)).add("kept", BinaryType())
    whole = rows.join(spans, "at", "left").select("row", "text", "spans").mapInArrow(cut, schema)
    return whole.select(*[F.col(f"row.`{c}`") for c in others], "removed", "kept")
