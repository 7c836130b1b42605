"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of characters other than the space and the control characters tab to carriage
return; the letters A to Z count as their lower-case forms. Hashes depend on the text alone, so
tasks, retries and runs agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
#: Bytes of text whose hashes are worked out at once; bounds the memory of a task.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: For letters and digits only: what else ASCII has counts as a gap, too.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves about half of the output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding up to `limit` bytes, or one longer row.

    NULL counts as empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; words never cross rows. `gaps` marks the bytes between words."""
    inside = ~gaps[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the word number at which each row starts (and the last ends)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    first, last = word_spans(data, offsets, gaps)
    sums = np.cumsum(_LOWER[data] * _power_table(_BASE, len(data))[: len(data)])
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix((sums[last] - before) * _power_table(_INVERSE, len(data))[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within a row, and each run's row.

    A row with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    counts = np.diff(bounds)
    found, rows = [], []
    for length in range(1, size + 1):
        use = counts >= size if length == size else counts == length
        if not use.any():
            continue
        each = np.where(use, counts - length + 1, 0)
        row = np.repeat(np.arange(len(counts)), each)
        at = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + bounds[:-1][row]
        value = np.full(len(at), length, np.uint64)
        for step in range(length):
            value = value * np.uint64(_BASE) + words[at + step]
        found.append(mix(value))
        rows.append(row)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(rows)


class SpanHashes:
    """Hashes of any spans of `data`; letters count as they stand. Spans of equal bytes have equal hashes wherever they start."""

    _bytes = mix(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._bytes[data] * _power_table(_BASE, len(data))[: len(data)], out=self._sums[1:])
        self._shifts = _power_table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._shifts[: len(self._sums)][start])
