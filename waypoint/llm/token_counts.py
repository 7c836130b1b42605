"""Number of word-piece tokens of each document, by a linear longest-match automaton.

Word-piece tokenizers cut a word into the longest piece that the vocabulary has, then go on with the rest.
The automaton reads each byte once: its states are the beginnings of pieces, and where no piece goes on,
a failure link leads to the state of the rest and says how many pieces ended before it. Counts come from
adding those numbers up; no piece is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from waypoint.llm.words import SLICE_BYTES, mix, _power_table

END = 256
SYMBOLS = 257
_WORD_END = "</w>"


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file (tokenizers' JSON) as byte values; END closes those that end a word."""
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    # Such files write printable bytes as themselves and the others, in order, as the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = []
    for name in names:
        core, end = (name[: -len(_WORD_END)], (END,)) if name.endswith(_WORD_END) else (name, ())
        if core and all(c in byte for c in core):
            pieces.append((*(byte[c] for c in core), *end))
    return pieces


@dataclass
class Automaton:
    """For state s and symbol c at s * SYMBOLS + c: the next state, and the pieces that ended on the way."""

    following: np.ndarray
    ended: np.ndarray


@cache
def build_automaton(pieces: tuple[tuple[int, ...], ...]) -> Automaton:
    """Single bytes always count as pieces, so every text has a count."""
    pieces = sorted({*pieces, *((b,) for b in range(256))})
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in pieces:
        state = 0
        for symbol in piece:
            state = children[state].setdefault(symbol, len(children))
            if state == len(children):
                children.append({})
                whole.append(False)
        whole[state] = True
    following = np.zeros((len(children), SYMBOLS), np.int32)
    ended = np.zeros((len(children), SYMBOLS), np.int16)
    rest, before = np.zeros(len(children), np.int32), np.zeros(len(children), np.int16)
    level = [(0, -1, -1)]
    while level:
        deeper = []
        for state, parent, symbol in level:
            if whole[state]:
                rest[state], before[state] = 0, 1
            elif state:
                link = rest[parent]
                rest[state], before[state] = following[link, symbol], before[parent] + ended[link, symbol]
            if state:
                following[state] = following[rest[state]]
                ended[state] = ended[rest[state]] + before[state]
            for c, child in children[state].items():
                following[state, c], ended[state, c] = child, 0
                deeper.append((child, state, c))
        level = deeper
    return Automaton(following.ravel(), ended.ravel())


def piece_counts(automaton: Automaton, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Pieces of each word data[first..last]; all words advance by one byte at a time."""
    order = np.argsort(first - last, kind="stable")
    first, sizes = first[order], (last - first)[order] + 1
    states, counts = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    active = len(first)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        while active and sizes[active - 1] <= step:
            active = int(np.searchsorted(-sizes, -step, "left"))
        at = states[:active] * SYMBOLS + data[first[:active] + step]
        counts[:active] += automaton.ended[at]
        states[:active] = automaton.following[at]
    at = states * SYMBOLS + END
    # A piece that closes the word is still open here; at the start state nothing is left.
    counts += automaton.ended[at] + (automaton.following[at] > 0)
    out = np.empty_like(counts)
    out[order] = counts
    return out


_KIND = np.full(256, 3, np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[i for i in range(256) if i > 127 or chr(i).isalpha()]] = 1
_KIND[[ord(c) for c in "0123456789"]] = 2


def _counts(texts: list[str | None], automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Words and pieces of each text."""
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    if not len(data):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    used = kind[first] > 0
    first, last = first[used], last[used]
    # Equal words are counted once.
    sums = np.concatenate([[0], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(0x9E3779B97F4A7C15, len(data))[: len(data)])]).astype(np.uint64)
    hashes = mix((sums[last + 1] - sums[first]) * _power_table(pow(0x9E3779B97F4A7C15, -1, 1 << 64), len(data))[first])
    _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    pieces = np.concatenate([[0], np.cumsum(piece_counts(automaton, data, first[at], last[at])[which])])
    bounds = np.searchsorted(first, offsets)
    return np.diff(bounds), np.diff(pieces[bounds])


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add n_words and n_tokens, the words and word-piece tokens of each text; columns of these names are replaced.

    `vocabulary` is the path of a byte-level vocabulary file that the driver can read. Texts are lower-cased. A word is a run of letters (all
    characters beyond ASCII count as letters), one digit, or a run of other signs; white space parts words. NULL and
    empty texts have no tokens.
    """
    docs = docs.drop("n_words", "n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(vocabulary)))
    place = docs.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in batches:
            automaton = automaton or build_automaton(shared.value)
            words, tokens, texts = [], [], batch.column(place).to_pylist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end] or "") <= SLICE_BYTES):
                    size += len(texts[end] or "")
                    end += 1
                a, b = _counts(texts[start:end], automaton)
                words.append(a)
                tokens.append(b)
                start = end
            both = [pa.array(np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64)) for x in (words, tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *both], names=[*batch.schema.names, "n_words", "n_tokens"])

    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_tokens", LongType())]))
