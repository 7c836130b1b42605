"""Repeated text against a plain search for every window of small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from waypoint.llm import repeated_text as rt


def plain_cut(texts, length, keep_first):
    """(spans, bytes left) of each text."""
    places = {}
    for n, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((n, i))
    covered = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for n, i in found[1:] if keep_first else found if len(found) > 1 else []:
            covered[n][i : i + length] = b"\1" * length
    out = []
    for text, marks in zip(texts, covered):
        edges = [i for i in range(len(text) + 1) if (i > 0 and marks[i - 1]) != (i < len(text) and marks[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, m in zip(text, marks) if not m)))
    return out


def made_up(seed):
    """Texts of a few letters with shared passages of all lengths, copies, periodic parts and odd rows."""
    rng = random.Random(seed)
    write = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [write(rng.randrange(5, 90)) for _ in range(12)] + ["x" * 70, "xy" * 30]
    texts = [None, "", "", "short", write(300)]
    for _ in range(150):
        texts.append("".join(rng.choice([rng.choice(passages), write(rng.randrange(30))]) for _ in range(rng.randrange(8))))
    return texts + texts[4:9] + texts[20:22] * 20 + ["z" * 400, ""]


@pytest.mark.parametrize("length, keep_first", [(40, False), (41, True), (7, False)])
def test_matches_plain_search(spark, length, keep_first):
    texts = made_up(length)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, kept string")
    out = rt.cut_repeats(docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), length, keep_first).collect()
    found = {r["doc_id"]: ([tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in out}
    assert found == dict(enumerate(plain_cut([(t or "").encode() for t in texts], length, keep_first)))


def test_long_text_in_pieces(monkeypatch):
    data = np.random.default_rng(1).integers(0, 4, 30_000).astype(np.uint8)
    offsets = np.array([0, len(data)])
    whole = [list(x) for x in zip(*rt._all_anchors(data, offsets, 60))]
    monkeypatch.setattr(rt, "PIECE", 1000)
    pieces = list(zip(*rt._all_anchors(data, offsets, 60)))
    assert len(pieces[0]) > 20
    for one, many in zip(whole, pieces):
        assert np.concatenate(many).tolist() == one[0].tolist()
    runs = np.array([5, 900, 1990, 2500]), np.array([9, 1100, 1999, 2500])
    starts = np.concatenate([s for _, s, _ in rt._suffixes(data, *runs, 60)])
    names = np.concatenate([n for _, _, n in rt._suffixes(data, *runs, 60)])
    monkeypatch.setattr(rt, "PIECE", 1 << 20)
    (_, start, name), = rt._suffixes(data, *runs, 60)
    assert starts.tolist() == start.tolist() and names.tolist() == name.tolist()


def test_empty_table(spark):
    assert rt.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    alone = rt.cut_repeats(spark.createDataFrame([("a" * 500,)], "text string"), keep_first=False).select(F.length("kept"), "removed").first()
    assert (alone[0], [tuple(s) for s in alone[1]]) == (0, [(0, 500)])
