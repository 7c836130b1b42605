"""Near-duplicate groups against all pairs of small made-up document sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from waypoint.llm import near_duplicates as nd


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted((doc, len(sets[i]), smallest[root(i)], doc == smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up(seed):
    """Texts of invented words: unrelated ones, edited copies, one large group and a shared passage."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    write = lambda n: rng.choices(vocabulary, k=n)
    passage, base = write(40), write(400)
    texts = [None, "", " \t\n", "One two", "one TWO", "a b c d e", "A b C d E", " x y"]
    for _ in range(40):
        text = write(rng.choice([6, 30, 200, 900]))
        texts.append(" ".join(text))
        for _ in range(rng.randrange(3)):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy))
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.randrange(24)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
        texts.append(" ".join(write(25) + passage + write(25)))
    # Just similar enough: the shorter text is listed whole, the longer one in part.
    for words, more in [(65, 20), (67, 21), (68, 21)] * 12:
        text = ["".join(rng.choices("ijklmnop", k=6)) for _ in range(words + more)]
        texts += [" ".join(text[:words]), " ".join(text)]
    rng.shuffle(texts)
    return [(1000 - 3 * i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [nd.BLOCK, 20])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = made_up(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("other"))
    assert sorted(map(tuple, nd.near_duplicate_groups(docs).collect())) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (7, "A B C D E F"), (8, None)]
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, None, True), (5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False), (8, 0, 8, True)], key=str)
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
