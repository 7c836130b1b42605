"""Token counts against cutting each word into its longest pieces one by one."""

import os
import random
import re

import numpy as np

from waypoint.llm.token_counts import END, build_automaton, count_tokens, piece_counts, read_pieces


def longest_pieces(word: bytes, pieces: set) -> int:
    rest, count = (*word, END), 0
    while rest not in ((), (END,)):
        size = next(n for n in range(len(rest), 0, -1) if rest[:n] in pieces or n == 1)
        rest, count = rest[size:], count + 1
    return count


def test_random_vocabularies():
    rng = random.Random(3)
    for _ in range(40):
        pieces = {tuple(rng.choices(b"abc", k=rng.randrange(1, 6))) + rng.choice([(), (END,)]) for _ in range(25)}
        automaton = build_automaton(tuple(pieces))
        texts = [bytes(rng.choices(b"abcd", k=rng.randrange(1, 15))) for _ in range(60)]
        ends = np.cumsum([len(t) for t in texts])
        found = piece_counts(automaton, np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends - 1)
        assert found.tolist() == [longest_pieces(t, pieces) for t in texts]


def test_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = set(read_pieces(path))
    texts = ["The quick brown foxes, 1234 jumps!!", None, "", "  \n", "Élève naïve — 日本語 x" * 3, "antidisestablishmentarianism " * 50, "z" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    for row in count_tokens(docs, path).collect():
        words = re.findall(r"(?:[a-z]|[^\x00-\x7f])+|[0-9]|[^a-z0-9\s\x80-\U0010ffff]+", (row["text"] or "").lower())
        assert row["n_words"] == len(words)
        assert row["n_tokens"] == sum(longest_pieces(w.encode(), pieces) for w in words)
