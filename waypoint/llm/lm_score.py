"""Log-probability of documents under a hashed maximum-entropy language model.

The next token is predicted step by step down a binary tree: first its class (by the word's last letter), then ever smaller
groups of the words in that class, told apart by their hashes. Each turn is a logistic model with three parts:

* what is expected without the words before: for the class, a softmax over hashed features of the three classes before (single
  classes, n-grams and skips); below it, the counts of the words on either side;
* hashed features of the words before: the last word, the last two together, and the one before the last alone.

A class has about as many leaves as the largest one has words, up to a limit; words that share a leaf are told apart by their
counts. All counts come from all learning documents: how often each word occurs, which class follows which three,
and which way the tree went after each word feature against what was expected. The weights of the classes are trained by gradient steps on the
second table: its partitions work out gradients, the driver adds up one small matrix from each and takes the step.
The weights of the words are trained by gradient steps over the texts, each on its share of them.

Word counts grow with the corpus. The most frequent words, a fixed number, are sent to all tasks; the
others are counted by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from waypoint.llm import words
from waypoint.operators.graph import IterationStore

CLASSES = 32
FEATURES = 1 << 12
#: Words whose counts every task holds.
FREQUENT = 1 << 18
STEPS = 10
#: Tasks that work out the gradient of the class weights; they share at most CLASSES**4 rows.
GRADIENT_TASKS = 2
CLASS_BITS = 5
#: Levels of the tree below the classes, at most.
WORD_BITS = 10
#: Hashed weights of word features, as a power of two, and the parts in which their counts are added up.
CELL_BITS = 22
CELL_PARTS = 64
#: Three features add up at each turn, so each takes part of the step that would fit it alone.
WORD_STEP = 0.4
#: Steps that train the word features, each on another part of the texts.
WORD_STEPS = 2
#: Tokens that a task of such a step counts on average; single-precision counts are exact up to here.
TASK_TOKENS = 1 << 24
#: Tokens worked on at once, so that the arrays of a level stay in the processor's cache.
BLOCK = 1 << 14
_END = np.uint64(0x51ED270B)
#: Class of a word by its last byte: one for each letter of a to z, the rest for all others.
_CLASS = 27 + np.arange(256) % (CLASSES - 27)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, classes, bounds) of the tokens of some rows: the words of each and its end, of class 0."""
    for _, data, offsets in words.text_slices(texts):
        hashes, bounds = words.word_hashes(data, offsets)
        ends = bounds[1:] + np.arange(len(offsets) - 1)
        token = np.ones(len(hashes) + len(ends), bool)
        token[ends] = False
        all_hashes, classes = np.full(len(token), _END), np.zeros(len(token), np.int64)
        if len(hashes):
            _, last = words.word_spans(data, offsets)
            all_hashes[token] = hashes
            classes[token] = _CLASS[data[last]]
        yield all_hashes.astype(np.int64), classes, np.concatenate([[0], ends + 1])


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The three classes before each token as one number; before a text stands class 0."""
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    context = np.zeros(len(classes), np.int64)
    for back in (3, 2, 1):
        context = context * CLASSES + np.where(place >= back, np.roll(classes, back), 0)
    return context


def _features(contexts: np.ndarray) -> np.ndarray:
    """Hashed features of each context: the three classes, the last two together, and the pairs that skip one."""
    last, middle, far = contexts % CLASSES, contexts // CLASSES % CLASSES, contexts // CLASSES**2
    parts = [last, middle, far, last * CLASSES + middle, last * CLASSES + far, middle * CLASSES + far]
    return np.stack([(words.mix((p * 8 + k + 1).astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64) for k, p in enumerate(parts)], 1)


def class_scores(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class after each context."""
    sums = weights[_features(contexts)].sum(1)
    sums -= sums.max(1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(1, keepdims=True))


@dataclass
class WordTree:
    """The turns of the tree: `first` has the log-odds of those between classes by context, `later` of all others."""

    first: np.ndarray
    later: np.ndarray
    #: Words of each leaf, each as often as it was seen and once more, and one for all never seen.
    leaves: np.ndarray
    #: Of the word features; None before training.
    weights: np.ndarray | None = None

    @property
    def levels(self) -> int:
        return len(self.leaves).bit_length() - 1

    def leaf(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        bits = self.levels - CLASS_BITS
        return classes << bits | (hashes >> 20 & (1 << bits) - 1)

    def turns(self, leaves: np.ndarray, contexts: np.ndarray, before: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """For each level: the side taken (0 or 1), the cells of the word features and the log-odds of side 1."""
        for level in range(self.levels):
            node = 1 << level | leaves >> self.levels - level
            key = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            cells = [((f ^ key) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - CELL_BITS)).astype(np.int64) for f in before]
            odds = self.first[contexts, node] if level < CLASS_BITS else self.later[node]
            if self.weights is not None:
                for cell in cells:
                    odds = odds + self.weights[cell]
            yield leaves >> self.levels - 1 - level & 1, cells, odds

    def scores(self, leaves: np.ndarray, contexts: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each leaf after each context."""
        # One over the probability, turn by turn; a single turn counts as e**-40 at least.
        inverse = np.ones(len(leaves))
        for side, _, odds in self.turns(leaves, contexts, before):
            inverse *= 1 + np.exp(np.minimum(np.where(side, -odds, odds), 40).astype(np.float32))
        return -np.log(inverse)


def _log_odds(masses: np.ndarray) -> np.ndarray:
    """Log-odds of side 1 at each node above the last axis; node 1 is the root, and 2n and 2n + 1 lie below n."""
    odds = np.zeros_like(masses, np.float32)
    while masses.shape[-1] > 1:
        half = masses.shape[-1] // 2
        odds[..., half : 2 * half] = np.log(masses[..., 1::2] / masses[..., ::2])
        masses = masses[..., 1::2] + masses[..., ::2]
    return odds


def _words_before(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Features of the words before each token: the last, the last two, and the one before the last."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    last, middle = (np.where(place >= back, np.roll(hashes, back), 0).astype(np.uint64) for back in (1, 2))
    return [words.mix(last + np.uint64(1)), words.mix(words.mix(last + np.uint64(2)) + middle), words.mix(middle + np.uint64(3))]


def _blocks(tree: WordTree, hashes: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The leaf, context and word features of the tokens, a BLOCK at a time."""
    leaves, contexts, before = tree.leaf(hashes, classes), _contexts(classes, bounds), _words_before(hashes, bounds)
    for start in range(0, len(hashes), BLOCK):
        part = slice(start, start + BLOCK)
        yield leaves[part], contexts[part], [f[part] for f in before]


def plant_tree(counts: DataFrame, class_weights: np.ndarray, largest: int) -> WordTree:
    """A tree over the words of `counts` (word, class, n), without weights for word features; the largest class has `largest` words."""
    bits = min(WORD_BITS, largest.bit_length() - 1)
    tree = WordTree(np.empty(0), np.empty(0), np.ones(CLASSES << bits))
    leaf = F.shiftleft("class", bits).bitwiseOR(F.shiftright("word", 20).bitwiseAND((1 << bits) - 1)).alias("leaf")
    masses = counts.groupBy(leaf).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    tree.leaves[masses["leaf"].to_numpy(np.int64)] += masses["n"].to_numpy(np.int64)
    tree.later = _log_odds(tree.leaves)
    contexts = np.arange(CLASSES**3).reshape(CLASSES, -1)
    tree.first = np.concatenate([_log_odds(np.exp(class_scores(class_weights, some))) for some in contexts])
    return tree


def _sides_taken(learning: DataFrame, tree: WordTree, tasks: int) -> np.ndarray:
    """How far each word feature's weight is off: the log of how often side 1 was taken after it against what the tree expects."""
    shared = learning.sparkSession.sparkContext.broadcast(tree)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        # For each cell: how often each side was taken, and how often side 1 was expected.
        counts = np.zeros(4 << CELL_BITS, np.float32)
        for batch in batches:
            for tokens in _tokens(batch.column(0)):
                for block in _blocks(now, *tokens):
                    for side, cells, odds in now.turns(*block):
                        chance = 1 / (1 + np.exp(-odds.astype(np.float32)))
                        for cell in cells:
                            np.add.at(counts, cell * 4 + side, np.float32(1))
                            np.add.at(counts, cell * 4 + 2, chance)
        for part, table in enumerate(np.split(counts, CELL_PARTS)):
            if table.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([table.reshape(-1, 4)[:, :3].tobytes()])], names=["part", "counts"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right, expected = sum(np.frombuffer(x, np.float32).reshape(-1, 3).astype(float) for x in group["counts"]).T
        ratio = (right + 0.5) / (expected + 0.5) / (left + 0.5) * (np.maximum(left + right - expected, 0) + 0.5)
        return pd.DataFrame({"part": group["part"][:1], "off": [np.log(ratio).astype(np.float32).tobytes()]})

    # Each task returns one table of fixed size, so a task takes many partitions of a small input.
    tables = learning.coalesce(tasks).mapInArrow(count, "part long, counts binary")
    off = np.zeros((CELL_PARTS, (1 << CELL_BITS) // CELL_PARTS), np.float32)
    for row in tables.groupBy("part").applyInPandas(compare, "part long, off binary").collect():
        off[row["part"]] = np.frombuffer(row["off"], np.float32)
    shared.destroy()
    return off.ravel()


def train_words(learning: DataFrame, tree: WordTree, tokens: int) -> None:
    """Train the tree's weights of word features by WORD_STEPS steps, each on another part of the texts (of `tokens` tokens)."""
    tasks = max(1, -(-tokens // (WORD_STEPS * TASK_TOKENS)))
    for step in range(WORD_STEPS):
        part = learning.filter(F.pmod(F.xxhash64(learning.columns[0]), F.lit(WORD_STEPS)) == step)
        change = WORD_STEP * _sides_taken(part, tree, tasks)
        tree.weights = change if tree.weights is None else tree.weights + change


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hashes, classes, _ in _tokens(batch.column(0)):
            found, at, often = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(classes[at].astype(np.int32)), pa.array(often)], names=["word", "class", "n"])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES**4, np.int64)
    for batch in batches:
        for _, classes, bounds in _tokens(batch.column(0)):
            counts += np.bincount(_contexts(classes, bounds) * CLASSES + classes, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used // CLASSES), pa.array((used % CLASSES).astype(np.int32)), pa.array(counts[used])], names=["context", "class", "n"])


def train_weights(contexts: DataFrame) -> np.ndarray:
    """Feature weights from rows (context, class, n), by gradient steps over all of them.

    The gradient is what was seen of a feature with a class less what the model expects; as a ratio of the two it also
    sets the length of the step, so that a few steps are enough for frequent and rare features.
    """
    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(STEPS):

        def gradient(batches: Iterator[pa.RecordBatch], now: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros_like(now), np.zeros_like(now)
            for batch in batches:
                context, klass, n = (batch.column(i).to_numpy() for i in range(3))
                unique, at = np.unique(context, return_inverse=True)
                table = np.zeros((len(unique), CLASSES))
                np.add.at(table, (at, klass), n)
                guess = np.exp(class_scores(now, unique)) * table.sum(1, keepdims=True)
                for feature in _features(unique).T:
                    np.add.at(seen, feature, table)
                    np.add.at(expected, feature, guess)
            yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([expected.tobytes()])], names=["seen", "expected"])

        parts = contexts.coalesce(GRADIENT_TASKS).mapInArrow(gradient, "seen binary, expected binary").collect()
        seen, expected = (sum((np.frombuffer(r[k]).reshape(weights.shape) for r in parts), np.zeros_like(weights)) for k in (0, 1))
        weights = weights + np.log((seen + 1) / (expected + 1)) / 3
    return weights


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where `learn` is true.

    The result has the columns of `docs` but the text, and instead of any of the same name: n_tokens (words and one end), n_known (tokens seen in learning),
    train_tokens (all tokens learned from), base_score (log10 probability by word counts alone, each plus
    one) and score (log10 probability by the model). NULL texts count as empty: their end is their only token. In each leaf
    of the tree, as in the base, a word never seen has the weight of one more token.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    store = IterationStore(docs.sparkSession, "lm-score")
    learning = docs.filter(learn).select(docs[text_col])
    docs = docs.drop(*names)
    counts = store.save(learning.mapInArrow(_count_words, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))
    contexts = learning.mapInArrow(_count_contexts, "context long, class int, n long").groupBy("context", "class").agg(F.sum("n").alias("n"))
    # All rows of a context in one task; there are at most CLASSES**4 rows.
    contexts = store.save(contexts.repartition(GRADIENT_TASKS, "context"))
    weights = train_weights(contexts)

    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    tokens, distinct = int(by_class["n"].sum()), int(by_class["words"].sum())
    tree = plant_tree(counts, weights, max([1, *by_class["words"].tolist()]))
    train_words(learning, tree, tokens)

    often = counts.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT).toPandas()
    fitting = often[often["count"].cumsum() <= FREQUENT]
    least = int(fitting["n"].min()) if len(fitting) else np.iinfo(np.int64).max
    frequent = counts.filter(F.col("n") >= least).select("word", "n").toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((tree, frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, often = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                columns: list[list] = [[], [], [], [], []]
                for hashes, classes, bounds in _tokens(batch.column(1)):
                    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                    hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                    logs = np.where(hit, np.log10(often[at] + 1.0), 0) if len(known) else np.zeros(len(hashes))
                    turns = np.concatenate([tree.scores(*block) - np.log(tree.leaves[block[0]]) for block in _blocks(tree, hashes, classes, bounds)])
                    sums = np.add.reduceat(np.stack([logs, hit, turns / np.log(10)], 1), bounds[:-1])
                    rest = np.concatenate([[0], np.cumsum(~hit)])[bounds]
                    columns[0].append(np.diff(bounds))
                    for k in range(3):
                        columns[k + 1].append(sums[:, k])
                    columns[4] += np.split(hashes[~hit], rest[1:-1])
                flat = [np.concatenate([*c, np.empty(0)]) for c in columns[:4]]
                lists = pa.array(columns[4], pa.list_(pa.int64()))
                arrays = [pa.array(flat[0].astype(np.int64)), pa.array(flat[1]), pa.array(flat[2].astype(np.int64)), pa.array(flat[3]), lists]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["row", "n_tokens", "logs", "hits", "turns", "rare"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*kept).alias("row"), docs[text_col].alias("text"))
    schema = rows.select("row").schema.add("n_tokens", "long").add("logs", "double").add("hits", "long").add("turns", "double").add("rare", ArrayType(LongType()))
    scored = store.save(rows.mapInArrow(score, schema).withColumn("at", F.monotonically_increasing_id()))
    rare = scored.select("at", F.explode("rare").alias("word")).groupBy("at", "word").count()
    found = rare.join(counts.filter(F.col("n") < least), "word").groupBy("at").agg(
        F.sum("count").alias("more"), F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    result = scored.drop("rare").join(found, "at", "left").select(
        "row.*",
        "n_tokens",
        (F.col("hits") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (logs + F.col("turns")).alias("score"),
    )
    store.release(contexts)
    return result
