"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its five-word shingles. One hash function orders all shingles, and the
smallest hashes of a set are its sketch. The steps:

1. Documents with equal sets form one class; only its first document goes on.
2. Inverted lists of the sketches' values bring similar classes together. Two sets as similar as
   asked share many sketch values, so each class is listed only under its rarest values, as many as
   are needed to meet every such partner. Passages that thousands of documents share drop out here.
3. Short lists give pairs by a join. Long lists are compared in blocks of bounded size; a block
   returns links that span its similar members, not all their pairs.
4. The union sketch estimates the similarity of each pair and drops the hopeless ones.
5. The full shingle sets confirm the links, and connected links make the groups.
6. Where a long list still falls into several groups, those outside its largest one are compared with
   all its members on their full sets; again a block returns only links that join groups.

Step 2 and 4 miss a link only if its sketches are off by over four standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from waypoint.llm import words
from waypoint.operators.graph import IterationStore

SKETCH = 256
LISTED = 64
#: Of LISTED values, those that two sets of similarity 0.75 share at least; 4.9 standard deviations below the mean.
SHARED = 31
#: Lists up to this length are paired by a join, longer ones in blocks.
SHORT_LIST = 24
BLOCK = 4096
#: Shingles that a member of a block of full sets may have on average.
BLOCK_SHINGLES = 1024
DEVIATIONS = 4.5


def _sorted_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row in rising order, below 2**63."""
    for _, data, offsets in words.text_slices(texts):
        hashes, rows = words.shingle_hashes(*words.word_hashes(data, offsets))
        hashes = hashes >> np.uint64(1)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        keep = np.ones(len(hashes), bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes = hashes[keep].astype(np.int64)
        yield from np.split(hashes, np.searchsorted(rows[keep], np.arange(1, len(offsets) - 1)))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)]).astype(np.int64)))


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    """One number for each set, equal for equal sets."""
    return pa.array([int(words.mix(words.mix(x.astype(np.uint64)).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0]) for x in sets], pa.int64())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = list(_sorted_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), _set_keys(sets), _lists([x[:SKETCH] for x in sets])],
                names=["doc_id", "n_shingles", "id", "sketch"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = list(_sorted_sets(batch.column(0)))
            yield pa.RecordBatch.from_arrays([_set_keys(sets), _lists(sets)], names=["id", "shingles"])


def _joining(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """Of links (a, b, part of a, part of b), those that join parts not joined by earlier ones: a, b."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for a, b, x, y in found:
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            links.append((a, b))
    return links


def _common(values: np.ndarray, owners: np.ndarray, asked: np.ndarray, size: int) -> np.ndarray:
    """How many of the `asked` values each owner has. `values` are sorted."""
    begin, end = np.searchsorted(values, asked, "left"), np.searchsorted(values, asked, "right")
    counts = end - begin
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)
    return np.bincount(owners[at], minlength=size)


def _sorted_values(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    flat, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(flat, kind="stable")
    return flat[order], owners[order]


def similar_in_block(ids: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join similar members of a block into trees, the most similar first.

    A member that is similar to an earlier one is not compared with all others itself, so a large group of near
    copies takes a few comparisons.
    """
    looking = np.ones(len(ids), bool)
    values, owners = _sorted_values(sketches)
    limit = np.iinfo(np.int64).max
    top = np.array([x[-1] if n > len(x) else limit for x, n in zip(sketches, sizes)])
    padded = np.full((len(ids), max(map(len, sketches))), limit)
    for i, x in enumerate(sketches):
        padded[i, : len(x)] = x
    found = []
    for i in range(len(ids)):
        if not looking[i]:
            continue
        common = _common(values, owners, sketches[i], len(ids))
        common[i] = 0
        other = np.flatnonzero((common > 0) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if not len(other):
            continue
        edge = np.minimum(top[i], top[other])
        mine = np.where(edge == limit, len(sketches[i]), np.searchsorted(sketches[i], edge, "right"))
        theirs = np.where(edge == limit, [len(sketches[j]) for j in other], (padded[other] <= edge[:, None]).sum(1))
        union = mine + theirs - common[other]
        good = 100 * common[other] >= percent * union
        looking[other[good]] = False
        found += zip((-common[other] / union)[good].tolist(), np.minimum(i, other[good]).tolist(), np.maximum(i, other[good]).tolist())
    return _joining([(int(ids[i]), int(ids[j]), i, j) for _, i, j in sorted(found)])


def links_from_outside(outside: tuple[np.ndarray, np.ndarray, list[np.ndarray]], inside: tuple[np.ndarray, np.ndarray, list[np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links between similar members of two sides that join parts. A side has ids, parts and full shingle sets."""
    ids, parts, sets = inside
    values, owners = _sorted_values(sets)
    sizes = np.array([len(x) for x in sets])
    found = []
    for own, part, shingles in zip(*outside):
        common = _common(values, owners, shingles, len(ids))
        good = np.flatnonzero((100 * common >= percent * (len(shingles) + sizes - common)) & (parts != part))
        # One member stands for all of its part.
        _, first = np.unique(parts[good], return_index=True)
        found += [(int(own), int(ids[k]), int(part), int(parts[k])) for k in good[first]]
    return _joining(found)


def _first_links(members: DataFrame, percent: int) -> DataFrame:
    """Links among the members (value, blocks, id, n_shingles, sketch) of long lists that lie in one block of a list: a, b.

    A member lies in other company in each of its lists, so large groups grow together across blocks.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        links = similar_in_block(group["id"].to_numpy(), group["n_shingles"].to_numpy(), [np.asarray(x) for x in group["sketch"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.withColumn("block", F.pmod(F.xxhash64("id", "value"), "blocks")).groupBy("value", "block").applyInPandas(compare, "a long, b long").distinct()


def _last_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the parts into which long lists (value, id, n_shingles, part) still fall: a, b.

    Each member outside the largest part of its list meets all members of the list. Both sides are cut into blocks of
    bounded size; there are few outside unless the list has few similar members.
    """
    parts = members.groupBy("value", "part").agg(F.sum("n_shingles").alias("size"))
    lists = parts.groupBy("value").agg(F.max(F.struct("size", "part")).alias("largest"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts"))
    blocks = lambda size: F.ceil(size / (BLOCK * BLOCK_SHINGLES))
    lists = lists.filter("parts > 1").select("value", F.col("largest.part").alias("largest"), blocks(F.col("size")).alias("rows"), blocks(F.col("size") - F.col("largest.size")).alias("columns"))
    apart = members.join(lists, "value").withColumn("hash", F.xxhash64("id"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    inside = apart.select("value", F.pmod("hash", "rows").alias("row"), every("columns").alias("column"), "id", "part", F.lit(False).alias("outside"))
    outside = apart.filter("part != largest").select("value", every("rows").alias("row"), F.pmod("hash", "columns").alias("column"), "id", "part", F.lit(True).alias("outside"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sides = [(side["id"].to_numpy(), side["part"].to_numpy(), [np.asarray(x) for x in side["shingles"]]) for side in (group[group["outside"]], group[~group["outside"]])]
        links = links_from_outside(*sides, percent) if all(len(side[0]) for side in sides) else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return inside.union(outside).join(sets, "id").groupBy("value", "row", "column").applyInPandas(compare, "a long, b long").distinct()


def link_components(store: IterationStore, links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    Each pass takes the smallest label among the neighbours, then that label's own label, so
    the passes grow with the logarithm of the longest chain.
    """
    both = store.save(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = store.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        offers = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offer"))
        near = labels.join(offers, "id").select("id", "component", F.least("component", "offer").alias("next"))
        jumps = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        updated = store.save(near.join(jumps, "next", "left").select("id", F.least("next", "far").alias("component"), (F.least("next", "far") < F.col("component")).alias("moved")))
        moved = not updated.filter("moved").isEmpty()
        store.release(labels)
        labels = updated
        if not moved:
            store.release(both)
            return labels


def _short_pairs(lists: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Pairs from short lists whose union sketch allows the similarity: a, b."""
    short = lists.filter(F.col("members") <= SHORT_LIST).select("value", "id", "n_shingles")
    left = short.select("value", F.col("id").alias("a"), F.col("n_shingles").alias("m"))
    right = short.select("value", F.col("id").alias("b"), F.col("n_shingles").alias("n"))
    near = (F.col("a") < F.col("b")) & (100 * F.least("m", "n") >= percent * F.greatest("m", "n"))
    pairs = left.join(right, "value").filter(near).select("a", "b").distinct()
    pairs = pairs.join(reps.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a").join(reps.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
    union = F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH)
    pairs = pairs.withColumn("u", union).withColumn("common", F.size(F.array_intersect(F.array_intersect("u", "x"), "y")))
    share = percent / 100
    slack = DEVIATIONS * F.sqrt(share * (1 - share) * F.size("u"))
    return pairs.filter(F.col("common") + slack >= share * F.size("u")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    joined = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    common = F.size(F.array_intersect("x", "y"))
    return joined.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of `percent`/100 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id reachable over
    links), kept (whether the row's id is that smallest id). A text with fewer than five words is one
    shingle; NULL, empty and blank texts have none and are linked with nothing. Equal rows fall
    into one group and are kept or dropped together. Rows without an id are linked with nothing: component_id
    is NULL and kept is true. `percent` may be 75 to 100. Other columns are ignored.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be 75 to 100")
    spark = docs.sparkSession
    store = IterationStore(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = store.save(source.mapInArrow(_sketch, "doc_id long, n_shingles long, id long, sketch array<long>"))
    full = rows.filter("n_shingles > 0 and doc_id is not null")
    classes = store.save(full.groupBy("id").agg(F.min("doc_id").alias("doc_id")))
    reps = store.save(full.join(classes, ["id", "doc_id"]).dropDuplicates(["id"]).select("id", "n_shingles", "sketch"))
    members = store.save(rows.select("doc_id", "n_shingles", "id"))
    store.release(rows)

    postings = reps.select("id", "n_shingles", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    often = postings.groupBy("value").agg(F.count(F.lit(1)).alias("found")).filter("found > 1")
    shared = postings.join(often, "value")
    own = F.least("n_shingles", F.lit(LISTED))
    # Where a set and the largest set similar to it are both listed whole, their least overlap is exact.
    needed = F.when(100 * F.col("n_shingles") <= LISTED * percent, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(F.lit(SHARED))
    by_id = Window.partitionBy("id")
    rank = F.row_number().over(by_id.orderBy("found", "value")) + own - F.count(F.lit(1)).over(by_id)
    listed = store.save(shared.withColumn("rank", rank).filter(F.col("rank") <= own - needed + 1).select("value", "id", "n_shingles"))
    lengths = listed.groupBy("value").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    lists = store.save(listed.join(lengths, "value"))
    store.release(listed)

    long_lists = lists.filter(F.col("members") > SHORT_LIST).withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    with_sketch = long_lists.join(reps.select("id", "sketch"), "id")
    first = store.save(_short_pairs(lists, reps, percent).union(_first_links(with_sketch, percent)).distinct())
    store.release(reps)
    wanted = first.select(F.col("a").alias("id")).union(first.select("b")).union(long_lists.select("id")).distinct()
    chosen = source.join(classes.join(wanted, "id").select("doc_id"), "doc_id", "left_semi").select("text")
    sets = store.save(chosen.mapInArrow(_full_sets, "id long, shingles array<long>").dropDuplicates(["id"]))
    links = store.save(_confirmed(first, sets, percent))
    labels = link_components(store, links)

    if not long_lists.isEmpty():
        parted = long_lists.join(labels.select("id", "component"), "id", "left").select("value", "id", "n_shingles", F.coalesce("component", "id").alias("part"))
        more = store.save(_last_links(parted, sets, percent))
        if not more.isEmpty():
            store.release(labels)
            labels = link_components(store, links.union(more))
        store.release(more)

    parts = classes.join(labels.select("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = parts.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = parts.join(smallest, "component").select("id", "component_id")
    # Sets are empty for many rows at once; these rows need no partner and stay out of the join.
    alone = members.filter("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    result = store.save(members.filter("n_shingles > 0 and doc_id is not null").join(found, "id").select("doc_id", "n_shingles", "component_id").union(alone))
    for table in (members, classes, lists, first, sets, links, labels):
        store.release(table)
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
