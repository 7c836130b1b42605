"""Content-addressed manifest of a dataset: a Merkle tree over its rows, with a proof for each.

The rows of each group, in order of their ids, are the leaves of a tree whose nodes have up to three children; the roots of
the groups, in order, are the leaves of one more tree. A node is named by the SHA-256 digest of its children's names, so the name
of the last root stands for the whole dataset, and equal parts have equal names.

Trees are stored as records from a digest to the digests of its children. Records lie in packs: the nodes
of SPAN neighbouring leaves, then those of SPAN neighbouring packs, and so on, so each task has a bounded
number of nodes and a few passes are enough for any size. Proofs are found by descent: all requests of a pack start at its
topmost digest, follow the digits of their place and collect the children they leave aside.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from waypoint.llm.numbering import numbered
from waypoint.operators.graph import IterationStore

CHILDREN = 3
#: Leaves under one pack of records; a power of CHILDREN.
SPAN = CHILDREN**7
#: Stands in a step of a proof for the node that the step starts from.
HERE = "."


def record_digest(*columns: str) -> Column:
    """SHA-256 of the columns: each is `-` if NULL, else its length in UTF-8 bytes, a colon and its value as text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to over the steps of its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(HERE), digest), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from leaf to root and left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(HERE), F.lit(""))


def _pack(leaves: pa.Table, span: int) -> pa.Table:
    """Records of the nodes above up to `span` neighbouring digests; the last one is the topmost."""
    leaves = leaves.sort_by("place")
    tree, block, total = (leaves[c][0].as_py() for c in ("tree", "block", "total"))
    nodes = leaves["digest"].to_pylist()
    names, children = [], []
    width = min(total, span)
    while width > 1:
        runs = [nodes[i : i + CHILDREN] for i in range(0, len(nodes), CHILDREN)]
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        names += nodes
        children += runs
        width = -(-width // CHILDREN)
    if not names:
        names, children = nodes, [None]
    size = len(names)
    columns = [[tree] * size, [block] * size, [total] * size, names, pa.array(children, pa.list_(pa.string())), [False] * (size - 1) + [True]]
    return pa.table(columns, names=["tree", "block", "total", "digest", "children", "topmost"])


def grow_trees(store: IterationStore, leaves: DataFrame, span: int = SPAN) -> list[DataFrame]:
    """Records of the trees over `leaves` (tree, place, digest, total: leaves of the tree), lowest packs first."""
    layers = []

    def pack(group: pa.Table) -> pa.Table:
        return _pack(group, span)

    while True:
        packs = leaves.withColumn("block", F.expr(f"place div {span}")).groupBy("tree", "block")
        layers.append(store.save(packs.applyInArrow(pack, "tree long, block long, total long, digest string, children array<string>, topmost boolean")))
        higher = layers[-1].filter(F.col("topmost") & (F.col("total") > span))
        leaves = higher.select("tree", F.col("block").alias("place"), "digest", F.expr(f"(total + {span - 1}) div {span}").alias("total"))
        if leaves.isEmpty():
            return layers


def roots(layers: list[DataFrame], span: int = SPAN) -> DataFrame:
    """The root of each tree: tree, digest."""
    ends = [layer.filter(F.col("topmost") & (F.col("total") <= span)).select("tree", "digest") for layer in layers]
    found = ends[0]
    for more in ends[1:]:
        found = found.union(more)
    return found


def _descend(requests: pa.Table, known: pa.Table) -> pa.Table:
    """Add the proof of each requested place. `known` has the records of the pack and the proof of its topmost node."""
    records, top, above = {}, None, []
    for digest, children, proof in zip(*(known[c].to_pylist() for c in ("digest", "children", "proof"))):
        if proof is not None:
            top, above = digest, proof
        elif children is not None:
            records[digest] = children
    levels, node = 0, top
    while node in records:
        node, levels = records[node][0], levels + 1
    proofs = []
    for place in requests["place"].to_pylist():
        node, path = top, []
        for level in reversed(range(levels)):
            children, turn = records[node], place // CHILDREN**level % CHILDREN
            path.append("".join(children[:turn]) + HERE + "".join(children[turn + 1 :]))
            node = children[turn]
        proofs.append(path[::-1] + above)
    return requests.drop_columns(["block"]).append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def find_proofs(store: IterationStore, requests: DataFrame, layers: list[DataFrame], entries: DataFrame, span: int = SPAN) -> DataFrame:
    """Add `proof` to `requests` (tree, place and others). `entries` has the digest of each tree's root and the proof to start with."""
    above = None
    for number in reversed(range(len(layers))):
        layer = layers[number]
        ends = layer.filter(F.col("topmost") & (F.col("total") <= span)).select("tree", "block")
        start = entries.join(ends, "tree").select("tree", "block", "digest", "proof")
        if above is not None:
            start = start.union(above.select("tree", F.col("place").alias("block"), "digest", "proof"))
        if number:
            lower = layers[number - 1].filter(F.col("topmost") & (F.col("total") > span))
            asked = lower.select("tree", F.col("block").alias("place"), "digest")
        else:
            asked = requests
        records = layer.select("tree", "block", "digest", "children", F.lit(None).cast("array<string>").alias("proof"))
        known = records.union(start.select("tree", "block", "digest", F.lit(None).cast("array<string>"), "proof"))
        asked = asked.withColumn("block", F.expr(f"place div {span}"))
        schema = asked.drop("block").schema.add("proof", ArrayType(StringType()))
        above = asked.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(_descend, schema)
        if number:
            above = store.save(above)
    return above


def add_proofs(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "source", id_col: str = "doc_id", span: int = SPAN) -> DataFrame:
    """Add `subroot` (of the row's group), `root` (of the dataset) and `proof` to rows that each have the digest of a leaf.

    `proof` has one step for each level from the leaf to the root: the digests beside the row's own, with a dot in
    its place. Rows of a group are in order of their ids; rows without an id come first, and those with equal ids are in order of their digests.
    Groups are in byte order, with the rows without a group as the first. Existing columns of the three names are replaced. An
    empty table has no root and gives no rows.
    """
    store = IterationStore(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "proof")
    digests = store.save(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest")))
    leaves = numbered(store, digests, "group", "id", "digest")
    groups = numbered(store, leaves.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("total")), "group").withColumnRenamed("number", "tree")
    placed = leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    placed = store.save(placed.select("tree", (F.col("number") - F.col("first")).alias("place"), "digest", "total", "row"))
    store.release(digests)

    trees = grow_trees(store, placed.drop("row"), span)
    tops = roots(trees, span)
    whole = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(groups.count()).cast("long").alias("total"))
    top_tree = grow_trees(store, whole, span)
    root = roots(top_tree, span)
    entries = find_proofs(store, whole.drop("total"), top_tree, root.withColumn("proof", F.array().cast("array<string>")), span)
    entries = store.save(entries.select(F.col("place").alias("tree"), "digest", "proof"))
    found = find_proofs(store, placed.select("tree", "place", "row"), trees, entries, span)
    named = found.join(entries.select("tree", F.col("digest").alias("subroot")), "tree")
    top = root.first()
    return named.select("row.*", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof")
