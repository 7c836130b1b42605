"""Iterative graph algorithms as DataFrame jobs.

Vertices and edges stay distributed; the driver only steers the loop with scalars (how
many vertices changed, how far ranks moved). Every iteration's result is written as
Parquet under the cluster's checkpoint folder and read back: that cuts the growing lineage,
lets a lost executor be recovered from the last written iteration instead of recomputing
every earlier one, and gives the planner real file sizes (so small sides are broadcast).
Folders of superseded iterations are deleted as the loop advances.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.session import checkpoint_dir


# Rows per shuffle partition for the small, repeatedly shuffled vectors of an iteration.
ROWS_PER_PARTITION = 2_000_000


def iteration_session(spark: SparkSession, rows: int) -> SparkSession:
    """A child session (same SparkContext, own SQL settings) for many short iterations.

    Each iteration is a handful of stages over the same-sized vectors, so the plan is
    fixed up front: adaptive re-planning between stages would cost more than it saves,
    and the shuffle width follows the data instead of the cluster default.
    """
    child = spark.newSession()
    width = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION)))
    child.conf.set("spark.sql.adaptive.enabled", "false")
    child.conf.set("spark.sql.shuffle.partitions", str(width))
    return child


class IterationStore:
    """Writes iteration results under ``<checkpoint dir>/<name>-<id>/`` and reads them back.

    Read-backs belong to ``session`` (by default the one the store was made with), so an
    iterative job can run in an :func:`iteration_session` while writing where the cluster
    keeps checkpoints.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.session = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self.count = 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        out = self.session.read.parquet(path)
        self.paths[id(out)] = path
        return out

    def path_of(self, df: DataFrame) -> str:
        return self.paths[id(df)]

    def reload(self, df: DataFrame, session: SparkSession) -> DataFrame:
        """The same stored rows read in another session, tracked in place of ``df``."""
        path = self.paths.pop(id(df))
        out = session.read.parquet(path)
        self.paths[id(out)] = path
        return out

    def release(self, df: DataFrame) -> None:
        """Delete the folder behind ``df``, an iteration no longer referenced."""
        path = self.paths.pop(id(df), None)
        if path is None:
            return
        sc = self.session.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)


def shortest_hops(edges: DataFrame, start: str, src: str = "src", dst: str = "dst", max_hops: int | None = None) -> DataFrame:
    """Fewest edges from ``start`` to every other reachable vertex: ``vertex, hops``.

    Breadth-first search one level per iteration: the frontier joins the edge list, the
    vertices already reached are removed with an anti join, and the search stops when a
    level adds nothing. The number of iterations is the eccentricity of ``start``.
    """
    store = IterationStore(edges.sparkSession, "shortest-hops")
    links = store.save(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    store.session = iteration_session(edges.sparkSession, links.count())
    links = store.reload(links, store.session)
    visited = store.save(
        links.filter(F.col("src") == F.lit(start)).select(F.col("src").alias("vertex")).distinct().withColumn("hops", F.lit(0))
    )
    frontier = visited
    level = 0
    while max_hops is None or level < max_hops:
        level += 1
        reached = frontier.join(links, frontier["vertex"] == links["src"]).select(F.col("dst").alias("vertex")).distinct()
        fresh = store.save(reached.join(visited, "vertex", "left_anti").withColumn("hops", F.lit(level)))
        if frontier is not visited:
            store.release(frontier)
        if fresh.isEmpty():
            store.release(fresh)
            break
        grown = store.save(visited.unionByName(fresh))
        store.release(visited)
        visited, frontier = grown, fresh
    store.release(links)
    result = edges.sparkSession.read.parquet(store.path_of(visited))
    return result.filter(F.col("vertex") != F.lit(start))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected parts of an undirected graph: ``vertex, component, size``.

    ``component`` is the smallest vertex (string order) of the part. Labels propagate by
    repeated min-over-neighbours until no label changes; each round is one join and one
    aggregation over the edge list.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    store = IterationStore(edges.sparkSession, "components")
    distinct_pairs = store.save(both.distinct())
    links = store.save(distinct_pairs.filter(F.col("a") != F.col("b")))
    labels = store.save(
        distinct_pairs.select(F.col("a").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    )
    store.release(distinct_pairs)
    store.session = iteration_session(edges.sparkSession, links.count())
    links = store.reload(links, store.session)
    labels = store.reload(labels, store.session)
    while True:
        offers = (
            labels.join(links, labels["vertex"] == links["a"])
            .groupBy(F.col("b").alias("vertex"))
            .agg(F.min("component").alias("offer"))
        )
        updated = store.save(
            labels.join(offers, "vertex", "left").select(
                "vertex",
                F.least("component", F.coalesce("offer", "component")).alias("component"),
                (F.col("offer") < F.col("component")).alias("changed"),
            )
        )
        changed = not updated.filter(F.col("changed")).isEmpty()
        store.release(labels)
        labels = updated
        if not changed:
            break
    store.release(links)
    labels = edges.sparkSession.read.parquet(store.path_of(labels)).select("vertex", "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 1000,
    steps_per_write: int = 4,
    max_squarings: int = 5,
    squaring_growth: float = 4.0,
) -> DataFrame:
    """Stationary weighted PageRank: ``vertex, score`` with scores summing to 1.

    Each vertex passes ``damping`` of its score along its out-edges in proportion to
    weight; vertices without out-edges spread theirs evenly over all vertices; the rest,
    ``1 - damping``, is spread evenly.

    Because dangling mass and teleportation are both spread uniformly, the scores are the
    normalized solution of ``x = b + M x`` with ``b = (1 - damping) / n`` and
    ``M = damping * P^T`` (``P`` without rows for dangling vertices), so a step needs no
    global sum: one join with the matrix and one aggregation.

    Steps are made longer by squaring: ``x -> c + M^(2^j) x`` covers ``2^j`` power steps.
    A product's size is at most the sum over vertices of in-degree times out-degree; the
    matrix is squared only while that bound stays within ``squaring_growth`` times its
    current size, so a step never costs much more than before and a large or well-mixed
    network keeps single steps instead of building a dense matrix. ``steps_per_write``
    steps are chained in one plan before the vector is written and its change (relative
    L1) is checked against ``tol``.
    """
    spark = edges.sparkSession
    store = IterationStore(spark, "pagerank")
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    links = links.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_total = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    matrix = store.save(
        links.join(out_total, "src").select(
            "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("m")
        )
    )
    vertices = store.save(
        matrix.select(F.col("src").alias("vertex")).unionByName(matrix.select(F.col("dst").alias("vertex"))).distinct()
    )
    entries = matrix.count()
    inner = iteration_session(spark, entries)
    matrix = store.reload(matrix, inner)
    vertices = store.reload(vertices, inner)
    n = vertices.count()
    if n == 0:
        return spark.read.parquet(store.path_of(vertices)).select("vertex", F.lit(0.0).alias("score"))

    def apply(m: DataFrame, x: DataFrame, shift: DataFrame | None) -> DataFrame:
        """``shift + m x`` as a vector over all vertices (``shift`` NULL means ``b``)."""
        inflow = (
            x.join(m, x["vertex"] == m["src"])
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.sum(F.col("x") * F.col("m")).alias("inflow"))
        )
        flow = F.coalesce("inflow", F.lit(0.0))
        if shift is None:
            return vertices.join(inflow, "vertex", "left").select(
                "vertex", (F.lit((1.0 - damping) / n) + flow).alias("x")
            )
        return shift.join(inflow, "vertex", "left").select("vertex", (F.col("x") + flow).alias("x"))

    # c_0 = b, M_0 = M; then c_{j+1} = c_j + M_j c_j and M_{j+1} = M_j M_j.
    shift = store.save(vertices.select("vertex", F.lit((1.0 - damping) / n).alias("x")))
    span = 1
    for _ in range(max_squarings):
        indeg = matrix.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("i"))
        outdeg = matrix.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("o"))
        bound = indeg.join(outdeg, "vertex").agg(F.sum(F.col("i") * F.col("o"))).first()[0] or 0
        if bound > squaring_growth * max(entries, 1):
            break
        left, right = matrix.alias("l"), matrix.alias("r")
        squared = (
            left.join(right, F.col("l.src") == F.col("r.dst"))
            .groupBy(F.col("r.src").alias("src"), F.col("l.dst").alias("dst"))
            .agg(F.sum(F.col("l.m") * F.col("r.m")).alias("m"))
        )
        next_shift = store.save(apply(matrix, shift, shift))
        next_matrix = store.save(squared)
        store.release(shift)
        store.release(matrix)
        shift, matrix, span = next_shift, next_matrix, span * 2
        entries = matrix.count()

    x = store.save(vertices.select("vertex", F.lit(1.0 / n).alias("x")))
    total = 1.0
    done = 0
    while done < max_iter:
        y = x
        for _ in range(steps_per_write):
            y = apply(matrix, y, shift)
        y = store.save(y)
        done += steps_per_write * span
        moved, total = y.join(x.select("vertex", F.col("x").alias("old")), "vertex").agg(
            F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x")
        ).first()
        store.release(x)
        x = y
        if moved <= tol * total:
            break
    for frame in (matrix, shift, vertices):
        store.release(frame)
    result = spark.read.parquet(store.path_of(x))
    return result.select("vertex", (F.col("x") / F.lit(total)).alias("score"))
