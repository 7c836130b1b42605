"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule: weights at equally spaced times from the start of training (0)
to its end (1), straight in between. The area under the schedule is the source's share of the words.
A source's documents stand in a fixed random order and repeat until its target is met; the copy that
starts after a part q of the target is trained on at the time by which the part q of the schedule's
area has passed. Sorting all copies by that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from waypoint.llm.words import WORD_PATTERN

ROWS_PER_BUCKET = 5000
#: Weights at the start and the end: heavy sources fade, light ones grow. Their areas are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def schedule_area(schedule: Column) -> Column:
    """Area under a schedule (array<double> of two or more weights)."""
    ends = (F.element_at(schedule, 1) + F.element_at(schedule, -1)) / 2
    return (F.aggregate(schedule, F.lit(0.0), lambda total, w: total + w) - ends) / (F.size(schedule) - 1)


def schedule_time(schedule: Column, part: Column) -> Column:
    """Time in 0..1 by which `part` (0..1) of the schedule's area has passed."""
    steps = F.size(schedule) - 1

    def step(state: Column, i: Column) -> Column:
        a, b, left = F.element_at(schedule, i), F.element_at(schedule, i + 1), state["left"]
        inside = F.coalesce(F.try_divide(2 * left, a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * left))), F.lit(0.0))
        here = left <= (a + b) / 2
        return (
            F.when(state["time"].isNotNull(), state)
            .when(here, F.struct(F.lit(0.0).alias("left"), ((i - 1 + inside) / steps).alias("time")))
            .otherwise(F.struct((left - (a + b) / 2).alias("left"), F.lit(None).cast("double").alias("time")))
        )

    start = F.struct((part * schedule_area(schedule) * steps).alias("left"), F.lit(None).cast("double").alias("time"))
    return F.coalesce(F.aggregate(F.sequence(F.lit(1), steps), start, step)["time"], F.lit(1.0))


def source_targets(sources: DataFrame, passes: float, most: float, least: float) -> DataFrame:
    """Add `target` to rows (source_size, weight): the words to take from each source.

    All targets add up to `passes` times all words. Each source gets `least` times its words, and the
    rest by weight; none gets more than `most` times its words, and what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    room = (most - least) * F.col("source_size")
    rest = (passes - least) * F.sum("source_size").over(everything)
    by_ratio = Window.orderBy(F.col("room") / F.col("weight"), "source")
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    # In order of room per weight, a source is full if the level that fills it leaves words over.
    level = F.coalesce(F.sum("room").over(before), F.lit(0.0)) + F.col("room") / F.col("weight") * F.sum("weight").over(after)
    full = sources.withColumn("room", room).withColumn("rest", rest).withColumn("full", level <= F.col("rest"))
    taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    share = F.when(F.col("full"), F.col("room")).otherwise(F.try_divide((F.col("rest") - taken) * F.col("weight"), weights))
    return full.withColumn("target", least * F.col("source_size") + F.least(share, "room")).drop("room", "rest", "full")


def mix_sources(
    docs: DataFrame,
    schedules: tuple[tuple[float, ...], ...] = SCHEDULES,
    passes: float = 1.5,
    most: float = 2.0,
    least: float = 0.0,
    whole: bool = False,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Plan how often and when each document is trained on.

    Sources in code-point order, NULL last, take the `schedules` in turn. The result has the columns of
    `docs` (or those in `keep`) as struct `doc`, and size (words), source_size, target (words to take from the source), taken
    (words taken, repeats counted) and copies: (words, position) of each copy, position being its time in
    training, 0 to 1. The last copy of a source is cut where the target is reached; with whole=True
    copies are never cut, and one stays if at least half of it fits. Texts that are NULL or have no word are never
    taken. Equal rows count one by one. The order within a source hangs on id and text only.
    """
    if not (0 <= least <= passes <= most and all(len(s) > 1 and min(s) >= 0 and max(s) > 0 for s in schedules)):
        raise ValueError("needs 0 <= least <= passes <= most, and schedules of two or more weights with a positive one")
    rows = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("doc"),
        docs[source_col].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), docs[id_col], docs[text_col]).alias("order"),
    )
    buckets = max(1, docs.count() // ROWS_PER_BUCKET)
    # Rising with the order, so that whole buckets stand before others.
    rows = rows.withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * buckets))

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    arrays = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    sources = sources.withColumn("schedule", F.element_at(arrays, (turn % len(schedules) + 1).cast("int"))).withColumn("weight", schedule_area(F.col("schedule")))
    targets = source_targets(sources, passes, most, least)

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    offsets = offsets.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("bucket").alias("at"), "offset", "source_size", "schedule", "target"
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("running", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))
    )

    def copy(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("offset") + F.col("running")
        left = F.round(F.col("target")).cast("long") - start
        words = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0) if whole else F.greatest(F.lit(0), F.least(F.col("size"), left))
        part = F.least(F.lit(1.0), F.try_divide(start, F.col("target")))
        return F.struct(words.cast("long").alias("words"), schedule_time(F.col("schedule"), part).alias("position"))

    turns = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    copies = F.when(F.col("size") > 0, F.filter(F.transform(turns, copy), lambda x: x["words"] > 0)).otherwise(F.array().cast("array<struct<words:bigint,position:double>>"))
    return placed.withColumn("copies", copies).select(
        "doc", "size", "source_size", "target", F.aggregate("copies", F.lit(0).cast("long"), lambda n, x: n + x["words"]).alias("taken"), "copies"
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with a row for each copy, sorted by training position over all partitions."""
    copies = mixed.select("doc", F.explode("copies").alias("copy"))
    return copies.orderBy("copy.position").select("doc.*")
