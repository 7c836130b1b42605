"""Consecutive numbers for sorted rows, without passing them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.operators.graph import IterationStore

_IN_PART = 33


def numbered(store: IterationStore, rows: DataFrame, *order: str) -> DataFrame:
    """Add `number`, the place of each row (from 0) in ascending order of the columns `order`, NULL first.

    The sorted rows are written once; only the row count of each of their partitions is then summed up in order.
    """
    place = F.monotonically_increasing_id()
    stored = store.save(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", place))
    part = F.shiftright("number", _IN_PART)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    starts = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    number = F.col("number").bitwiseAND((1 << _IN_PART) - 1) + F.col("start")
    return stored.withColumn("part", part).join(F.broadcast(starts), "part").select(*[c for c in rows.columns], number.alias("number"))
