"""Ordering, top-k and ranking.

Every ranking breaks ties on its group keys, so the answer does not depend on how rows are
partitioned. ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge, so no full sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_key(col: ColumnLike, descending: bool = False, nulls_last: bool | None = None) -> Column:
    """Sort expression: descending puts NULLs last and ascending first, unless stated."""
    c = _col(col)
    if descending:
        return c.desc_nulls_first() if nulls_last is False else c.desc_nulls_last()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def sort_rows(df: DataFrame, keys: Sequence[ColumnLike], descending: bool | Sequence[bool] = False) -> DataFrame:
    """Total sort (a range-partitioned distributed sort)."""
    flags = [descending] * len(keys) if isinstance(descending, bool) else list(descending)
    return df.orderBy(*[sort_key(k, d) for k, d in zip(keys, flags)])


def top_k(df: DataFrame, metric: ColumnLike, k: int, tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """The ``k`` rows with the largest metric; ties by ``tiebreak`` ascending, NULLs last."""
    return df.orderBy(_col(metric).desc_nulls_last(), *[_col(t).asc_nulls_last() for t in tiebreak]).limit(k)


def bottom_k(df: DataFrame, metric: ColumnLike, k: int, tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """The ``k`` rows with the smallest metric; ties by ``tiebreak`` ascending, NULLs last."""
    return df.orderBy(_col(metric).asc_nulls_last(), *[_col(t).asc_nulls_last() for t in tiebreak]).limit(k)


def head_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order, as a deterministic preview."""
    return df.orderBy(*order).limit(n)


def rank_within(df: DataFrame, partition: Sequence[ColumnLike], metric: ColumnLike, name: str = "rank") -> DataFrame:
    """Competition rank (1, 1, 3) of ``metric`` descending inside each partition.

    Meant for already-aggregated rows (one per group member), so a partition holds a
    bounded number of rows even when its key is hot in the raw data.
    """
    w = Window.partitionBy(*partition).orderBy(_col(metric).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
