"""Missing values of rental analytics rows, filled in from like vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that are filled in. Text takes the most frequent value, numbers take the middle one.
TEXTS, NUMBERS = ("fueltype",), ("reviewcount", "year")
#: Where a value may come from, most alike first, and the columns such vehicles share.
LEVELS = {"model": ["make", "model"], "make": ["make"], "all": []}


def _given(name: str) -> Column:
    """The value of a column; NULL where it is missing, which empty text is too."""
    return F.nullif(F.col(name), F.lit("")) if name in TEXTS else F.col(name)


def usual_values(rows: DataFrame, level: str) -> DataFrame:
    """The usual value of each column among vehicles alike at ``level``, as ``<level>_<column>``.

    Text: the most frequent, of several the smallest. Numbers: the one in the middle, of two the smaller. Tasks pass on how often each value
    occurs, not the rows, so a make that most vehicles have is no burden. Vehicles that lack a make or model are like no others there.
    """
    keys = LEVELS[level]
    usual = [F.mode(_given(c), True).alias(f"{level}_{c}") for c in TEXTS]
    usual += [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("int").alias(f"{level}_{c}") for c in NUMBERS]
    return rows.dropna(subset=keys).groupBy(*keys).agg(*usual) if keys else rows.agg(*usual)


def impute_rentals(rows: DataFrame) -> DataFrame:
    """Each analytics row with missing fuel types, review counts and years filled in, and ``<column>_from`` saying whence.

    ``given``: the row has a value of its own, and keeps it. ``model``, ``make``, ``all``: the usual value of vehicles of the same make and model, of the
    same make where none of those has one, or of all. Both are NULL where no row has a value. Filled values never serve to fill others.
    """
    filled = rows
    for level, keys in LEVELS.items():
        if keys:
            filled = filled.join(usual_values(rows, level), keys, "left")
    overall = usual_values(rows, "all").first().asDict()
    types = dict(rows.dtypes)
    filled = filled.withColumns({name: F.lit(value).cast(types[name.removeprefix("all_")]) for name, value in overall.items()})
    values, origins = {}, []
    for name in (*TEXTS, *NUMBERS):
        sources = {"given": _given(name)} | {level: F.col(f"{level}_{name}") for level in LEVELS}
        values[name] = F.coalesce(*sources.values()).alias(name)
        origins.append(F.coalesce(*[F.when(value.isNotNull(), origin) for origin, value in sources.items()]).alias(f"{name}_from"))
    return filled.select(*[values.get(c, F.col(c)) for c in rows.columns], *origins)
