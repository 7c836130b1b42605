"""Relational building blocks used by the warehouse jobs.

Each operator is a thin, composable DataFrame-to-DataFrame function that states one
semantic decision (inclusive ranges, NULL handling, tie-breaks) in one place. They stay
declarative so Catalyst can push filters into scans, prune columns and fuse projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypoint.functions.dates import between_dates
from waypoint.functions.numbers import trunc_int
from waypoint.functions.text import fold_accents_lower

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- projections -----------------------------------------------------------------------


def select_alias(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Pick, order and rename columns: ``{source: alias}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(alias) for src, alias in pairs])


def default_rename(name: str) -> str:
    """Header to column name: dots and spaces become underscores."""
    return name.replace(".", "_").replace(" ", "_")


def rename_plan(columns: Sequence[str], overrides: Mapping[str, str] | None = None) -> list[str]:
    """New names for ``columns``: the override where given, else dots and spaces to ``_``.

    Raises ``ValueError`` when two new names are equal ignoring case, since Spark resolves
    names case-insensitively and the second column would be unreachable.
    """
    overrides = dict(overrides or {})
    new = [overrides.get(c, default_rename(c)) for c in columns]
    seen: dict[str, str] = {}
    for old, name in zip(columns, new):
        key = name.lower()
        if key in seen:
            raise ValueError(f"renaming {seen[key]!r} and {old!r} both give column {name!r}")
        seen[key] = old
    return new


def rename_columns(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column in one projection, rejecting collisions (see :func:`rename_plan`)."""
    return df.toDF(*rename_plan(df.columns, overrides))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; absent names are ignored."""
    return df.drop(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append computed ones, in one projection."""
    return df.withColumns(dict(exprs))


def conform_schema(df: DataFrame, schema: StructType, casts: Mapping[str, Column] | None = None) -> DataFrame:
    """Project, cast and order columns to match a target table schema.

    Names are matched case-insensitively; a missing column raises instead of being filled
    with NULL. Text becomes INT by truncation (``'12.7'`` -> 12) and junk becomes NULL.
    ``casts`` supplies a custom expression for a target column.
    """
    casts = dict(casts or {})
    available = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        if field.name in casts:
            out.append(casts[field.name].cast(field.dataType).alias(field.name))
            continue
        src = available.get(field.name.lower())
        if src is None:
            raise ValueError(f"column {field.name!r} is missing; available: {sorted(df.columns)}")
        source_type = df.schema[src].dataType
        if field.dataType.simpleString() == "int" and source_type.simpleString() == "string":
            expr = trunc_int(src)
        elif source_type == field.dataType:
            expr = F.col(src)
        else:
            expr = F.col(src).try_cast(field.dataType)
        out.append(expr.alias(field.name))
    return df.select(*out)


def null_to_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in ``cols``, keeping each column's type (FLOAT stays FLOAT)."""
    return df.fillna(0, list(cols))


# --- filters ----------------------------------------------------------------------------


def filter_date_range(df: DataFrame, col: ColumnLike, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``, both ends inclusive; NULL dates drop."""
    return df.filter(between_dates(_col(col), start, end))


def filter_equals(df: DataFrame, col: ColumnLike, value: str, fold: bool = False) -> DataFrame:
    """Exact equality (case and accents matter) unless ``fold``, which ignores both."""
    c = _col(col)
    if fold:
        return df.filter(fold_accents_lower(c) == fold_accents_lower(F.lit(value)))
    return df.filter(c == F.lit(value))


def filter_not_equals(df: DataFrame, col: ColumnLike, value) -> DataFrame:
    """Exclude a value; NULLs drop too (three-valued logic)."""
    return df.filter(_col(col) != F.lit(value))


def filter_not_null(df: DataFrame, cols: Iterable[ColumnLike]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return df.filter(cond)


def filter_in(df: DataFrame, col: ColumnLike, values: Iterable) -> DataFrame:
    """Membership in a literal list."""
    return df.filter(_col(col).isin(list(values)))


def filter_numeric_range(df: DataFrame, col: ColumnLike, low, high=None) -> DataFrame:
    """Inclusive threshold (``col >= low``) or inclusive range."""
    c = _col(col)
    return df.filter(c >= F.lit(low) if high is None else c.between(F.lit(low), F.lit(high)))


def contains_text(col: ColumnLike, text: str, fold: bool = False) -> Column:
    """Substring test ignoring case; accents matter unless ``fold``."""
    c = _col(col)
    if fold:
        return F.upper(fold_accents_lower(c)).contains(F.upper(fold_accents_lower(F.lit(text))))
    return F.upper(c).contains(text.upper())


def filter_contains(df: DataFrame, col: ColumnLike, text: str, fold: bool = False) -> DataFrame:
    """Keep rows whose text contains ``text`` ignoring case (and accents when ``fold``)."""
    return df.filter(contains_text(col, text, fold))


def filter_compound(df: DataFrame, all_of: Iterable[Column] = (), any_of: Iterable[Column] = ()) -> DataFrame:
    """AND of ``all_of`` with an OR of ``any_of``, in SQL three-valued logic."""
    cond = F.lit(True)
    for c in all_of:
        cond = cond & c
    any_list = list(any_of)
    if any_list:
        disj = any_list[0]
        for c in any_list[1:]:
            disj = disj | c
        cond = cond & disj
    return df.filter(cond)


# --- joins ------------------------------------------------------------------------------


def join_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Equi-join a fact to a dimension on lower-cased keys.

    NULL and unmatched keys vanish in an inner join; a dimension key listed twice
    multiplies the fact row. The dimension is left to Spark's size-checked broadcast
    (``spark.sql.autoBroadcastJoinThreshold`` at planning time, AQE at run time), so a
    dimension that grows past the limit falls back to a shuffle join.
    """
    return fact.join(dim, F.lower(fact[fact_key]) == F.lower(dim[dim_key]), how)


def join_dimension_twice(
    fact: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, tuple[str, str]],
    dim_key: str,
) -> DataFrame:
    """Join one dimension in several roles, e.g. departure and arrival airports.

    ``roles`` maps a role prefix to ``(fact_key, dim_value_col)``; each role adds the
    column ``<prefix>`` with the dimension value. Every role must match (inner joins).
    """
    out = fact
    for prefix, (fact_key, value_col) in roles.items():
        side = dim.select(F.col(dim_key).alias(f"__{prefix}_key"), F.col(value_col).alias(prefix))
        out = out.join(side, out[fact_key] == side[f"__{prefix}_key"], "inner").drop(f"__{prefix}_key")
    return out


# --- aggregations -----------------------------------------------------------------------


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Global row count as a one-row DataFrame; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_total(df: DataFrame, col: ColumnLike, name: str = "total") -> DataFrame:
    """Global sum as BIGINT; NULLs skipped, NULL on empty input."""
    return df.agg(F.sum(_col(col)).cast("bigint").alias(name))


def sum_by(df: DataFrame, keys: Sequence[ColumnLike], col: ColumnLike, name: str = "total") -> DataFrame:
    """Sum per group (partial aggregation before the shuffle absorbs hot keys)."""
    return df.groupBy(*keys).agg(F.sum(_col(col)).cast("bigint").alias(name))


def count_by(df: DataFrame, key: ColumnLike, name: str = "count") -> DataFrame:
    """Count per value; NULL is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_by_keys(df: DataFrame, keys: Sequence[ColumnLike], name: str = "count") -> DataFrame:
    """Count per composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_expr(df: DataFrame, expr: Column, alias: str, name: str = "count") -> DataFrame:
    """Count per computed key."""
    return df.groupBy(expr.alias(alias)).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys: Sequence[ColumnLike], col: ColumnLike, name: str = "avg") -> DataFrame:
    """Mean of non-NULL values per group; NULL when a group has none."""
    return df.groupBy(*keys).agg(F.avg(_col(col)).alias(name))


# --- set operations ---------------------------------------------------------------------


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack rows by position, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack rows by name; missing columns are NULL and right-only columns go last."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
