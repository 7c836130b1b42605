"""Column profiles: how well each column is filled, how many values it has, and which stand out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from waypoint.operators.relational import union_all

# Optional minus sign, digits, and optionally a point with further digits.
PLAIN_NUMBER = r"^-?[0-9]+([.][0-9]+)?\z"


def _value(field: StructField) -> Column:
    """A column's value as text, with the number it is ordered by; text is ordered by itself. NULL stays NULL."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    text, order = column.cast("string"), F.lit(0)
    if isinstance(field.dataType, TimestampType):
        text, order = F.date_format(F.to_utc_timestamp(column, F.current_timezone()), "yyyy-MM-dd HH:mm:ss"), F.unix_micros(column)
    elif isinstance(field.dataType, IntegralType):
        order = column
    return F.when(column.isNotNull(), F.struct(order.cast("long").alias("order"), text.alias("text")))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table, those of empty tables included.

    Columns hold text, whole numbers or timestamps (shown in UTC). ``blanks`` counts text that is empty or only spaces, ``numbers`` text that is a plain
    number; both are NULL for other types. ``top_value`` is the most frequent value, of several the smallest. Text is
    compared exactly and ordered by code point.

    Each table is read once. Equal values are counted in the tasks that read them, so a frequent one, NULL included, is no hot key, and the
    figures come from the counted values.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, field.name, isinstance(field.dataType, StringType)) for name, df in tables.items() for field in df.schema]
    cells = []
    for name, df in tables.items():
        each = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"), _value(f).alias("value")) for f in df.schema])
        cells.append(df.select(F.lit(name).alias("table_name"), F.explode(each).alias("cell")).select("table_name", "cell.*"))
    counted = union_all(*cells).groupBy("table_name", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    # A value that occurs 0 times gives the columns of empty tables a row.
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    counted = union_all(counted, listed.select("*", F.lit(None).cast(counted.schema["value"].dataType).alias("value"), F.lit(0).cast("long").alias("n")))
    rows_where = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    text, known = F.col("value.text"), F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))
    figures = counted.groupBy("table_name", "column_name", "is_text").agg(
        F.sum("n").alias("rows"),
        rows_where(~known).alias("nulls"),
        rows_where(F.trim(text) == "").alias("blanks"),
        rows_where(text.rlike(PLAIN_NUMBER)).alias("numbers"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        top.alias("top"),
    )
    return figures.select(
        "table_name", "column_name", "rows", "nulls",
        *[F.when(F.col("is_text"), F.col(c)).alias(c) for c in ("blanks", "numbers")],
        "distinct_values",
        F.col("least.text").alias("min_value"),
        F.col("most.text").alias("max_value"),
        F.col("top.value.text").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"),
    )
