"""Exports and declared tables: data that leaves Spark as text, or is read through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waypoint.operators.relational import conform_schema
from waypoint.sources.catalog import Warehouse
from waypoint.sources.files import read_delimited, write_delimited


def export_round_trip(df: DataFrame, folder: str, sep: str = ";") -> DataFrame:
    """Write ``df`` as quoted delimited text with a header into ``folder`` and read it back.

    The read-back has the same columns and types; values with separators, quotes, line
    breaks or edge white space survive, and NULL reads back as NULL.
    """
    write_delimited(df, folder, sep)
    return read_delimited(df.sparkSession, folder, df.schema, sep)


def store_in_declared_table(df: DataFrame, warehouse: Warehouse, table: str, schema: StructType) -> DataFrame:
    """Declare ``table`` over its own folder (if missing), store ``df`` there, read it back.

    Declaring again changes nothing; the rows are conformed to the declared types first. The table moves to them
    once all are written, so a failed write leaves the earlier rows.
    """
    warehouse.declare(table, schema)
    warehouse.save_overwrite(conform_schema(df, schema), table)
    return warehouse.table(table)
