"""Warehouse tables in the Spark catalog.

Every table lives in its own folder (two tables never share one) and is declared as an
external Parquet table over it. A load writes a new folder and points the table at it once
all rows are written: a failed load leaves the earlier rows, and of two loads at once one wins whole. Folders that no
table points at any more stay until someone deletes them. Appends are explicit. Parquet gives the scans predicate pushdown, column pruning and
vectorized reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from waypoint.operators.relational import conform_schema


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path_of(location: str) -> str:
    """A location without its scheme and host, which the catalog may add."""
    return "/" + urlsplit(location).path.lstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables each live in a folder under ``<root>/<database>``."""

    spark: SparkSession
    root: str
    database: str

    def location(self, table: str) -> str:
        """The folder the table points at, or the one it gets when it is declared.

        Fails when the catalog has a table of this name outside this warehouse's root.
        """
        own = f"{self.root.rstrip('/')}/{self.database}/{table}"
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return own
        stored = stored_location(self.spark, self.qualified(table))
        if not _path_of(stored).startswith(_path_of(own)):
            raise ValueError(f"table {self.qualified(table)} lies in {stored}, not under {self.root}")
        return stored

    def qualified(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}")

    def save_overwrite(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or replace ``table`` from ``df`` in a new folder; returns the rows just stored."""
        self.ensure_database()
        folder = f"{self.root.rstrip('/')}/{self.database}/{table}-{uuid.uuid4().hex[:12]}"
        return replace_table(df, self.qualified(table), folder, partition_by)

    def insert_append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table after conforming them to its schema by name."""
        target = self.spark.table(self.qualified(table)).schema
        conform_schema(df, target).write.insertInto(self.qualified(table))

    def declare(self, table: str, schema: StructType, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
        """Declare an external table over its folder unless it already exists."""
        create_external_table(self.spark, self.database, table, schema, self.location(table), fmt, partition_by)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table, qualified (``db.t``) or not."""
    return spark.table(name)


def create_external_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    location: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Create the database if missing and declare a typed table over ``location``.

    Declaring a table that exists changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} ({cols}) USING {fmt}{parts} "
        f"LOCATION '{location}'"
    )


def stored_location(spark: SparkSession, table: str) -> str:
    """The folder that an existing catalog table points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def replace_table(df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the new ``folder``, then point ``table`` at it; returns the rows of that folder.

    A table of the same columns is moved by one catalog change; another is dropped and declared anew (its files stay).
    """
    spark = df.sparkSession
    df.write.partitionBy(*partition_by).parquet(folder)
    stored = spark.read.schema(df.schema).parquet(folder)
    columns = [(f.name, f.dataType) for f in stored.schema]
    if spark.catalog.tableExists(table) and (partition_by or [(f.name, f.dataType) for f in spark.table(table).schema] != columns):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    names = ", ".join(f"{_quote(name)} {kind.simpleString()}" for name, kind in columns)
    parts = f" PARTITIONED BY ({', '.join(map(_quote, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({names}) USING parquet{parts} LOCATION '{folder}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return stored


def insert_append(df: DataFrame, table: str) -> None:
    """Append rows to an existing catalog table, matching columns by name first."""
    target = df.sparkSession.table(table).schema
    conform_schema(df, target).write.insertInto(table)


SCHEMA_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("actual_type", StringType()),
        StructField("matches", BooleanType()),
    ]
)


def schema_report(
    spark: SparkSession, databases: Iterable[str], expected: Mapping[str, StructType]
) -> DataFrame:
    """Compare catalog tables and columns with the expected schemas.

    One row per (table, column) present in the expectation or in the catalog; the side
    where it is absent has a NULL type, and ``matches`` is true only when both types are
    present and equal. Names are lower case. Catalog metadata is a handful of rows, so it
    is listed on the driver and compared with a full outer join.
    """
    actual_rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.tableType == "TEMPORARY":
                continue
            for c in spark.catalog.listColumns(f"{_quote(db)}.{_quote(t.name)}"):
                actual_rows.append((t.name.lower(), c.name.lower(), c.dataType.lower()))
    expected_rows = [
        (table.lower(), f.name.lower(), f.dataType.simpleString())
        for table, schema in expected.items()
        for f in schema.fields
    ]
    pair = "table_name string, column_name string, {} string"
    exp = spark.createDataFrame(expected_rows, pair.format("expected_type"))
    act = spark.createDataFrame(actual_rows, pair.format("actual_type"))
    joined = exp.join(act, ["table_name", "column_name"], "full_outer")
    return joined.select(
        "table_name",
        "column_name",
        "expected_type",
        "actual_type",
        F.coalesce(F.col("expected_type") == F.col("actual_type"), F.lit(False)).alias("matches"),
    )
