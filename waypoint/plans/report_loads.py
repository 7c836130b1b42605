"""Loading movement reports file by file.

The flights table is partitioned by the report file a row came in. Loading a file
overwrites only that file's partition (dynamic partition overwrite), so reloading a
corrected report replaces its earlier rows, leaves other reports untouched, and loading
the same file twice equals loading it once; a reloaded file left with no rows in the
window has its partition emptied. Any number of files load in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waypoint.operators.relational import conform_schema
from waypoint.plans.aviation import load_flights
from waypoint.schemas import FLIGHTS
from waypoint.sources.catalog import Warehouse

FILE_COLUMN = "source_file"
FLIGHTS_BY_REPORT = StructType(FLIGHTS.fields + [StructField(FILE_COLUMN, StringType())])


def load_reports(raw: DataFrame, warehouse: Warehouse, files: Sequence[str] | None = None, table: str = "flights") -> DataFrame:
    """Load the given report files (all files in ``raw`` when None) into ``table``.

    Rows follow the flights load rules; ``source_file`` is kept as the partition column.
    Rows of one report are brought together before they are written, a large report in several
    parts: a task sorts only its part, and a report is not scattered over a file from every task.
    Returns the whole stored table.
    """
    if files is not None:
        raw = raw.filter(F.col(FILE_COLUMN).isin(list(files)))
    rows = conform_schema(load_flights(raw, keep=[FILE_COLUMN]), FLIGHTS_BY_REPORT)
    (
        rows.hint("rebalance", FILE_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FILE_COLUMN)
        .parquet(warehouse.location(table))
    )
    warehouse.declare(table, FLIGHTS_BY_REPORT, partition_by=[FILE_COLUMN])
    spark = raw.sparkSession
    name = warehouse.qualified(table)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    _empty_reloaded_files(raw, rows, name)
    spark.catalog.refreshTable(name)
    return warehouse.table(table)


def _empty_reloaded_files(raw: DataFrame, rows: DataFrame, table: str) -> None:
    """Empty the partition of every loaded file that kept no rows this time.

    Dynamic overwrite only replaces partitions that receive rows, so a reloaded report
    whose rows now all fall outside the window would keep its old rows. A static
    ``INSERT OVERWRITE ... PARTITION`` with no rows replaces them with nothing. Only the
    names of such files reach the driver (reports, not rows).
    """
    delivered = raw.select(FILE_COLUMN).distinct()
    kept = rows.select(FILE_COLUMN).distinct()
    emptied = [r[0] for r in delivered.join(kept, FILE_COLUMN, "left_anti").collect() if r[0] is not None]
    spark = raw.sparkSession
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in FLIGHTS.fields)
    for name in emptied:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({FILE_COLUMN} = :file) SELECT {no_rows} WHERE false",
            args={"file": name},
        )
