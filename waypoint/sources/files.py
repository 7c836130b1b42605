"""Delimited-text sources and sinks.

Raw deliveries are delimited text with a header. They are read without type inference
(which would cost an extra pass over the data) and every field stays text until the load
applies tolerant casts, so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waypoint.operators.relational import union_by_name

#: Rows in one written file at most. Text that may hold line breaks is read file by file, so this bounds what one task reads.
ROWS_PER_FILE = 1_000_000

# Reader and writer options that make quoted text round-trip exactly: doubled quotes
# inside a field, separators and line breaks inside quotes, and white space kept as is.
_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On read, an unquoted empty field is NULL and a quoted one (``""``) is an empty string;
# the reader's own NULL marker is set to a control character that text never holds.
_READ_OPTIONS = {**_TEXT_OPTIONS, "nullValue": "\u0001"}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def require_paths(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Fail early, naming the path, when an input file or folder does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = _as_list(paths)
    for p in out:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.globStatus(hpath):
            raise FileNotFoundError(f"input path does not exist: {p}")
    return out


def csv_scan_typed(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, sep: str = ";", multi_line: bool = False
) -> DataFrame:
    """Read delimited files with a header, binding fields to ``schema`` by position.

    Extra trailing fields are dropped; missing or malformed fields become NULL. Large files are read by several
    tasks; with ``multi_line`` values may hold line breaks, but each file is then read by one task.
    """
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(require_paths(spark, paths), header=True, sep=sep)
    )


def _files_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The data files under ``paths``, those with the same first line together.

    Only file names and first lines reach the driver. Names starting with ``_`` or ``.`` are no data.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    groups: dict[str, list[str]] = {}
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        waiting = list(fs.globStatus(hpath))
        while waiting:
            status = waiting.pop(0)
            name = status.getPath().getName()
            if status.isDirectory():
                waiting += [s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "_."]
            elif status.getLen() and name[0] not in "_.":
                codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(status.getPath())
                stream = fs.open(status.getPath())
                source = codec.createInputStream(stream) if codec else stream
                first = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8")).readLine()
                source.close()
                groups.setdefault(first, []).append(status.getPath().toString())
    return list(groups.values())


def csv_scan_header(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read delimited files taking names from each file's own header and every field as text.

    Columns are matched by name, so files may order them differently; a column that a file lacks is NULL in its rows.
    ``multi_line`` is as in :func:`csv_scan_typed`.
    """
    paths = require_paths(spark, paths)
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", multi_line)
    groups = _files_by_header(spark, paths) or [paths]
    return union_by_name(*[reader.csv(files, header=True, sep=sep) for files in groups])


def write_delimited(df: DataFrame, path: str, sep: str = ";", partition_by: Sequence[str] = (), compression: str = "none") -> None:
    """Write quoted delimited text with a header, replacing earlier files in ``path``.

    No file holds more than ``ROWS_PER_FILE`` rows. ``compression`` may be ``"gzip"``; all readers here take such files too.

    Values holding the separator, quotes or line breaks are quoted (quotes doubled),
    NULL is written as an empty field and an empty string as ``""``, dates as yyyy-MM-dd.
    """
    writer = (
        df.write.mode("overwrite")
        .options(**_TEXT_OPTIONS)
        .option("header", "true")
        .option("sep", sep)
        .option("compression", compression)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read back files written by :func:`write_delimited` with their declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("header", "true")
        .option("sep", sep)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )
