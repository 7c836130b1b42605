"""Landing raw deliveries in a raw zone.

Landing copies each named source unchanged (every row and column) into its own folder of
the raw zone, replacing an earlier copy, and reports rows landed per delivered file. The
report is computed from the landed copy, so it states what actually arrived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.operators.relational import union_all
from waypoint.sources.files import require_paths


@dataclass(frozen=True)
class Source:
    """A named raw source: files in ``fmt`` at ``paths``.

    ``file_column`` names the column that records the delivered file a row came in;
    without it the source name stands for the file.
    """

    name: str
    paths: Sequence[str]
    fmt: str = "parquet"
    file_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source, failing when one of its paths is missing."""
    paths = require_paths(spark, source.paths)
    return spark.read.format(source.fmt).options(**source.options).load(paths)


def land_raw(spark: SparkSession, sources: Sequence[Source], raw_dir: str) -> DataFrame:
    """Copy each source into ``<raw_dir>/<name>`` (replacing it) and count rows per file.

    Returns ``source, file, rows``; sources without rows do not appear. All paths are
    checked before anything is written, so a missing input leaves the raw zone untouched.
    """
    frames = [(s, read_source(spark, s)) for s in sources]
    reports = []
    for source, df in frames:
        target = f"{raw_dir.rstrip('/')}/{source.name}"
        df.write.mode("overwrite").parquet(target)
        landed = spark.read.parquet(target)
        file_col = F.col(source.file_column) if source.file_column else F.lit(source.name)
        reports.append(
            landed.groupBy(file_col.alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source.name).alias("source"), "file", "rows")
        )
    return union_all(*reports)
