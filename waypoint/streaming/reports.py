"""Structured Streaming over arriving movement reports.

Reports land as files in a folder and the stream picks them up oldest first, a bounded number at a time. The last
result doesn't hang on how the files fall into batches. Every query keeps its
progress in a checkpoint folder: after a stop or a lost executor it resumes from the last
committed batch, neither losing nor repeating a report.

Sinks are exactly-once: the incremental load uses the file sink (its commit log lists the
files of each batch); the running counts use ``foreachBatch`` writing each batch's changed
rows into its own folder keyed by the batch id, overwritten on a retry, so a replayed batch
replaces its earlier output instead of adding to it. After each run the current counts are
compacted into a snapshot, so reading them never scans the whole history of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypoint.plans.aviation import LOAD_END, LOAD_START, curate_flights, is_domestic, load_flights
from waypoint.plans.traffic import daily_airport_movements, monthly_passengers_by_airline
from waypoint.schemas import FLIGHTS, RAW_MOVEMENTS
from waypoint.sources.catalog import Warehouse

BATCH_COLUMN = "batch_id"
#: Report files that the running counts take in at once; the loads that follow arrivals one by one take one.
FILES_PER_BATCH = 8


def report_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw movement rows of the report files landing in ``landing_dir``, oldest file first.

    Files are Parquet with the raw report columns; ``source_file`` may come from a
    ``source_file=<name>`` folder. Progress is kept after each batch of up to ``files_per_batch`` files.
    """
    return (
        spark.readStream.schema(RAW_MOVEMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- incremental load ---------------------------------------------------------------------


def start_incremental_load(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str, table: str = "flights", files_per_batch: int = 1
) -> StreamingQuery:
    """Append each arriving report's loaded rows to ``table`` (flights load rules).

    Where large reports land in several files each, ``files_per_batch`` lets them be loaded side by side.

    Runs until the reports present now are loaded (``availableNow``); start it again
    later with the same ``checkpoint`` to load reports that arrived meanwhile. A table that was loaded with another checkpoint is refused:
    its folder already lists the first batches as done, so they would be left out.
    """
    warehouse.declare(table, FLIGHTS)
    if folder_exists(spark, f"{warehouse.location(table)}/_spark_metadata") and not folder_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"table {table} was loaded with another checkpoint than {checkpoint}")
    rows = load_flights(report_stream(spark, landing_dir, files_per_batch))
    return (
        rows.writeStream.format("parquet")
        .option("path", warehouse.location(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def incremental_load(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str, table: str = "flights", files_per_batch: int = 1
) -> DataFrame:
    """Load all reports present in ``landing_dir`` that earlier runs have not loaded; returns the table."""
    _run(start_incremental_load(spark, landing_dir, warehouse, checkpoint, table, files_per_batch))
    return spark.read.schema(FLIGHTS).parquet(warehouse.location(table))


# --- running counts -----------------------------------------------------------------------


AfterBatch = Callable[[SparkSession, int], None]


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _write_batch(log_dir: str, after: AfterBatch | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(log_dir, batch_id))
        if after:
            after(batch.sparkSession, batch_id)

    return write


def start_counts_log(counts: DataFrame, log_dir: str, checkpoint: str, after: AfterBatch | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging each batch's changed rows.

    ``after`` runs once a batch is logged, and again if the batch is repeated after a failure.
    """
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch(log_dir, after))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


SNAPSHOT_PREFIX = "through="


def folder_exists(spark: SparkSession, folder: str) -> bool:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path)


def _child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix><n>`` sub-folders of ``folder`` (none when it is missing)."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def current_counts(spark: SparkSession, store_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest stored row of every key: what the counts are after the last batch.

    Reads the newest snapshot (see :func:`compact_counts`) plus only the logged batches
    after it; the batch folders are partitions, so older batches are pruned, not scanned.
    """
    log_dir, snap_dir = f"{store_dir}/log", f"{store_dir}/snapshot"
    snapshots = _child_numbers(spark, snap_dir, SNAPSHOT_PREFIX)
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    rows = log
    if snapshots:
        through = snapshots[-1]
        base = spark.read.parquet(f"{snap_dir}/{SNAPSHOT_PREFIX}{through}").withColumn(BATCH_COLUMN, F.lit(through))
        rows = base.unionByName(log.filter(F.col(BATCH_COLUMN) > through))
    latest = F.max_by(F.struct(*values), BATCH_COLUMN)
    return rows.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*")


def compact_counts(spark: SparkSession, store_dir: str, keys: Sequence[str]) -> None:
    """Write the current counts as a snapshot through the last logged batch.

    A new folder per snapshot (``snapshot/through=<batch>``); existing snapshots and
    logged batches are left in place, and a snapshot already taken is not rewritten.
    """
    batches = _child_numbers(spark, f"{store_dir}/log", f"{BATCH_COLUMN}=")
    if not batches:
        return
    snapshots = _child_numbers(spark, f"{store_dir}/snapshot", SNAPSHOT_PREFIX)
    if snapshots and snapshots[-1] >= batches[-1]:
        return
    current = current_counts(spark, store_dir, keys)
    current.write.parquet(f"{store_dir}/snapshot/{SNAPSHOT_PREFIX}{batches[-1]}")


def _run_counts(
    spark: SparkSession, counts: DataFrame, store_dir: str, keys: Sequence[str], after: AfterBatch | None = None
) -> DataFrame:
    _run(start_counts_log(counts, f"{store_dir}/log", f"{store_dir}/checkpoint", after))
    if not _child_numbers(spark, f"{store_dir}/log", f"{BATCH_COLUMN}="):
        return spark.createDataFrame([], counts.schema)
    compact_counts(spark, store_dir, keys)
    return current_counts(spark, store_dir, keys)


def daily_movements_stream(spark: SparkSession, landing_dir: str, store_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-day, per-airport domestic counts kept current as reports arrive.

    State holds one row per (day, airport) seen, so a late report updates its own day
    however late it arrives; each batch stores only the days it changed.
    """
    curated = curate_flights(load_flights(report_stream(spark, landing_dir, files_per_batch)))
    counts = daily_airport_movements(curated)
    return _run_counts(spark, counts, store_dir, ["fecha", "aeropuerto"]).select(
        "fecha", "aeropuerto", "takeoffs", "landings", "movements", "total_pasajeros"
    )


def airline_month_stream(spark: SparkSession, landing_dir: str, store_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly passenger totals per airline (NULL airline its own group), kept current."""
    curated = curate_flights(load_flights(report_stream(spark, landing_dir, files_per_batch)))
    counts = monthly_passengers_by_airline(curated)
    return _run_counts(spark, counts, store_dir, ["month", "aerolinea_nombre"]).select(
        "month", "aerolinea_nombre", "movements", "total_pasajeros"
    )


def _renew_shares(store_dir: str) -> AfterBatch:
    """Write the shares of all airlines in each month that the batch changed."""

    def renew(spark: SparkSession, batch_id: int) -> None:
        months = spark.read.parquet(_batch_dir(f"{store_dir}/log", batch_id)).select("month").distinct()
        totals = current_counts(spark, store_dir, ["month", "aerolinea_nombre"]).join(months, "month", "left_semi")
        by_month = totals.groupBy("month").agg(F.sum("total_pasajeros").alias("all"))
        shares = totals.join(by_month, "month").withColumn("share", F.try_divide("total_pasajeros", "all"))
        shares.select("month", "aerolinea_nombre", "total_pasajeros", "share").write.mode("overwrite").parquet(_batch_dir(f"{store_dir}/shares", batch_id))

    return renew


def airline_month_share_stream(spark: SparkSession, landing_dir: str, store_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each named airline's passengers and share of its month's passengers, kept current.

    A report changes the shares of every airline in the months it touches, so each batch writes those months anew and whole;
    what counts for a month is the last batch that wrote it. Shares are NULL in a month without passengers.
    """
    curated = curate_flights(load_flights(report_stream(spark, landing_dir, files_per_batch)))
    counts = monthly_passengers_by_airline(curated.filter(F.col("aerolinea_nombre").isNotNull()))
    totals = _run_counts(spark, counts, store_dir, ["month", "aerolinea_nombre"], _renew_shares(store_dir))
    if not folder_exists(spark, f"{store_dir}/shares"):
        return totals.select("month", "aerolinea_nombre", "total_pasajeros", F.lit(None).cast("double").alias("share"))
    shares = spark.read.parquet(f"{store_dir}/shares")
    latest = shares.groupBy("month").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return shares.join(latest, ["month", BATCH_COLUMN]).select("month", "aerolinea_nombre", "total_pasajeros", "share")


# --- daily counts with a lateness allowance -----------------------------------------------


def _closes(allowance_days: int) -> Column:
    """When a day closes, in microseconds: the start (UTC) of day ``fecha + allowance + 1``."""
    return (F.unix_date("fecha") + allowance_days + 1).cast("long") * F.lit(86_400_000_000)


def _close_days(store_dir: str, allowance_days: int) -> AfterBatch:
    """Write out the days whose allowance passed with this batch, and those closed before that it adds late rows to."""

    def close(spark: SparkSession, batch_id: int) -> None:
        days = current_counts(spark, store_dir, ["fecha"])
        changed = spark.read.parquet(_batch_dir(f"{store_dir}/log", batch_id)).select("fecha", F.lit(True).alias("changed"))
        now = days.agg(F.max("last_arrival")).first()[0]
        if now is None:
            return
        earlier = [n for n in _child_numbers(spark, f"{store_dir}/closed", f"{BATCH_COLUMN}=") if n < batch_id]
        done = spark.read.parquet(*[_batch_dir(f"{store_dir}/closed", n) for n in earlier]) if earlier else days.limit(0)
        passed = days.filter(_closes(allowance_days) <= F.lit(now)).join(changed, "fecha", "left")
        fresh = passed.join(done.select("fecha", F.lit(True).alias("done")).distinct(), "fecha", "left").filter("done is null or changed")
        fresh.select("fecha", "movements", "dropped_late").write.mode("overwrite").parquet(_batch_dir(f"{store_dir}/closed", batch_id))

    return close


def daily_movements_with_lateness(
    spark: SparkSession, landing_dir: str, store_dir: str, allowance_days: int = 45, files_per_batch: int = 1
) -> DataFrame:
    """Daily domestic movements: those that arrived within the allowance, and those that came too late.

    A row is on time when its own ``received_at`` lies before the start (UTC) of day ``fecha + allowance + 1``. This hangs
    on the row alone, so neither the split of the input into batches nor its order matters and no row is dropped.

    As soon as a report arrives after a day's allowance, the day is written to ``<store_dir>/closed``: its ``movements`` are final. It is written
    again only when late rows arrive. The result has all days, those still open with the rows received so far.
    """
    on_time = F.unix_micros("received_at") < _closes(allowance_days)
    rows = load_flights(report_stream(spark, landing_dir, files_per_batch), LOAD_START, LOAD_END, keep=["received_at"]).filter(is_domestic())
    counts = rows.groupBy("fecha").agg(
        F.count_if(on_time).alias("movements"), F.count_if(~on_time).alias("dropped_late"), F.max(F.unix_micros("received_at")).alias("last_arrival")
    )
    return _run_counts(spark, counts, store_dir, ["fecha"], _close_days(store_dir, allowance_days)).select("fecha", "movements", "dropped_late")
