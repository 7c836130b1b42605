"""Loads that fail or meet, files with other column orders, and filters that reach stored tables. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.test_streaming import land, movement
from waypoint.plans import aviation, rentals
from waypoint.plans.exports import store_in_declared_table
from waypoint.schemas import FLIGHTS
from waypoint.sources.catalog import Warehouse
from waypoint.sources.files import csv_scan_header, csv_scan_typed
from waypoint.streaming import reports


@pytest.fixture
def warehouse(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "safe"), f"safe_{uuid.uuid4().hex[:8]}")


def test_failed_overwrite_keeps_the_old_rows(spark, warehouse):
    warehouse.save_overwrite(spark.range(5), "t")
    with pytest.raises(Exception):
        warehouse.save_overwrite(spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).alias("id")), "t")
    assert warehouse.table("t").count() == 5
    warehouse.save_overwrite(warehouse.table("t").filter("id > 2"), "t")
    assert warehouse.table("t").count() == 2
    warehouse.save_overwrite(spark.range(3).withColumn("other", F.lit("x")), "t", ["other"])
    assert warehouse.table("t").count() == 3


def test_failed_write_keeps_a_declared_tables_rows(spark, warehouse):
    ids = StructType().add("id", "long")
    store_in_declared_table(spark.range(5), warehouse, "d", ids)
    with pytest.raises(Exception):
        store_in_declared_table(spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).alias("id")), warehouse, "d", ids)
    assert warehouse.table("d").count() == 5
    assert store_in_declared_table(warehouse.table("d").filter("id > 2"), warehouse, "d", ids).count() == 2


def test_typed_scan_of_malformed_and_uneven_lines(spark, tmp_path):
    # Made-up lines: a bad number, a bad date, a missing and an extra field, empty and quoted empty text.
    lines = ["n;day;name", "1;2022-01-02;a", "x;2022-01-02;b", "3;soon;c", "4;2022-01-02", "5;2022-01-02;e;extra", '6;;""', "7;2022-01-02;"]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    schema = StructType().add("n", "integer").add("day", "date").add("title", "string")
    day = dt.date(2022, 1, 2)
    expected = [(1, day, "a"), (None, day, "b"), (3, None, "c"), (4, day, None), (5, day, "e"), (6, None, ""), (7, day, None)]
    rows = csv_scan_typed(spark, str(tmp_path), schema)
    assert list(map(tuple, rows.collect())) == expected
    assert rows.filter("n > 4").count() == 3


def test_two_overwrites_at_once_leave_one_of_them(spark, warehouse):
    warehouse.save_overwrite(spark.range(1), "t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: warehouse.save_overwrite(spark.range(n), "t"), [100, 200, 300, 400]))
    assert warehouse.table("t").count() in (100, 200, 300, 400)


def test_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n")
    (tmp_path / "b.csv").write_text("y;x;z\n4;3;5\n")
    rows = csv_scan_header(spark, str(tmp_path), ";").select("x", "y", "z").collect()
    assert sorted(map(tuple, rows)) == [("1", "2", None), ("3", "4", "5")]


def test_large_plain_files_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n" + "123456789\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = csv_scan_header(spark, str(tmp_path / "a.csv"))
        assert read.rdd.getNumPartitions() > 3 and read.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_date_bounds_reach_the_stored_table(spark, warehouse):
    stored = warehouse.save_overwrite(spark.createDataFrame([], FLIGHTS), "flights")
    plan = aviation.flight_count(stored)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(fecha" in pushed and "LessThanOrEqual(fecha" in pushed


def test_states_under_the_publishers_headers(spark):
    headers = ["Geo Point", "Geo Shape", "Year", "Official Code State", "Official Name State", "Iso 3166-3 Area Code", "Type", "United States Postal Service state abbreviation", "State FIPS Code", "State GNIS Code"]
    row = rentals.clean_states(spark.createDataFrame([tuple("abcdEfgHij")], headers)).first()
    assert (row["official_name_state"], row["state_abbr"], row["type"]) == ("e", "h", "g")


def test_lateness_hangs_on_the_row_alone(spark, scratch):
    landing = os.path.join(scratch, f"late-{uuid.uuid4().hex[:8]}")
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    # The last second in time, the first too late, one report older than those before it, and a day still open.
    parts = [("a", at(2021, 2, 19, 23, 59, 59), "5/1/2021"), ("b", at(2021, 2, 20), "5/1/2021"), ("c", at(2021, 1, 20), "5/1/2021"), ("d", at(2021, 2, 20), "19/2/2021")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Buenos_Aires")
    try:
        for k, part in enumerate(parts):
            land(spark, landing, [(*part[:2], [movement(part[2])])])
            out = reports.daily_movements_with_lateness(spark, landing, f"{landing}-store").collect() if k in (1, 3) else []
        assert {r["fecha"]: (r["movements"], r["dropped_late"]) for r in out} == {dt.date(2021, 1, 5): (2, 1), dt.date(2021, 2, 19): (1, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
