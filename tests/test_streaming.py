"""Streaming jobs over report files landed by the test, compared with the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tests.conftest import assert_same_rows
from waypoint.plans.aviation import curate_flights, load_flights
from waypoint.schemas import RAW_MOVEMENTS, REPORT_COLUMNS
from waypoint.sources.catalog import Warehouse
from waypoint.streaming import reports

UTC = dt.timezone.utc


def movement(fecha, airport="AEP", tipo="Despegue", pax="10", kind="Doméstico", airline="X"):
    return {
        "fecha": fecha, "horautc": "10:00", "clase_de_vuelo": "Regular", "clasificacion_de_vuelo": kind,
        "tipo_de_movimiento": tipo, "aeropuerto": airport, "origen_destino": "COR", "aerolinea_nombre": airline,
        "aeronave": "A1", "pasajeros": pax, "calidad_del_dato": "DEFINITIVO",
    }


# Made-up monthly reports: (file, arrival, rows). The March report repeats a row and carries
# a late January movement; the last one arrives months later with more January rows.
REPORTS = [
    ("r2021-01.csv", dt.datetime(2021, 2, 3, 6, tzinfo=UTC), [movement("5/1/2021"), movement("6/1/2021", tipo="Aterrizaje", pax="N/D")]),
    ("r2021-02.csv", dt.datetime(2021, 3, 3, 6, tzinfo=UTC), [movement("7/2/2021", airline=None), movement("8/2/2021", kind="Internacional")]),
    ("r2021-03.csv", dt.datetime(2021, 4, 3, 6, tzinfo=UTC), [movement("9/3/2021"), movement("9/3/2021"), movement("5/1/2021", airport="COR")]),
    ("r2021-08.csv", dt.datetime(2021, 9, 3, 6, tzinfo=UTC), [movement("5/1/2021", pax="7"), movement("2/8/2021")]),
]


def land(spark, landing: str, selected) -> None:
    for name, arrival, rows in selected:
        records = [tuple(r[c] for c in REPORT_COLUMNS) + (name, arrival) for r in rows]
        df = spark.createDataFrame(records, RAW_MOVEMENTS).drop("source_file")
        folder = os.path.join(landing, f"source_file={name}")
        df.coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.utime(os.path.join(folder, f), (arrival.timestamp(), arrival.timestamp()))


def all_rows(spark):
    records = [tuple(r[c] for c in REPORT_COLUMNS) + (name, arrival) for name, arrival, rows in REPORTS for r in rows]
    return spark.createDataFrame(records, RAW_MOVEMENTS)


def run_dir(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_incremental_load_survives_restarts(spark, scratch):
    base = run_dir(scratch, "incremental")
    landing, wh = f"{base}/landing", Warehouse(spark, f"{base}/wh", "stream_test")
    land(spark, landing, REPORTS[:2])
    first = reports.incremental_load(spark, landing, wh, f"{base}/checkpoint")
    assert first.count() == 4
    land(spark, landing, REPORTS[2:])
    reports.incremental_load(spark, landing, wh, f"{base}/checkpoint")
    final = reports.incremental_load(spark, landing, wh, f"{base}/checkpoint")
    assert_same_rows(final.collect(), load_flights(all_rows(spark)).collect(), "restarted load")


def test_two_loads_in_one_session(spark, scratch):
    for part in (REPORTS[:1], REPORTS[1:]):
        base = run_dir(scratch, "two")
        land(spark, f"{base}/landing", part)
        wh = Warehouse(spark, base, os.path.basename(base).replace("-", "_"))
        loaded = reports.incremental_load(spark, f"{base}/landing", wh, f"{base}/checkpoint")
        assert loaded.count() == sum(len(rows) for _, _, rows in part)
    with pytest.raises(ValueError, match="another checkpoint"):
        reports.incremental_load(spark, f"{base}/landing", wh, f"{base}/new-checkpoint")
    with pytest.raises(ValueError, match="not under"):
        Warehouse(spark, f"{base}/elsewhere", wh.database).location("flights")


def test_each_report_is_a_batch(spark, scratch):
    base = run_dir(scratch, "batches")
    land(spark, f"{base}/landing", REPORTS)
    wh = Warehouse(spark, base, os.path.basename(base).replace("-", "_"))
    query = reports.start_incremental_load(spark, f"{base}/landing", wh, f"{base}/checkpoint")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [len(rows) for _, _, rows in REPORTS]


def test_shares_of_a_changed_month_are_renewed(spark, scratch):
    base = run_dir(scratch, "shares")
    landing = f"{base}/landing"
    # Made-up reports of one month: the second changes one airline, and with it the shares of both.
    first = ("a.csv", dt.datetime(2021, 2, 3, tzinfo=UTC), [movement("5/1/2021", pax="30"), movement("6/1/2021", pax="10", airline="Y"), movement("6/2/2021", pax="0"), movement("7/1/2021", airline=None)])
    second = ("b.csv", dt.datetime(2021, 5, 3, tzinfo=UTC), [movement("9/1/2021", pax="40", airline="Y")])
    shares = lambda: {(r.month.month, r.aerolinea_nombre): (r.total_pasajeros, r.share) for r in reports.airline_month_share_stream(spark, landing, f"{base}/store").collect()}
    land(spark, landing, [first])
    assert shares() == {(1, "X"): (30, 0.75), (1, "Y"): (10, 0.25), (2, "X"): (0, None)}
    land(spark, landing, [second])
    assert shares() == {(1, "X"): (30, 0.375), (1, "Y"): (50, 0.625), (2, "X"): (0, None)}
    assert len(shares()) == 3


def test_lateness_splits_on_time_and_late_rows(spark, scratch):
    base = run_dir(scratch, "lateness")
    landing = f"{base}/landing"
    land(spark, landing, REPORTS)
    out = {r.fecha: (r.movements, r.dropped_late) for r in reports.daily_movements_with_lateness(spark, landing, f"{base}/late", 45).collect()}
    # 5 Jan 2021 closes at the start of 20 Feb: the February report is on time, the
    # March and September ones are late.
    assert out[dt.date(2021, 1, 5)] == (1, 2)
    assert out[dt.date(2021, 1, 6)] == (1, 0)
    assert out[dt.date(2021, 2, 7)] == (1, 0)
    assert out[dt.date(2021, 3, 9)] == (2, 0)
    assert dt.date(2021, 2, 8) not in out
    closed = {n: sorted((r.fecha.isoformat(), r.movements, r.dropped_late) for r in spark.read.parquet(f"{base}/late/closed/batch_id={n}").collect()) for n in range(4)}
    assert closed == {
        0: [],
        1: [("2021-01-05", 1, 0), ("2021-01-06", 1, 0)],
        2: [("2021-01-05", 1, 1), ("2021-02-07", 1, 0)],
        3: [("2021-01-05", 1, 2), ("2021-03-09", 2, 0)],
    }


def test_files_of_large_reports_load_side_by_side(spark, scratch):
    base = run_dir(scratch, "parts")
    land(spark, f"{base}/landing", REPORTS)
    wh = Warehouse(spark, base, os.path.basename(base).replace("-", "_"))
    query = reports.start_incremental_load(spark, f"{base}/landing", wh, f"{base}/checkpoint", files_per_batch=2)
    query.awaitTermination()
    sizes = [len(rows) for _, _, rows in REPORTS]
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [sizes[0] + sizes[1], sizes[2] + sizes[3]]
