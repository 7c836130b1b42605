"""Approximate aggregates against exact answers, and the forecast against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from waypoint import jobs
from waypoint.plans.forecast import monthly_history, monthly_passenger_forecast


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_aircraft_within_five_percent(spark, folder):
    curated = jobs.curated(spark, data_dir(folder))
    exact = {
        r.aerolinea_nombre: r.n
        for r in curated.filter(F.col("aerolinea_nombre").isNotNull() & F.col("aeronave").isNotNull())
        .groupBy("aerolinea_nombre")
        .agg(F.count_distinct("aeronave").alias("n"))
        .collect()
    }
    approx = {r.aerolinea_nombre: r.aircraft_types for r in jobs.distinct_aircraft_by_airline_approx(spark, data_dir(folder)).collect()}
    assert set(approx) == set(exact)
    good = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_quantiles_rank_error(spark, folder):
    curated = jobs.curated(spark, data_dir(folder)).filter(F.col("aerolinea_nombre").isNotNull())
    values: dict[str, list[int]] = {}
    for r in curated.select("aerolinea_nombre", "pasajeros").collect():
        values.setdefault(r.aerolinea_nombre, []).append(r.pasajeros)
    got = {r.aerolinea_nombre: (r.p50, r.p90) for r in jobs.passenger_quantiles_by_airline_approx(spark, data_dir(folder)).collect()}
    assert set(got) == set(values)
    for airline, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, int(0.01 * n))
        for q, v in zip((0.5, 0.9), got[airline]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (airline, v)
            assert min(abs(r - target) for r in ranks) <= slack


def _history(spark, series: dict[str, list[int]], start=dt.date(2021, 1, 1)):
    # Made-up curated movements: one movement per airline and month carrying the month's total.
    rows = []
    for airline, totals in series.items():
        for i, total in enumerate(totals):
            month = dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 15)
            rows.append((month, airline, total))
    return spark.createDataFrame(rows, "fecha date, aerolinea_nombre string, pasajeros int")


def test_forecast_recovers_a_linear_trend(spark):
    series = {"LINEAR": [100 + 10 * i for i in range(12)], "FLAT": [50] * 12, "SHRINKING": [30 - 5 * i for i in range(6)] + [0] * 6}
    out = {(r.aerolinea_nombre, r.month): r.forecast_pasajeros for r in monthly_passenger_forecast(_history(spark, series)).collect()}
    assert out[("LINEAR", dt.date(2022, 1, 1))] == 220
    assert out[("LINEAR", dt.date(2022, 3, 1))] == 240
    assert out[("FLAT", dt.date(2022, 2, 1))] == 50
    assert out[("SHRINKING", dt.date(2022, 1, 1))] == 0


def test_forecast_matches_least_squares_and_fills_gaps(spark):
    # Made-up history with a missing month (counted as 0) and a single-month airline.
    curated = _history(spark, {"GAP": [10, 20, 0, 40, 50, 60], "ONE": [7]}).filter(
        ~((F.col("aerolinea_nombre") == "GAP") & (F.col("pasajeros") == 0))
    )
    history = {(r.aerolinea_nombre, r.month): r.total_pasajeros for r in monthly_history(curated).collect()}
    assert history[("GAP", dt.date(2021, 3, 1))] == 0
    assert len([k for k in history if k[0] == "ONE"]) == 6
    y = np.array([10, 20, 0, 40, 50, 60], dtype=float)
    slope, intercept = np.polyfit(np.arange(6), y, 1)
    out = {(r.aerolinea_nombre, r.month): r.forecast_pasajeros for r in monthly_passenger_forecast(curated).collect()}
    assert out[("GAP", dt.date(2021, 7, 1))] == round(intercept + slope * 6)


def test_forecast_held_out_accuracy_on_real_history(spark):
    curated = jobs.curated(spark, data_dir("sf0.01"))
    train = curated.filter(F.col("fecha") < F.lit(dt.date(2022, 4, 1)))
    held = {
        (r.aerolinea_nombre, r.month): r.total
        for r in curated.filter(F.col("fecha") >= F.lit(dt.date(2022, 4, 1)))
        .filter(F.col("aerolinea_nombre").isNotNull())
        .groupBy("aerolinea_nombre", F.trunc("fecha", "month").alias("month"))
        .agg(F.sum("pasajeros").alias("total"))
        .collect()
    }
    forecast = {(r.aerolinea_nombre, r.month): r.forecast_pasajeros for r in monthly_passenger_forecast(train).collect()}
    pairs = [(forecast[k], v) for k, v in held.items() if k in forecast]
    assert len(pairs) >= 0.8 * len(held)
    error = sum(abs(f - a) for f, a in pairs) / sum(a for _, a in pairs)
    naive = {}
    for r in train.filter(F.col("fecha") >= F.lit(dt.date(2022, 3, 1))).groupBy("aerolinea_nombre").agg(F.sum("pasajeros").alias("t")).collect():
        naive[r.aerolinea_nombre] = r.t
    naive_pairs = [(naive.get(k[0], 0), v) for k, v in held.items()]
    naive_error = sum(abs(f - a) for f, a in naive_pairs) / sum(a for _, a in naive_pairs)
    assert error <= max(0.25, 1.5 * naive_error)


def test_forecast_states_its_error_on_the_latest_months(spark):
    # Made-up histories: a straight line but for its last month, and one too short to hold months out.
    totals = [100 + 10 * i for i in range(14)] + [300]
    rows = monthly_passenger_forecast(_history(spark, {"LONG": totals}).unionByName(_history(spark, {"SHORT": [5, 6]}, dt.date(2022, 2, 1)))).collect()
    errors = {r.aerolinea_nombre: (r.held_out_pasajeros, r.held_out_off, r.last_year_off) for r in rows}
    assert errors == {"LONG": (220 + 230 + 300, 60, 120 + 120 + 180), "SHORT": (11, None, None)}


def test_forecast_beats_last_years_value(spark):
    rows = monthly_passenger_forecast(jobs.curated(spark, data_dir("sf0.01"))).dropDuplicates(["aerolinea_nombre"]).dropna(subset=["held_out_off", "last_year_off"])
    flown, off, last_year = rows.agg(F.sum("held_out_pasajeros"), F.sum("held_out_off"), F.sum("last_year_off")).first()
    assert off / flown < 0.15 < last_year / flown
