"""Plan-level checks over every batch job: no cross joins, no Python, aggregation before shuffles."""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import data_dir
from waypoint import jobs, operator_jobs
from waypoint.plans import flights as plans
from waypoint.plans.quality import resent_movements
from waypoint.schemas import RAW_MOVEMENTS

# Jobs that write tables, files or run loops first; their returned frame reads stored data.
_HELPERS = {
    "table_path", "read_table", "raw_movements", "raw_airports", "curated", "loaded_airports",
    "aviation_warehouse", "rental_warehouse", "raw_listings", "raw_states", "analytics",
}


def _job_names(module):
    names = []
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append((module, name))
    return names


JOBS = _job_names(jobs) + _job_names(operator_jobs)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_cross_join_or_python(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_grouped_reports_aggregate_before_the_shuffle(spark):
    for name in ("top_airlines", "monthly_passengers_by_airline", "repeated_movements", "avg_reviews_by_fuel"):
        plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, name


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_connections_never_shuffle_pairs_of_flights(spark):
    flights = spark.createDataFrame([], "departure string, arrival string, takeoff_at timestamp, landing_at timestamp, minutes int")
    assert not [line for line in _shuffles(plans.flight_connections(flights)) if "landed" in line]


def test_resent_rows_are_shuffled_once(spark):
    raw = spark.createDataFrame([], RAW_MOVEMENTS)
    assert len(_shuffles(resent_movements(raw))) == 1


def test_copies_are_added_up_after_the_shuffle(spark):
    plan = plans.curated_once(spark.createDataFrame([], RAW_MOVEMENTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.partition("Exchange hashpartitioning")[2]
