"""Row order where it is part of the answer, and the physical plans the jobs should get."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from waypoint import jobs


@pytest.mark.parametrize("name", ["flight_board_joined", "flight_board_union", "flight_board"])
def test_boards_are_newest_first(spark, name):
    dates = [r.fecha for r in getattr(jobs, name)(spark, data_dir("sf0.01")).select("fecha").collect()]
    assert dates and dates == sorted(dates, reverse=True)


def test_rentals_by_year_ascending(spark):
    years = [r.year for r in jobs.rentals_by_year(spark, data_dir("sf0.01")).collect()]
    assert years == sorted(years) and set(years) <= set(range(2010, 2016))


def test_rentals_by_state_full_fewest_first(spark):
    counts = [r.rentals for r in jobs.rentals_by_state_full(spark, data_dir("sf0.01")).collect()]
    assert counts == sorted(counts)


def test_preview_is_deterministic(spark):
    first = jobs.flights_preview(spark, data_dir("sf0.01")).collect()
    again = jobs.flights_preview(spark, data_dir("sf0.01")).collect()
    assert first == again and len(first) == 5


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_airlines_plan(spark):
    plan = plan_of(jobs.top_airlines(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(aerolinea_nombre)]" in plan
    assert "ReadSchema: struct<fecha:string,clasificacion_de_vuelo:string,aerolinea_nombre:string,pasajeros:string>" in plan
    assert "partial_sum" in plan


def test_board_joins_broadcast_the_registry(spark):
    plan = plan_of(jobs.flight_board(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rental_join_broadcasts_states(spark):
    plan = plan_of(jobs.eco_rental_count(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name",
    ["top_airlines", "flight_board", "airport_traffic", "rental_analytics_build", "flights_quality_by_file", "resent_movements"],
)
def test_no_python_in_batch_plans(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
