"""Every job with a reference SQL statement must return exactly the rows DuckDB computes.

The comparison runs on the medium test tables and on the small copy with nulls, repeated
rows and repeated keys. Row order is checked separately where it is part of the answer.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from waypoint import jobs
from waypoint.plans import aviation_sql, flights_sql, network_sql, quality_sql, rentals_sql, traffic_sql

CASES = {
    "flights_load": (jobs.flights_load, aviation_sql.FLIGHTS_LOAD_SQL),
    "airports_load": (jobs.airports_load, aviation_sql.AIRPORTS_LOAD_SQL),
    "flights_curate": (jobs.flights_curate, aviation_sql.FLIGHTS_CURATE_SQL),
    "airports_curate": (jobs.airports_curate, aviation_sql.AIRPORTS_CURATE_SQL),
    "flights_preview": (jobs.flights_preview, aviation_sql.FLIGHTS_PREVIEW_SQL),
    "flights_load_report": (jobs.flights_load_report, aviation_sql.FLIGHTS_LOAD_REPORT_SQL),
    "flights_quarantine": (jobs.flights_quarantine, aviation_sql.FLIGHTS_QUARANTINE_SQL),
    "flights_export_csv": (jobs.flights_export_csv, aviation_sql.FLIGHTS_CURATE_SQL),
    "warehouse_external_tables": (jobs.warehouse_external_tables, aviation_sql.FLIGHTS_LOAD_SQL),
    "raw_landing": (jobs.raw_landing, aviation_sql.RAW_LANDING_SQL),
    "flight_count": (jobs.flight_count, aviation_sql.FLIGHT_COUNT_SQL),
    "airline_passengers_exact": (jobs.airline_passengers_exact, aviation_sql.AIRLINE_PASSENGERS_EXACT_SQL),
    "airline_passengers_like": (jobs.airline_passengers_like, aviation_sql.AIRLINE_PASSENGERS_LIKE_SQL),
    "flight_board_joined": (jobs.flight_board_joined, aviation_sql.FLIGHT_BOARD_JOINED_SQL),
    "flight_board_union": (jobs.flight_board_union, aviation_sql.FLIGHT_BOARD_UNION_SQL),
    "flight_board": (jobs.flight_board, aviation_sql.FLIGHT_BOARD_SQL),
    "top_airlines": (jobs.top_airlines, aviation_sql.TOP_AIRLINES_SQL),
    "top_aircraft_by_code": (jobs.top_aircraft_by_code, aviation_sql.TOP_AIRCRAFT_BY_CODE_SQL),
    "top_aircraft_by_province": (jobs.top_aircraft_by_province, aviation_sql.TOP_AIRCRAFT_BY_PROVINCE_SQL),
    "monthly_passengers_by_airline": (jobs.monthly_passengers_by_airline, traffic_sql.MONTHLY_PASSENGERS_BY_AIRLINE_SQL),
    "airline_share_by_month": (jobs.airline_share_by_month, traffic_sql.AIRLINE_SHARE_BY_MONTH_SQL),
    "airport_traffic": (jobs.airport_traffic, traffic_sql.AIRPORT_TRAFFIC_SQL),
    "route_passengers": (jobs.route_passengers, traffic_sql.ROUTE_PASSENGERS_SQL),
    "province_monthly_traffic": (jobs.province_monthly_traffic, traffic_sql.PROVINCE_MONTHLY_TRAFFIC_SQL),
    "domestic_international_monthly": (jobs.domestic_international_monthly, traffic_sql.DOMESTIC_INTERNATIONAL_MONTHLY_SQL),
    "daily_airport_movements": (jobs.daily_airport_movements, traffic_sql.DAILY_AIRPORT_MOVEMENTS_SQL),
    "aircraft_by_airline": (jobs.aircraft_by_airline, traffic_sql.AIRCRAFT_BY_AIRLINE_SQL),
    "movements_by_hour": (jobs.movements_by_hour, traffic_sql.MOVEMENTS_BY_HOUR_SQL),
    "flights_quality_by_file": (jobs.flights_quality_by_file, quality_sql.FLIGHTS_QUALITY_BY_FILE_SQL),
    "late_movements": (jobs.late_movements, quality_sql.LATE_MOVEMENTS_SQL),
    "repeated_movements": (jobs.repeated_movements, quality_sql.REPEATED_MOVEMENTS_SQL),
    "resent_movements": (jobs.resent_movements, quality_sql.RESENT_MOVEMENTS_SQL),
    "airline_name_variants": (jobs.airline_name_variants, quality_sql.AIRLINE_NAME_VARIANTS_SQL),
    "airports_duplicate_codes": (jobs.airports_duplicate_codes, quality_sql.AIRPORTS_DUPLICATE_CODES_SQL),
    "unmatched_airport_codes": (jobs.unmatched_airport_codes, quality_sql.UNMATCHED_AIRPORT_CODES_SQL),
    "airports_reachable": (jobs.airports_reachable, network_sql.AIRPORTS_REACHABLE_SQL),
    "route_network_components": (jobs.route_network_components, network_sql.ROUTE_NETWORK_COMPONENTS_SQL),
    "flights_pair_ends": (jobs.flights_pair_ends, flights_sql.FLIGHTS_PAIR_ENDS_SQL),
    "airport_peak_hour": (jobs.airport_peak_hour, flights_sql.AIRPORT_PEAK_HOUR_SQL),
    "airline_passenger_km": (jobs.airline_passenger_km, flights_sql.AIRLINE_PASSENGER_KM_SQL),
    "airline_totals_reconciled": (jobs.airline_totals_reconciled, flights_sql.AIRLINE_TOTALS_RECONCILED_SQL),
    "flights_curated_once": (jobs.flights_curated_once, flights_sql.FLIGHTS_CURATED_ONCE_SQL),
    "flight_connections": (jobs.flight_connections, flights_sql.FLIGHT_CONNECTIONS_SQL),
    "flight_ends_history": (jobs.flight_ends_history, flights_sql.FLIGHT_ENDS_HISTORY_SQL),
    "airport_unusual_days": (jobs.airport_unusual_days, traffic_sql.AIRPORT_UNUSUAL_DAYS_SQL),
    "rentals_imputed": (jobs.rentals_imputed, rentals_sql.RENTALS_IMPUTED_SQL),
    "sources_profile": (jobs.sources_profile, quality_sql.SOURCES_PROFILE_SQL),
    "rentals_clean": (jobs.rentals_clean, rentals_sql.RENTALS_CLEAN_SQL),
    "states_clean": (jobs.states_clean, rentals_sql.STATES_CLEAN_SQL),
    "rental_analytics_build": (jobs.rental_analytics_build, rentals_sql.RENTAL_ANALYTICS_BUILD_SQL),
    "eco_rental_count": (jobs.eco_rental_count, rentals_sql.ECO_RENTAL_COUNT_SQL),
    "bottom_states": (jobs.bottom_states, rentals_sql.BOTTOM_STATES_SQL),
    "top_models": (jobs.top_models, rentals_sql.TOP_MODELS_SQL),
    "top_models_labeled": (jobs.top_models_labeled, rentals_sql.TOP_MODELS_LABELED_SQL),
    "rentals_by_year": (jobs.rentals_by_year, rentals_sql.RENTALS_BY_YEAR_SQL),
    "top_eco_cities": (jobs.top_eco_cities, rentals_sql.TOP_ECO_CITIES_SQL),
    "avg_reviews_by_fuel": (jobs.avg_reviews_by_fuel, rentals_sql.AVG_REVIEWS_BY_FUEL_SQL),
    "owner_fleet_size": (jobs.owner_fleet_size, rentals_sql.OWNER_FLEET_SIZE_SQL),
    "rate_by_make_model": (jobs.rate_by_make_model, rentals_sql.RATE_BY_MAKE_MODEL_SQL),
    "eco_share_by_state": (jobs.eco_share_by_state, rentals_sql.ECO_SHARE_BY_STATE_SQL),
    "rating_by_fuel_and_type": (jobs.rating_by_fuel_and_type, rentals_sql.RATING_BY_FUEL_AND_TYPE_SQL),
    "states_without_rentals": (jobs.states_without_rentals, rentals_sql.STATES_WITHOUT_RENTALS_SQL),
    "rentals_by_state_full": (jobs.rentals_by_state_full, rentals_sql.RENTALS_BY_STATE_FULL_SQL),
    "rental_state_coverage": (jobs.rental_state_coverage, rentals_sql.RENTAL_STATE_COVERAGE_SQL),
    "rentals_rejected": (jobs.rentals_rejected, rentals_sql.RENTALS_REJECTED_SQL),
    "rentals_quality_report": (jobs.rentals_quality_report, rentals_sql.RENTALS_QUALITY_REPORT_SQL),
    "header_rename_map": (jobs.header_rename_map, rentals_sql.HEADER_RENAME_MAP_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    result = job(spark, where)
    expected = duck_for(where).execute(sql)
    expected_columns = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected_columns]
    assert_same_rows(result.collect(), expected_rows, f"{name} on {folder}")
