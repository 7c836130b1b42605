"""Runnable jobs: each takes a session and the folder holding the raw tables.

The folder holds one Parquet dataset per raw table, named ``<table>.parquet``:
``flight_movements`` (movement report rows, all text, with ``source_file`` and
``received_at``), ``airports`` (the registry), ``rental_listings`` and ``us_states``.
Each job reads what it needs, runs on Spark and returns its answer as a DataFrame.
Jobs that write tables put them under the session's warehouse folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.operators import profile, sketches
from waypoint.operators.ranking import head_rows
from waypoint.operators.relational import union_all
from waypoint.plans import aviation, exports, flights, forecast, imputation, network, places, quality, rates, rentals, report_loads, traffic
from waypoint.schemas import FLIGHTS, RENTAL_RENAMES, STATE_RENAMES
from waypoint.session import warehouse_root
from waypoint.sources.catalog import Warehouse
from waypoint.sources.files import require_paths
from waypoint.sources.landing import Source, land_raw

FLIGHT_MOVEMENTS = "flight_movements"
FLIGHT_ENDS = "flight_ends"
AIRPORTS = "airports"
RENTAL_LISTINGS = "rental_listings"
US_STATES = "us_states"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table of ``data_dir``; a missing table fails with its path."""
    return spark.read.parquet(*require_paths(spark, table_path(data_dir, table)))


def raw_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_MOVEMENTS)


def raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRPORTS)


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated domestic movements computed from the raw reports."""
    return aviation.curated_movements(raw_movements(spark, data_dir))


def loaded_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return aviation.load_airports(raw_airports(spark, data_dir))


# --- aviation questions -------------------------------------------------------------------


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of curated movements dated 2021-12-01 to 2022-01-31: ``cantidad_vuelos``."""
    return aviation.flight_count(curated(spark, data_dir))


def airline_passengers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of curated movements whose airline is exactly 'Aerolíneas Argentinas'."""
    return aviation.airline_passengers_exact(curated(spark, data_dir))


def airline_passengers_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of curated movements whose airline contains 'AEROLINEAS ARGENTINAS', ignoring case."""
    return aviation.airline_passengers_like(curated(spark, data_dir))


def flight_board_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board with both airports' names, taking ``origen_destino`` as the departure always."""
    return aviation.flight_board_joined(curated(spark, data_dir), loaded_airports(spark, data_dir))


def flight_board_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board where take-offs fill only the departure columns and landings only the arrival ones."""
    return aviation.flight_board_union(curated(spark, data_dir))


def flight_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board whose direction follows the movement type."""
    return aviation.flight_board(curated(spark, data_dir), loaded_airports(spark, data_dir))


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten named airlines with most passengers; ties by name ascending."""
    return aviation.top_airlines(curated(spark, data_dir))


def top_aircraft_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten aircraft types with most movements whose other-end code contains AEP or EZE."""
    return aviation.top_aircraft_by_code(curated(spark, data_dir))


def top_aircraft_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten aircraft types with most take-offs from airports in Buenos Aires city or province."""
    return aviation.top_aircraft_by_province(curated(spark, data_dir), loaded_airports(spark, data_dir))


# --- aviation loads -----------------------------------------------------------------------


def aviation_warehouse(spark: SparkSession, database: str = "aviation") -> Warehouse:
    """The database (default ``aviation``) under the session's warehouse folder."""
    return Warehouse(spark, warehouse_root(spark), database)


def rental_warehouse(spark: SparkSession, database: str = "car_rental") -> Warehouse:
    """The database (default ``car_rental``) under the session's warehouse folder."""
    return Warehouse(spark, warehouse_root(spark), database)


def flights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights table from all report rows; overwrites table ``flights``."""
    wh = aviation_warehouse(spark)
    return wh.save_overwrite(aviation.load_flights(raw_movements(spark, data_dir)), "flights")


def airports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airports table (21 columns); overwrites table ``airports``."""
    wh = aviation_warehouse(spark)
    return wh.save_overwrite(loaded_airports(spark, data_dir), "airports")


def flights_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads flights, then overwrites ``flights_curated`` from the stored flights table."""
    wh = aviation_warehouse(spark)
    flights = flights_load(spark, data_dir)
    return wh.save_overwrite(aviation.curate_flights(flights), "flights_curated")


def airports_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads airports, then overwrites ``airports_curated`` from the stored table."""
    wh = aviation_warehouse(spark)
    airports = airports_load(spark, data_dir)
    return wh.save_overwrite(aviation.curate_airports(airports), "airports_curated")


def flights_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` loaded movements, newest first, then every other column ascending."""
    flights = aviation.load_flights(raw_movements(spark, data_dir))
    order = [F.col("fecha").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in flights.columns if c != "fecha"
    ]
    return head_rows(flights, n, order)


def flights_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every report file into a per-file ``flights`` table, replacing only those files."""
    wh = aviation_warehouse(spark, "aviation_by_report")
    return report_loads.load_reports(raw_movements(spark, data_dir), wh)


def flights_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines untypable rows into table ``flights_quarantine`` and loads the rest."""
    wh = aviation_warehouse(spark, "aviation_checked")
    good, bad = quality.split_quarantine(raw_movements(spark, data_dir))
    stored_bad = wh.save_overwrite(bad, "flights_quarantine")
    wh.save_overwrite(aviation.load_flights(good), "flights")
    return stored_bad


def flights_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes curated movements as quoted semicolon text and returns what reads back."""
    folder = f"{warehouse_root(spark)}/exports/flights_curated_csv"
    return exports.export_round_trip(curated(spark, data_dir), folder)


def warehouse_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declares the typed flights table over its folder, stores loaded rows there, reads back."""
    wh = aviation_warehouse(spark, "aviation_external")
    flights = aviation.load_flights(raw_movements(spark, data_dir))
    return exports.store_in_declared_table(flights, wh, "flights", FLIGHTS)


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the four raw tables in the raw zone and counts rows per delivered file."""
    sources = [
        Source(FLIGHT_MOVEMENTS, [table_path(data_dir, FLIGHT_MOVEMENTS)], file_column="source_file"),
        Source(RENTAL_LISTINGS, [table_path(data_dir, RENTAL_LISTINGS)]),
        Source(AIRPORTS, [table_path(data_dir, AIRPORTS)]),
        Source(US_STATES, [table_path(data_dir, US_STATES)]),
    ]
    return land_raw(spark, sources, f"{warehouse_root(spark)}/raw_zone")


# --- aviation reports ---------------------------------------------------------------------


def monthly_passengers_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per (month, exact airline); a NULL airline is its own group."""
    return traffic.monthly_passengers_by_airline(curated(spark, data_dir))


def airline_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named airline's share of its month's passengers (NULL when the month carried none)."""
    return traffic.airline_share_by_month(curated(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements, passengers, take-offs and landings per reporting airport, busiest first."""
    return traffic.airport_traffic(curated(spark, data_dir), raw_airports(spark, data_dir))


def route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per directed route; both ends of one flight count separately."""
    return traffic.route_passengers(curated(spark, data_dir))


def province_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per (month, province of the reporting airport)."""
    return traffic.province_monthly_traffic(curated(spark, data_dir), raw_airports(spark, data_dir))


def domestic_international_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movements per (month, kind) before curation, any year, with unusable passenger counts."""
    return traffic.domestic_international_monthly(raw_movements(spark, data_dir))


def daily_airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-offs, landings, all movements and passengers per (day, exact airport)."""
    return traffic.daily_airport_movements(curated(spark, data_dir))


def aircraft_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per aircraft type within each airline, ranked 1, 1, 3 inside the airline."""
    return traffic.aircraft_by_airline(curated(spark, data_dir))


def movements_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per (UTC hour, exact movement type); NULLs are their own values."""
    return traffic.movements_by_hour(curated(spark, data_dir))


def distinct_aircraft_by_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft types per named airline (relative standard deviation ``rsd``)."""
    return sketches.distinct_aircraft_by_airline(curated(spark, data_dir))


def passenger_quantiles_by_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of passengers per movement, per named airline."""
    return sketches.passenger_quantiles_by_airline(curated(spark, data_dir))


def monthly_passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast passengers per named airline for the ``horizon`` months after the data."""
    return forecast.monthly_passenger_forecast(curated(spark, data_dir))


# --- delivery checks ----------------------------------------------------------------------


def flights_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: rows and the count of each defect."""
    return quality.flights_quality_by_file(raw_movements(spark, data_dir))


def late_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows per (file, movement month): arrived after the month following their month."""
    return quality.late_movements(raw_movements(spark, data_dir))


def repeated_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once within the same report file, with their multiplicity."""
    return quality.repeated_movements(raw_movements(spark, data_dir))


def resent_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows delivered in two or more files: the number of files and the first one."""
    return quality.resent_movements(raw_movements(spark, data_dir))


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline spellings that fold to the same name, for reconciliation."""
    return quality.airline_name_variants(raw_movements(spark, data_dir))


def airports_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes registered more than once, per role (local code or IATA), with distinct names."""
    return quality.airports_duplicate_codes(raw_airports(spark, data_dir))


def unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement codes the registry's IATA column cannot resolve, per role, with their usage."""
    return quality.unmatched_airport_codes(raw_movements(spark, data_dir), raw_airports(spark, data_dir))


# --- route network ------------------------------------------------------------------------


def airports_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable from AEP over directed domestic routes, with the fewest legs."""
    return network.airports_reachable(curated(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's connected part (named by its smallest code) and the part's size."""
    return network.route_network_components(curated(spark, data_dir))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-network importance of each code: weighted PageRank over directed routes."""
    return network.airport_rank(curated(spark, data_dir))


# --- rentals ------------------------------------------------------------------------------


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RENTAL_LISTINGS)


def raw_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, US_STATES)


def analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental analytics rows computed from the raw listings and states."""
    return rentals.rental_analytics(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def rentals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated listings with short names, an integer rating and lower-cased text."""
    return rentals.clean_rentals(raw_listings(spark, data_dir))


def states_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with short names, the name and abbreviation lower-cased, everything text."""
    return rentals.clean_states(raw_states(spark, data_dir))


def rental_analytics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the analytics rows and overwrites table ``rental_analytics``."""
    wh = rental_warehouse(spark)
    return wh.save_overwrite(analytics(spark, data_dir), "rental_analytics")


def header_rename_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header to short name for the listings and states tables (fails on collisions)."""
    rows = rentals.header_rename_rows(RENTAL_LISTINGS, raw_listings(spark, data_dir).columns, RENTAL_RENAMES)
    rows += rentals.header_rename_rows(US_STATES, raw_states(spark, data_dir).columns, STATE_RENAMES)
    return spark.createDataFrame(rows, "source string, position int, raw_name string, new_name string")


def eco_rental_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental rows of hybrid or electric vehicles rated at least 4 (rows, not trips)."""
    return rentals.eco_rental_count(analytics(spark, data_dir))


def bottom_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with fewest rental rows; ties by name."""
    return rentals.bottom_states(analytics(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent (make, model) pairs; ties by make then model."""
    return rentals.top_models(analytics(spark, data_dir))


def top_models_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`top_models` with a chart label ``make model`` (a NULL part left out)."""
    return rentals.top_models_labeled(analytics(spark, data_dir))


def rentals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental rows per manufacturing year 2010 to 2015, ascending."""
    return rentals.rentals_by_year(analytics(spark, data_dir))


def top_eco_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities with most hybrid or electric rows; same-named cities merge."""
    return rentals.top_eco_cities(analytics(spark, data_dir))


def avg_reviews_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review count (not rating) per fuel type, the NULL type included."""
    return rentals.avg_reviews_by_fuel(analytics(spark, data_dir))


def owner_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty owners with most listed vehicles and their mean daily rate; ties by owner."""
    return rentals.owner_fleet_size(analytics(spark, data_dir))


def rate_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the mean, minimum and maximum daily rate per (make, model)."""
    return rentals.rate_by_make_model(analytics(spark, data_dir))


def eco_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hybrid and electric rows among each state's rows."""
    return rentals.eco_share_by_state(analytics(spark, data_dir))


def rating_by_fuel_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and trips per (fuel type, body type, integer rating) of cleaned listings, any state."""
    return rentals.rating_by_fuel_and_type(rentals_clean(spark, data_dir))


def states_without_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """States (except the excluded one) with no analytics rows."""
    return rentals.states_without_rentals(analytics(spark, data_dir), states_clean(spark, data_dir))


def rentals_by_state_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state including states with none, fewest first."""
    return rentals.rentals_by_state_full(analytics(spark, data_dir), states_clean(spark, data_dir))


def rental_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per raw state value (NULL included) and the state name it resolves to."""
    return rentals.rental_state_coverage(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def rentals_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reason the rental load leaves a listing out; first applicable reason wins."""
    return rentals.rentals_rejected(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def rentals_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each listing check, one row per check (0 when none fail)."""
    return rentals.rentals_quality_report(raw_listings(spark, data_dir), raw_states(spark, data_dir))


# --- question runs ------------------------------------------------------------------------


def _store_answers(spark: SparkSession, answers: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store each answer as its own table and list them with their row counts.

    The answers are independent Spark jobs, submitted from a few driver threads so small
    answers do not wait for each other.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = dict(zip(answers, pool.map(lambda item: warehouse.save_overwrite(item[1], item[0]), answers.items())))
    summaries = [
        table.groupBy(F.lit(name).alias("question")).agg(F.count(F.lit(1)).alias("rows"))
        .select("question", F.lit(warehouse.qualified(name)).alias("table_name"), "rows")
        for name, table in stored.items()
    ]
    return union_all(*summaries)


def aviation_questions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the curated tables, answers every aviation question from them, stores each answer."""
    curated_table = flights_curate(spark, data_dir)
    airports_table = airports_curate(spark, data_dir)
    answers = {
        "flight_count": aviation.flight_count(curated_table),
        "airline_passengers_exact": aviation.airline_passengers_exact(curated_table),
        "airline_passengers_like": aviation.airline_passengers_like(curated_table),
        "flight_board_joined": aviation.flight_board_joined(curated_table, airports_table),
        "flight_board_union": aviation.flight_board_union(curated_table),
        "flight_board": aviation.flight_board(curated_table, airports_table),
        "top_airlines": aviation.top_airlines(curated_table),
        "top_aircraft_by_code": aviation.top_aircraft_by_code(curated_table),
        "top_aircraft_by_province": aviation.top_aircraft_by_province(curated_table, airports_table),
    }
    return _store_answers(spark, answers, aviation_warehouse(spark, "aviation_answers"))


def rental_questions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the rental analytics table, answers the six rental questions, stores each answer."""
    table = rental_analytics_build(spark, data_dir)
    answers = {
        "eco_rental_count": rentals.eco_rental_count(table),
        "bottom_states": rentals.bottom_states(table),
        "top_models": rentals.top_models(table),
        "rentals_by_year": rentals.rentals_by_year(table),
        "top_eco_cities": rentals.top_eco_cities(table),
        "avg_reviews_by_fuel": rentals.avg_reviews_by_fuel(table),
    }
    return _store_answers(spark, answers, rental_warehouse(spark, "car_rental_answers"))


# --- flights and places ---------------------------------------------------------------------


def flights_pair_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per identified flight, from the separate reports of its take-off and landing."""
    return flights.pair_ends(read_table(spark, data_dir, FLIGHT_ENDS))


def flight_ends_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each reported flight end, so that figures published before a correction can be reproduced."""
    return flights.ends_history(read_table(spark, data_dir, FLIGHT_ENDS))


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airports can be reached from which with one change, where, how often and how fast."""
    return flights.flight_connections(flights_pair_ends(spark, data_dir))


def airport_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an airport's traffic was far from its usual: missing reports, strikes, storms, events."""
    return traffic.airport_unusual_days(curated(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 minutes of each airport, as runway and terminal capacity is planned by."""
    return flights.airport_peak_hour(curated(spark, data_dir))


def airline_passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-kilometres flown per airline."""
    return flights.airline_passenger_km(curated(spark, data_dir), raw_airports(spark, data_dir))


def airline_totals_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per airline, whatever the spelling of its name."""
    return flights.airline_totals_reconciled(curated(spark, data_dir))


def flights_curated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements without repeats; overwrites table ``flights_curated_once``."""
    return aviation_warehouse(spark).save_overwrite(flights.curated_once(raw_movements(spark, data_dir)), "flights_curated_once")


def rental_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fair daily rate for every listing, from what other listings cost."""
    return rates.rental_rate_estimate(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def rentals_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics rows with missing values filled in from like vehicles; overwrites tables ``rental_analytics`` and ``rentals_imputed``."""
    return rental_warehouse(spark).save_overwrite(imputation.impute_rentals(rental_analytics_build(spark, data_dir)), "rentals_imputed")


def sources_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every column of all raw tables, to look at before a load."""
    tables = (FLIGHT_MOVEMENTS, FLIGHT_ENDS, AIRPORTS, RENTAL_LISTINGS, US_STATES)
    return profile.profile_columns({name: read_table(spark, data_dir, name) for name in tables})


def rentals_state_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of listings whose state value is missing or unknown, from their position."""
    return places.recover_states(read_table(spark, data_dir, RENTAL_LISTINGS), read_table(spark, data_dir, US_STATES))
