"""Each warehouse building block run as a job over the whole raw tables.

The aviation and rental jobs compose these operators; running every operator on its own,
over full tables, exercises it end to end at the data's real size and gives each one an
answer that can be checked independently. Every job takes the folder holding the raw
tables, like the jobs in :mod:`waypoint.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint import jobs
from waypoint.functions import (
    concat_label,
    extract_year,
    lower_text,
    parse_dmy,
    round_half_up_int,
    trunc_int,
    upper_text,
    year_to_date,
)
from waypoint.operators import ranking
from waypoint.operators import relational as R
from waypoint.plans import aviation, rentals
from waypoint.schemas import FLIGHTS, RENTAL_ANALYTICS, RENTAL_RENAMES
from waypoint.sources import catalog

# --- sources and sinks --------------------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the loaded flights table, then scans it back through the catalog by name."""
    jobs.flights_load(spark, data_dir)
    return catalog.table_scan(spark, jobs.aviation_warehouse(spark).qualified("flights"))


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates an empty flights table, then appends the loaded rows of each year's reports.

    Years come from the report file names' movement dates, as yearly deliveries would.
    """
    wh = jobs.aviation_warehouse(spark, "aviation_appends")
    wh.save_overwrite(spark.createDataFrame([], FLIGHTS), "flights")
    loaded = aviation.load_flights(jobs.raw_movements(spark, data_dir))
    for first, last in (("2021-01-01", "2021-12-31"), ("2022-01-01", "2022-12-31")):
        wh.insert_append(R.filter_date_range(loaded, "fecha", first, last), "flights")
    return wh.table("flights")


# --- projections ----------------------------------------------------------------------------


def select_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements projected to board columns under their board names."""
    return R.select_alias(
        jobs.curated(spark, data_dir),
        {
            "fecha": "fecha",
            "horautc": "hora",
            "aeropuerto": "codigo_aeropuerto_salida",
            "origen_destino": "ciudad_salida",
            "pasajeros": "pasajeros",
        },
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with the short column names the rental load uses."""
    return R.rename_columns(jobs.raw_listings(spark, data_dir), RENTAL_RENAMES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport registry without its unused columns, wherever they stand."""
    return R.drop_columns(jobs.raw_airports(spark, data_dir), ["fir", "inhab", "not_a_column"])


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with the rating rounded and text lower-cased in place (no rows dropped)."""
    renamed = R.rename_columns(jobs.raw_listings(spark, data_dir), RENTAL_RENAMES)
    exprs = {"rating": round_half_up_int("rating")}
    exprs.update({c: lower_text(c) for c in rentals.LOWERED})
    return R.derive_columns(renamed, exprs)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined listing text conformed to the typed rental analytics schema by name."""
    listings = rentals.clean_rentals(jobs.raw_listings(spark, data_dir))
    states = rentals.clean_states(jobs.raw_states(spark, data_dir)).select(
        "state_abbr", F.col("official_name_state").alias("state_name")
    )
    joined = listings.join(states, listings["state"] == states["state_abbr"]).filter(F.col("state_name") != "texas")
    text = joined.select(
        F.col("fuel_type").alias("FuelType"),
        "rating",
        F.col("renter_trips_taken").alias("rentertripstaken"),
        F.col("review_count").alias("reviewcount"),
        "city",
        "state_name",
        "owner_id",
        "rate_daily",
        "make",
        "model",
        F.col("car_year").alias("year"),
    )
    return R.conform_schema(text, RENTAL_ANALYTICS)


# --- filters --------------------------------------------------------------------------------


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded movements dated 2021-12-01 to 2022-01-31, both ends included."""
    return R.filter_date_range(aviation.load_flights(jobs.raw_movements(spark, data_dir)), "fecha", "2021-12-01", "2022-01-31")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements whose airline is exactly 'Aerolíneas Argentinas'."""
    return R.filter_equals(jobs.curated(spark, data_dir), "aerolinea_nombre", "Aerolíneas Argentinas")


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned states other than Texas (a NULL name drops too)."""
    return R.filter_not_equals(rentals.clean_states(jobs.raw_states(spark, data_dir)), "official_name_state", "texas")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements with a named airline and aircraft."""
    return R.filter_not_null(jobs.curated(spark, data_dir), ["aerolinea_nombre", "aeronave"])


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental analytics rows of hybrid or electric vehicles."""
    return R.filter_in(jobs.analytics(spark, data_dir), "fueltype", rentals.ECO_FUELS)


def filter_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental analytics rows rated at least 4."""
    return R.filter_numeric_range(jobs.analytics(spark, data_dir), "rating", 4)


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements whose airline contains 'AEROLINEAS ARGENTINAS', ignoring case."""
    return R.filter_contains(jobs.curated(spark, data_dir), "aerolinea_nombre", "AEROLINEAS ARGENTINAS")


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements with an aircraft whose other end contains 'AEP' or 'EZE'."""
    other_end = F.upper(F.col("origen_destino"))
    return R.filter_compound(
        jobs.curated(spark, data_dir),
        all_of=[F.col("aeronave").isNotNull()],
        any_of=[other_end.contains("AEP"), other_end.contains("EZE")],
    )


# --- joins ----------------------------------------------------------------------------------


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings joined to the states' names on the lower-cased abbreviation."""
    listings = rentals.clean_rentals(jobs.raw_listings(spark, data_dir))
    states = rentals.clean_states(jobs.raw_states(spark, data_dir)).select("state_abbr", "official_name_state")
    return R.join_lookup(listings, states, "state", "state_abbr")


# --- aggregations ---------------------------------------------------------------------------


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per airline on curated movements (NULL airline its own group)."""
    return R.sum_by(jobs.curated(spark, data_dir), ["aerolinea_nombre"], "pasajeros", "total_pasajeros")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements per aircraft type."""
    return R.count_by(jobs.curated(spark, data_dir), "aeronave", "movements")


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental analytics rows per (make, model)."""
    return R.count_by_keys(jobs.analytics(spark, data_dir), ["make", "model"], "rentals")


def count_by_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental analytics rows per manufacturing year taken from the year's first day."""
    return R.count_by_expr(jobs.analytics(spark, data_dir), extract_year(year_to_date("year")), "year", "rentals")


# --- ordering and sets ----------------------------------------------------------------------


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movements, newest first (a distributed range-partitioned sort)."""
    return ranking.sort_rows(jobs.curated(spark, data_dir), ["fecha", "horautc", "aeropuerto", "origen_destino"], descending=True)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-offs with their departure airport and landings with their arrival airport, stacked by name."""
    curated = jobs.curated(spark, data_dir)
    tipo = F.col("tipo_de_movimiento")
    takeoffs = curated.filter(tipo == aviation.TAKEOFF).select("fecha", F.col("aeropuerto").alias("salida"), "pasajeros")
    landings = curated.filter(tipo == aviation.LANDING).select("fecha", "pasajeros", F.col("aeropuerto").alias("arribo"))
    return R.union_by_name(takeoffs, landings)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights loaded from two deliveries (reports up to 2021, reports from 2022), stacked."""
    raw = jobs.raw_movements(spark, data_dir)
    year = F.regexp_extract("source_file", r"([0-9]{4})[0-9]{2}", 1)
    early = F.coalesce((year != "") & (year <= "2021"), F.lit(False))
    return R.union_all(aviation.load_flights(raw.filter(early)), aviation.load_flights(raw.filter(~early)))


# --- scalar functions -----------------------------------------------------------------------


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report date with its parsed DATE (NULL when not a valid day/month/year)."""
    return jobs.raw_movements(spark, data_dir).select("fecha", parse_dmy("fecha").alias("fecha_date"))


def year_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analytics row's manufacturing year with the first day of that year."""
    return jobs.analytics(spark, data_dir).select("year", year_to_date("year").alias("year_start"))


def extract_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of each loaded movement date."""
    return aviation.load_flights(jobs.raw_movements(spark, data_dir)).select("fecha", extract_year("fecha").alias("year"))


def lower_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing text columns lower-cased (white space kept)."""
    raw = jobs.raw_listings(spark, data_dir)
    cols = ["fuel_type", "location_city", "location_state", "vehicle_make", "vehicle_model", "vehicle_type"]
    return raw.select(*[lower_text(c).alias(c) for c in cols])


def upper_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw airline name with its upper-case form."""
    return jobs.raw_movements(spark, data_dir).select(
        "aerolinea_nombre", upper_text("aerolinea_nombre").alias("upper_name")
    )


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw listing rating with its integer, rounded half away from zero."""
    return jobs.raw_listings(spark, data_dir).select("rating", round_half_up_int("rating").alias("rating_int"))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing numeric text truncated toward zero to INT (junk to NULL)."""
    cols = ["renter_trips_taken", "review_count", "owner_id", "rate_daily", "vehicle_year"]
    return jobs.raw_listings(spark, data_dir).select(*[trunc_int(c).alias(c) for c in cols])


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded movements with missing passenger counts set to 0."""
    return R.null_to_zero(aviation.load_flights(jobs.raw_movements(spark, data_dir)), ["pasajeros"])


def concat_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart labels 'make model' of every analytics row (a NULL part left out)."""
    return jobs.analytics(spark, data_dir).select("make", "model", concat_label("make", "model").alias("label"))
