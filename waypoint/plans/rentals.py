"""Car-rental warehouse: clean listings and US states, join them, answer questions.

Listings are rated vehicles with their trip counts. The load keeps rated listings (the
rating rounded half away from zero), lower-cases free text, joins each listing to its
state by abbreviation and leaves Texas out. The states reference is a fixed-size
dimension (one row per state or area), projected to two columns before the join so
Spark's size-checked broadcast keeps the listings from shuffling.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.numbers import is_integer_text, round_half_up_int, trunc_int
from waypoint.functions.text import concat_label
from waypoint.operators.ranking import bottom_k, top_k
from waypoint.operators.relational import avg_by, rename_plan
from waypoint.schemas import RENTAL_RENAMES, STATE_RENAMES
from waypoint.sources.catalog import Warehouse
from waypoint.sources.files import csv_scan_header

# Fuel types counted as eco.
ECO_FUELS = ("hybrid", "electric")
# State left out of the analytics table (lower-cased name).
EXCLUDED_STATE = "texas"
# Text columns of a listing compared in lower case.
LOWERED = ("fuel_type", "city", "state", "make", "model", "type")


def snake_header(name: str) -> str:
    """Source header to lower snake case: ``fuelType`` -> ``fuel_type``, ``location.city`` -> ``location_city``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    return re.sub(r"[.\s\-]+", "_", spaced).lower()


def header_rename_plan(columns: Sequence[str], overrides: Mapping[str, str]) -> list[str]:
    """Short names for raw headers: snake case, then overrides; equal names (ignoring case) fail."""
    snake = [snake_header(c) for c in columns]
    return rename_plan(snake, overrides)


def header_rename_rows(source: str, columns: Sequence[str], overrides: Mapping[str, str]) -> list[tuple]:
    """``(source, position, raw_name, new_name)`` per raw column, 1-based positions."""
    new = header_rename_plan(columns, overrides)
    return [(source, i + 1, raw, name) for i, (raw, name) in enumerate(zip(columns, new))]


def clean_rentals(raw: DataFrame) -> DataFrame:
    """Rated listings with short names, an integer rating and lower-cased text.

    The rating is rounded half away from zero (``'3.5'`` -> 4, ``'2.49'`` -> 2); NULL,
    empty, ``'NaN'`` and other text give NULL, and those unrated rows are dropped.
    White space is kept; other columns stay text.
    """
    renamed = raw.toDF(*header_rename_plan(raw.columns, RENTAL_RENAMES))
    exprs = {"rating": round_half_up_int("rating")}
    exprs.update({c: F.lower(F.col(c)) for c in LOWERED})
    return renamed.withColumns(exprs).filter(F.col("rating").isNotNull())


def clean_states(raw: DataFrame) -> DataFrame:
    """States with short names, the name and abbreviation lower-cased, everything text."""
    renamed = raw.toDF(*header_rename_plan(raw.columns, STATE_RENAMES))
    return renamed.withColumns(
        {"official_name_state": F.lower("official_name_state"), "state_abbr": F.lower("state_abbr")}
    )


def build_rental_analytics(rentals: DataFrame, states: DataFrame, exclude: str = EXCLUDED_STATE) -> DataFrame:
    """Join cleaned listings to cleaned states by abbreviation, drop ``exclude``, type 11 columns.

    The join is exact on the lower-cased values (``' ca'``, ``'zz'`` and NULL never match;
    an abbreviation listed twice doubles rows). Texas is excluded by its state name after
    the join. Integers are numeric text truncated toward zero, junk gives NULL.
    """
    names = states.select("state_abbr", F.col("official_name_state").alias("state_name"))
    joined = rentals.join(names, rentals["state"] == names["state_abbr"], "inner")
    kept = joined.filter(F.col("state_name") != F.lit(exclude))
    return kept.select(
        F.col("fuel_type").alias("fueltype"),
        "rating",
        trunc_int("renter_trips_taken").alias("rentertripstaken"),
        trunc_int("review_count").alias("reviewcount"),
        "city",
        "state_name",
        trunc_int("owner_id").alias("owner_id"),
        trunc_int("rate_daily").alias("rate_daily"),
        "make",
        "model",
        trunc_int("car_year").alias("year"),
    )


def rental_analytics(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Analytics rows straight from raw listings and raw states."""
    return build_rental_analytics(clean_rentals(listings), clean_states(states))


def rental_elt(
    spark: SparkSession,
    listing_paths: str | Sequence[str],
    state_paths: str | Sequence[str],
    warehouse: Warehouse,
    listing_sep: str = ",",
    state_sep: str = ";",
    multi_line: bool = False,
) -> DataFrame:
    """The whole rental job, re-runnable: delimited files to the ``rental_analytics`` table.

    Listings are comma-delimited and states semicolon-delimited, both with a header and
    read as text. Columns go by their headers, the publishers' own or the short ones, in any order. Set ``multi_line`` where
    values may hold line breaks. A missing input path fails before anything is written; the table is
    overwritten on every run. Returns the stored table.
    """
    listings = csv_scan_header(spark, listing_paths, listing_sep, multi_line)
    states = csv_scan_header(spark, state_paths, state_sep, multi_line)
    return warehouse.save_overwrite(rental_analytics(listings, states), "rental_analytics")


# --- questions --------------------------------------------------------------------------


def _rentals() -> Column:
    return F.count(F.lit(1)).alias("rentals")


def is_eco(col: Column | str = "fueltype") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*ECO_FUELS)


def eco_rental_count(analytics: DataFrame, min_rating: int = 4) -> DataFrame:
    """Rows of hybrid or electric vehicles rated at least ``min_rating`` (rows, not trips)."""
    return analytics.filter(is_eco() & (F.col("rating") >= min_rating)).agg(_rentals())


def bottom_states(analytics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with fewest rows; ties by name. States without rows cannot appear."""
    counts = analytics.groupBy("state_name").agg(_rentals())
    return bottom_k(counts, "rentals", k, ["state_name"])


def top_models(analytics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (make, model) pairs; ties by make then model."""
    counts = analytics.groupBy("make", "model").agg(_rentals())
    return top_k(counts, "rentals", k, ["make", "model"])


def top_models_labeled(analytics: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_models` with a chart label ``make model`` (a NULL part left out)."""
    return top_models(analytics, k).select(concat_label("make", "model").alias("label"), "make", "model", "rentals")


def rentals_by_year(analytics: DataFrame, first: int = 2010, last: int = 2015) -> DataFrame:
    """Rows per manufacturing year in ``[first, last]``, ascending (grouped on the integer)."""
    kept = analytics.filter(F.col("year").between(first, last))
    return kept.groupBy("year").agg(_rentals()).orderBy("year")


def top_eco_cities(analytics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with most eco rows; same-named cities in different states merge."""
    counts = analytics.filter(is_eco()).groupBy("city").agg(_rentals())
    return top_k(counts, "rentals", k, ["city"])


def avg_reviews_by_fuel(analytics: DataFrame) -> DataFrame:
    """Mean review count (not rating) per fuel type, the NULL type included."""
    return avg_by(analytics, ["fueltype"], "reviewcount", "average_reviews")


def owner_fleet_size(analytics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` owners with most listed vehicles and their mean daily rate; ties by owner."""
    fleets = (
        analytics.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("vehicles"), F.avg("rate_daily").alias("avg_rate_daily"))
    )
    return top_k(fleets, "vehicles", k, ["owner_id"])


def rate_by_make_model(analytics: DataFrame) -> DataFrame:
    """Rows and the mean, minimum and maximum daily rate per (make, model)."""
    return analytics.groupBy("make", "model").agg(
        _rentals(),
        F.avg("rate_daily").alias("avg_rate_daily"),
        F.min("rate_daily").alias("min_rate_daily"),
        F.max("rate_daily").alias("max_rate_daily"),
    )


def eco_share_by_state(analytics: DataFrame) -> DataFrame:
    """Share of hybrid and electric rows among each state's rows."""
    counts = analytics.groupBy("state_name").agg(
        _rentals(), F.count(F.when(is_eco(), F.lit(1))).alias("eco_rentals")
    )
    return counts.withColumn("eco_share", (F.col("eco_rentals") / F.col("rentals")).cast("double"))


def rating_by_fuel_and_type(rentals: DataFrame) -> DataFrame:
    """Rows and trips per (fuel type, body type, integer rating) of cleaned listings, any state."""
    trips = F.coalesce(F.sum(trunc_int("renter_trips_taken")), F.lit(0)).cast("bigint")
    return rentals.groupBy(F.col("fuel_type").alias("fueltype"), "type", "rating").agg(
        _rentals(), trips.alias("trips")
    )


def state_names(states: DataFrame, exclude: str = EXCLUDED_STATE) -> DataFrame:
    """Distinct lower-cased state names of cleaned states, without ``exclude``."""
    return (
        states.select(F.col("official_name_state").alias("state_name"))
        .filter(F.col("state_name").isNotNull() & (F.col("state_name") != F.lit(exclude)))
        .distinct()
    )


def states_without_rentals(analytics: DataFrame, states: DataFrame) -> DataFrame:
    """States (except the excluded one) with no analytics rows."""
    present = analytics.select("state_name").distinct()
    return state_names(states).join(present, "state_name", "left_anti")


def rentals_by_state_full(analytics: DataFrame, states: DataFrame) -> DataFrame:
    """Rows per state including states with none, fewest first."""
    counts = analytics.groupBy("state_name").agg(_rentals())
    return (
        state_names(states)
        .join(counts, "state_name", "left")
        .select("state_name", F.coalesce(F.col("rentals"), F.lit(0)).cast("bigint").alias("rentals"))
        .orderBy("rentals", "state_name")
    )


# --- listing checks ---------------------------------------------------------------------


def _abbreviations(states: DataFrame) -> DataFrame:
    return (
        clean_states(states)
        .filter(F.col("state_abbr").isNotNull())
        .groupBy("state_abbr")
        .agg(F.min("official_name_state").alias("state_name"))
    )


def rental_state_coverage(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listings per raw state value (NULL included) and the state name it resolves to."""
    per_value = listings.groupBy(F.col("location_state").alias("state")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    abbr = _abbreviations(states)
    joined = per_value.join(abbr, F.lower(per_value["state"]) == abbr["state_abbr"], "left")
    return joined.select("state", "listings", "state_name")


def rejection_reason(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listings tagged with why the rental load leaves them out (NULL when kept)."""
    abbr = _abbreviations(states)
    tagged = listings.join(abbr, F.lower(listings["location_state"]) == abbr["state_abbr"], "left")
    reason = (
        F.when(round_half_up_int("rating").isNull(), F.lit("unrated"))
        .when(F.col("state_abbr").isNull(), F.lit("unknown_state"))
        .when(F.col("state_name") == F.lit(EXCLUDED_STATE), F.lit("excluded_state"))
    )
    return tagged.withColumn("reason", reason)


def rentals_rejected(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Rows per reason the rental load leaves a listing out; first applicable reason wins."""
    tagged = rejection_reason(listings, states)
    return tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


RENTAL_CHECKS = (
    "rating_missing",
    "fuel_missing",
    "fuel_not_canonical",
    "state_unmatched",
    "year_not_integer",
    "owner_missing",
    "repeated_row",
)


def rentals_quality_report(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Rows failing each listing check, one row per check (0 when none fail).

    One pass: identical rows are grouped first (partial aggregation folds copies inside
    each task, so a row repeated across a third of the input costs one row per task);
    every check is a function of the row, so it is evaluated once per distinct row and
    weighted by the number of copies. The copies beyond the first are the repeated rows.
    """
    distinct_rows = listings.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("__copies"))
    abbr = _abbreviations(states).select("state_abbr")
    checked = distinct_rows.join(abbr, F.lower(distinct_rows["location_state"]) == abbr["state_abbr"], "left")
    fuel = F.col("fuel_type")
    year = F.col("vehicle_year")
    copies = F.col("__copies")
    checks = {
        "rating_missing": round_half_up_int("rating").isNull(),
        "fuel_missing": fuel.isNull(),
        "fuel_not_canonical": fuel.isNotNull() & (fuel != F.lower(F.trim(fuel))),
        "state_unmatched": F.col("state_abbr").isNull(),
        "year_not_integer": year.isNotNull() & ~is_integer_text(year),
        "owner_missing": F.col("owner_id").isNull(),
    }
    totals = checked.agg(
        *[F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint").alias(name) for name, cond in checks.items()],
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in RENTAL_CHECKS])).alias("r")
    ).select("r.check", "r.rows")
