"""Reference SQL (DuckDB dialect) for the rental jobs, used by the tests as an independent check.

The raw tables are registered as views named ``rental_listings`` and ``us_states``.
"""

from __future__ import annotations

from waypoint.plans.aviation_sql import round_int, trunc_int

# Cleaned listings, cleaned states and the analytics rows (Texas excluded by name).
RENTALS_WITH = f"""
WITH clean AS (
    SELECT lower(fuel_type) AS fuel_type, {round_int('rating')} AS rating, renter_trips_taken, review_count,
           lower(location_city) AS city, location_country AS country, location_latitude AS latitude,
           location_longitude AS longitude, lower(location_state) AS state, owner_id, rate_daily,
           lower(vehicle_make) AS make, lower(vehicle_model) AS model, lower(vehicle_type) AS type,
           vehicle_year AS car_year
    FROM rental_listings
), rated AS (
    SELECT * FROM clean WHERE rating IS NOT NULL
), states AS (
    SELECT geo_point, geo_shape, record_year AS geo_year, official_code_state,
           lower(official_name_state) AS official_name_state, iso_3166_3_area_code AS iso_area_code,
           area_type AS type, lower(usps_state_abbreviation) AS state_abbr, state_fips_code, state_gnis_code
    FROM us_states
), analytics AS (
    SELECT r.fuel_type AS fueltype, r.rating, {trunc_int('r.renter_trips_taken')} AS rentertripstaken,
           {trunc_int('r.review_count')} AS reviewcount, r.city, s.official_name_state AS state_name,
           {trunc_int('r.owner_id')} AS owner_id, {trunc_int('r.rate_daily')} AS rate_daily,
           r.make, r.model, {trunc_int('r.car_year')} AS year
    FROM rated r JOIN states s ON r.state = s.state_abbr
    WHERE s.official_name_state <> 'texas'
)
"""

RENTALS_CLEAN_SQL = RENTALS_WITH + "SELECT * FROM rated"

STATES_CLEAN_SQL = RENTALS_WITH + "SELECT * FROM states"

RENTAL_ANALYTICS_BUILD_SQL = RENTALS_WITH + "SELECT * FROM analytics"

RENTAL_ELT_SQL = RENTAL_ANALYTICS_BUILD_SQL

ECO_RENTAL_COUNT_SQL = RENTALS_WITH + (
    "SELECT count(*) AS rentals FROM analytics WHERE fueltype IN ('hybrid', 'electric') AND rating >= 4"
)

BOTTOM_STATES_SQL = RENTALS_WITH + """
SELECT state_name, count(*) AS rentals FROM analytics GROUP BY state_name
ORDER BY rentals, state_name NULLS LAST LIMIT 5
"""

TOP_MODELS_SQL = RENTALS_WITH + """
SELECT make, model, count(*) AS rentals FROM analytics GROUP BY make, model
ORDER BY rentals DESC, make NULLS LAST, model NULLS LAST LIMIT 10
"""

TOP_MODELS_LABELED_SQL = RENTALS_WITH + """
SELECT concat_ws(' ', make, model) AS label, make, model, count(*) AS rentals FROM analytics GROUP BY make, model
ORDER BY rentals DESC, make NULLS LAST, model NULLS LAST LIMIT 10
"""

RENTALS_BY_YEAR_SQL = RENTALS_WITH + """
SELECT year, count(*) AS rentals FROM analytics WHERE year BETWEEN 2010 AND 2015 GROUP BY year ORDER BY year
"""

TOP_ECO_CITIES_SQL = RENTALS_WITH + """
SELECT city, count(*) AS rentals FROM analytics WHERE fueltype IN ('hybrid', 'electric')
GROUP BY city ORDER BY rentals DESC, city NULLS LAST LIMIT 5
"""

AVG_REVIEWS_BY_FUEL_SQL = RENTALS_WITH + """
SELECT fueltype, avg(reviewcount) AS average_reviews FROM analytics GROUP BY fueltype
"""

OWNER_FLEET_SIZE_SQL = RENTALS_WITH + """
SELECT owner_id, count(*) AS vehicles, avg(rate_daily) AS avg_rate_daily
FROM analytics WHERE owner_id IS NOT NULL GROUP BY owner_id
ORDER BY vehicles DESC, owner_id LIMIT 20
"""

RATE_BY_MAKE_MODEL_SQL = RENTALS_WITH + """
SELECT make, model, count(*) AS rentals, avg(rate_daily) AS avg_rate_daily,
       min(rate_daily) AS min_rate_daily, max(rate_daily) AS max_rate_daily
FROM analytics GROUP BY make, model
"""

ECO_SHARE_BY_STATE_SQL = RENTALS_WITH + """
SELECT state_name, count(*) AS rentals, count(*) FILTER (WHERE fueltype IN ('hybrid', 'electric')) AS eco_rentals,
       count(*) FILTER (WHERE fueltype IN ('hybrid', 'electric')) / count(*) AS eco_share
FROM analytics GROUP BY state_name
"""

RATING_BY_FUEL_AND_TYPE_SQL = RENTALS_WITH + f"""
SELECT fuel_type AS fueltype, type, rating, count(*) AS rentals,
       CAST(coalesce(sum({trunc_int('renter_trips_taken')}), 0) AS BIGINT) AS trips
FROM rated GROUP BY 1, 2, 3
"""

STATES_WITHOUT_RENTALS_SQL = RENTALS_WITH + """
SELECT DISTINCT official_name_state AS state_name FROM states
WHERE official_name_state IS NOT NULL AND official_name_state <> 'texas'
  AND official_name_state NOT IN (SELECT state_name FROM analytics)
"""

RENTALS_BY_STATE_FULL_SQL = RENTALS_WITH + """
, names AS (
    SELECT DISTINCT official_name_state AS state_name FROM states
    WHERE official_name_state IS NOT NULL AND official_name_state <> 'texas'
), counts AS (
    SELECT state_name, count(*) AS rentals FROM analytics GROUP BY state_name
)
SELECT n.state_name, coalesce(c.rentals, 0) AS rentals
FROM names n LEFT JOIN counts c ON n.state_name = c.state_name
ORDER BY rentals, n.state_name
"""

# One state name per lower-cased abbreviation.
ABBREVIATIONS_WITH = """
WITH abbr AS (
    SELECT lower(usps_state_abbreviation) AS state_abbr, min(lower(official_name_state)) AS state_name
    FROM us_states WHERE usps_state_abbreviation IS NOT NULL GROUP BY 1
)
"""

RENTAL_STATE_COVERAGE_SQL = ABBREVIATIONS_WITH + """
, per_value AS (SELECT location_state AS state, count(*) AS listings FROM rental_listings GROUP BY 1)
SELECT p.state, p.listings, a.state_name FROM per_value p LEFT JOIN abbr a ON lower(p.state) = a.state_abbr
"""

RENTALS_REJECTED_SQL = ABBREVIATIONS_WITH + f"""
, tagged AS (
    SELECT CASE WHEN {round_int('l.rating')} IS NULL THEN 'unrated'
                WHEN a.state_abbr IS NULL THEN 'unknown_state'
                WHEN a.state_name = 'texas' THEN 'excluded_state' END AS reason
    FROM rental_listings l LEFT JOIN abbr a ON lower(l.location_state) = a.state_abbr
)
SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason
"""

RENTALS_QUALITY_REPORT_SQL = ABBREVIATIONS_WITH + f"""
, checked AS (
    SELECT l.*, a.state_abbr AS matched FROM rental_listings l LEFT JOIN abbr a ON lower(l.location_state) = a.state_abbr
), per_row AS (
    SELECT count(*) FILTER (WHERE {round_int('rating')} IS NULL) AS rating_missing,
           count(*) FILTER (WHERE fuel_type IS NULL) AS fuel_missing,
           count(*) FILTER (WHERE fuel_type IS NOT NULL AND fuel_type <> lower(trim(fuel_type))) AS fuel_not_canonical,
           count(*) FILTER (WHERE matched IS NULL) AS state_unmatched,
           count(*) FILTER (WHERE vehicle_year IS NOT NULL AND NOT regexp_full_match(vehicle_year, '[+-]?[0-9]+')) AS year_not_integer,
           count(*) FILTER (WHERE owner_id IS NULL) AS owner_missing
    FROM checked
), copies AS (
    SELECT count(*) AS n FROM rental_listings
    GROUP BY fuel_type, rating, renter_trips_taken, review_count, location_city, location_country,
             location_latitude, location_longitude, location_state, owner_id, rate_daily,
             vehicle_make, vehicle_model, vehicle_type, vehicle_year
)
SELECT 'rating_missing' AS "check", rating_missing AS rows FROM per_row
UNION ALL SELECT 'fuel_missing', fuel_missing FROM per_row
UNION ALL SELECT 'fuel_not_canonical', fuel_not_canonical FROM per_row
UNION ALL SELECT 'state_unmatched', state_unmatched FROM per_row
UNION ALL SELECT 'year_not_integer', year_not_integer FROM per_row
UNION ALL SELECT 'owner_missing', owner_missing FROM per_row
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM copies
"""

HEADER_RENAME_MAP_SQL = """
WITH cols AS (
    SELECT table_name AS source, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name
    FROM information_schema.columns WHERE table_name IN ('rental_listings', 'us_states')
)
SELECT source, position, raw_name,
       CASE raw_name
           WHEN 'location_city' THEN 'city' WHEN 'location_country' THEN 'country'
           WHEN 'location_latitude' THEN 'latitude' WHEN 'location_longitude' THEN 'longitude'
           WHEN 'location_state' THEN 'state' WHEN 'vehicle_make' THEN 'make' WHEN 'vehicle_model' THEN 'model'
           WHEN 'vehicle_type' THEN 'type' WHEN 'vehicle_year' THEN 'car_year' WHEN 'record_year' THEN 'geo_year'
           WHEN 'iso_3166_3_area_code' THEN 'iso_area_code' WHEN 'area_type' THEN 'type'
           WHEN 'usps_state_abbreviation' THEN 'state_abbr' ELSE raw_name END AS new_name
FROM cols
"""


def _usual(value: str, name: str, keys: str, source: str) -> str:
    """A table of the usual value per ``keys``: ``value`` picks it from n values and their counts."""
    return f"{source}_{name} AS (SELECT {keys + ', ' if keys else ''}{value} AS v FROM given WHERE {name} IS NOT NULL {'GROUP BY ' + keys if keys else ''})"


_MIDDLE = "list_sort(list({0}))[CAST(ceil(count({0}) / 2.0) AS INTEGER)]"
_COMMONEST = "list_sort(list_transform(map_entries(histogram({0})), lambda e: {{'n': -CAST(e.value AS BIGINT), 'v': e.key}}))[1].v"
_PICKED = {"fueltype": _COMMONEST, "reviewcount": _MIDDLE, "year": _MIDDLE}
_KEYS = {"model": "make, model", "make": "make", "every": ""}
_JOINS = {"model": "g.make = {0}.make AND g.model = {0}.model", "make": "g.make = {0}.make", "every": "true"}

RENTALS_IMPUTED_SQL = (
    RENTALS_WITH
    + ", given AS (SELECT * REPLACE (nullif(fueltype, '') AS fueltype) FROM analytics), "
    + ", ".join(_usual(pick.format(name), name, keys, source) for name, pick in _PICKED.items() for source, keys in _KEYS.items())
    + " SELECT g.* REPLACE ("
    + ", ".join(f"coalesce(g.{name}, model_{name}.v, make_{name}.v, every_{name}.v) AS {name}" for name in _PICKED)
    + "), "
    + ", ".join(
        f"CASE WHEN g.{name} IS NOT NULL THEN 'given' WHEN model_{name}.v IS NOT NULL THEN 'model' WHEN make_{name}.v IS NOT NULL THEN 'make' "
        f"WHEN every_{name}.v IS NOT NULL THEN 'all' END AS {name}_from"
        for name in _PICKED
    )
    + " FROM given g "
    + " ".join(f"LEFT JOIN {source}_{name} ON {on.format(f'{source}_{name}')}" for name in _PICKED for source, on in _JOINS.items())
)
