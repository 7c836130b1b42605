"""Reference SQL (DuckDB dialect) for the building-block jobs, used by the tests as an independent check."""

from __future__ import annotations

from waypoint.plans.aviation_sql import MOVEMENTS_WITH, TEXT_COLUMNS, dmy_date, round_int, trunc_int
from waypoint.plans.rentals_sql import RENTALS_WITH

SELECT_ALIAS_SQL = MOVEMENTS_WITH + """
SELECT fecha, horautc AS hora, aeropuerto AS codigo_aeropuerto_salida, origen_destino AS ciudad_salida, pasajeros
FROM curated
"""

RENAME_COLUMNS_SQL = """
SELECT fuel_type, rating, renter_trips_taken, review_count, location_city AS city, location_country AS country,
       location_latitude AS latitude, location_longitude AS longitude, location_state AS state, owner_id, rate_daily,
       vehicle_make AS make, vehicle_model AS model, vehicle_type AS type, vehicle_year AS car_year
FROM rental_listings
"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (fir, inhab) FROM airports"

DERIVE_COLUMNS_SQL = RENTALS_WITH + "SELECT * FROM clean"

CONFORM_SCHEMA_SQL = RENTALS_WITH + "SELECT * FROM analytics"

FILTER_DATE_RANGE_SQL = MOVEMENTS_WITH + (
    f"SELECT fecha, {TEXT_COLUMNS}, pasajeros FROM flights WHERE fecha BETWEEN DATE '2021-12-01' AND DATE '2022-01-31'"
)

FILTER_EQUALS_SQL = MOVEMENTS_WITH + "SELECT * FROM curated WHERE aerolinea_nombre = 'Aerolíneas Argentinas'"

FILTER_NOT_EQUALS_SQL = RENTALS_WITH + "SELECT * FROM states WHERE official_name_state <> 'texas'"

FILTER_NOT_NULL_SQL = MOVEMENTS_WITH + (
    "SELECT * FROM curated WHERE aerolinea_nombre IS NOT NULL AND aeronave IS NOT NULL"
)

FILTER_IN_SQL = RENTALS_WITH + "SELECT * FROM analytics WHERE fueltype IN ('hybrid', 'electric')"

FILTER_NUMERIC_RANGE_SQL = RENTALS_WITH + "SELECT * FROM analytics WHERE rating >= 4"

FILTER_CONTAINS_SQL = MOVEMENTS_WITH + (
    "SELECT * FROM curated WHERE contains(upper(aerolinea_nombre), 'AEROLINEAS ARGENTINAS')"
)

FILTER_COMPOUND_SQL = MOVEMENTS_WITH + """
SELECT * FROM curated
WHERE aeronave IS NOT NULL AND (contains(upper(origen_destino), 'AEP') OR contains(upper(origen_destino), 'EZE'))
"""

JOIN_LOOKUP_SQL = RENTALS_WITH + """
SELECT r.*, s.state_abbr, s.official_name_state FROM rated r JOIN states s ON lower(r.state) = lower(s.state_abbr)
"""

SUM_BY_SQL = MOVEMENTS_WITH + """
SELECT aerolinea_nombre, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros FROM curated GROUP BY 1
"""

COUNT_BY_SQL = MOVEMENTS_WITH + "SELECT aeronave, count(*) AS movements FROM curated GROUP BY 1"

COUNT_BY_KEYS_SQL = RENTALS_WITH + "SELECT make, model, count(*) AS rentals FROM analytics GROUP BY 1, 2"

COUNT_BY_EXPR_SQL = RENTALS_WITH + """
SELECT CASE WHEN year BETWEEN 1 AND 9999 THEN year END AS year, count(*) AS rentals FROM analytics GROUP BY 1
"""

SORT_ROWS_SQL = MOVEMENTS_WITH + "SELECT * FROM curated ORDER BY fecha DESC"

UNION_ALL_SQL = MOVEMENTS_WITH + f"SELECT fecha, {TEXT_COLUMNS}, pasajeros FROM flights"

UNION_BY_NAME_SQL = MOVEMENTS_WITH + """
SELECT fecha, aeropuerto AS salida, pasajeros, NULL AS arribo FROM curated WHERE tipo_de_movimiento = 'Despegue'
UNION ALL
SELECT fecha, NULL, pasajeros, aeropuerto FROM curated WHERE tipo_de_movimiento = 'Aterrizaje'
"""

PARSE_DATE_SQL = f"SELECT fecha, {dmy_date('fecha')} AS fecha_date FROM flight_movements"

YEAR_TO_DATE_SQL = RENTALS_WITH + """
SELECT year, CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS year_start FROM analytics
"""

EXTRACT_YEAR_SQL = MOVEMENTS_WITH + "SELECT fecha, CAST(year(fecha) AS INTEGER) AS year FROM flights"

LOWER_TEXT_SQL = """
SELECT lower(fuel_type) AS fuel_type, lower(location_city) AS location_city, lower(location_state) AS location_state,
       lower(vehicle_make) AS vehicle_make, lower(vehicle_model) AS vehicle_model, lower(vehicle_type) AS vehicle_type
FROM rental_listings
"""

UPPER_TEXT_SQL = "SELECT aerolinea_nombre, upper(aerolinea_nombre) AS upper_name FROM flight_movements"

ROUND_TO_INT_SQL = f"SELECT rating, {round_int('rating')} AS rating_int FROM rental_listings"

CAST_INT_SQL = f"""
SELECT {trunc_int('renter_trips_taken')} AS renter_trips_taken, {trunc_int('review_count')} AS review_count,
       {trunc_int('owner_id')} AS owner_id, {trunc_int('rate_daily')} AS rate_daily, {trunc_int('vehicle_year')} AS vehicle_year
FROM rental_listings
"""

NULL_TO_ZERO_SQL = MOVEMENTS_WITH + f"SELECT fecha, {TEXT_COLUMNS}, coalesce(pasajeros, 0) AS pasajeros FROM flights"

CONCAT_LABEL_SQL = RENTALS_WITH + "SELECT make, model, concat_ws(' ', make, model) AS label FROM analytics"

CSV_SCAN_TYPED_SQL = """
SELECT fecha, horautc, clase_de_vuelo, clasificacion_de_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
       aerolinea_nombre, aeronave, pasajeros, calidad_del_dato
FROM flight_movements
"""

CSV_SCAN_HEADER_SQL = "SELECT * FROM rental_listings"
