"""Reference SQL (DuckDB dialect) for the traffic reports, used by the tests as an independent check."""

from __future__ import annotations

from waypoint.plans.aviation_sql import MOVEMENTS_WITH, dmy_date, fold, trunc_int

MONTHLY_PASSENGERS_BY_AIRLINE_SQL = MOVEMENTS_WITH + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, aerolinea_nombre,
       count(*) AS movements, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
FROM curated GROUP BY 1, 2
"""

AIRLINE_SHARE_BY_MONTH_SQL = MOVEMENTS_WITH + """
, totals AS (
    SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, aerolinea_nombre, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
    FROM curated WHERE aerolinea_nombre IS NOT NULL GROUP BY 1, 2
)
SELECT month, aerolinea_nombre, total_pasajeros,
       CASE WHEN sum(total_pasajeros) OVER (PARTITION BY month) <> 0
            THEN total_pasajeros / sum(total_pasajeros) OVER (PARTITION BY month) END AS share
FROM totals
"""

AIRPORT_UNUSUAL_DAYS_SQL = MOVEMENTS_WITH + """
, moved AS (SELECT upper(trim(aeropuerto)) AS airport, fecha FROM curated WHERE aeropuerto IS NOT NULL)
, days AS (
    SELECT airport, CAST(day AS DATE) AS fecha
    FROM (SELECT DISTINCT airport FROM moved), generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY) AS s(day)
), daily AS (
    SELECT d.airport, d.fecha, count(m.fecha) AS movements
    FROM days d LEFT JOIN moved m ON m.airport = d.airport AND m.fecha = d.fecha GROUP BY ALL
), compared AS (
    SELECT d.airport, d.fecha, d.movements, median(o.movements) AS usual
    FROM daily d JOIN daily o ON o.airport = d.airport AND abs(o.fecha - d.fecha) IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT airport, fecha, movements, CAST(usual AS DOUBLE) AS usual FROM compared
WHERE (movements - usual) * (movements - usual) >= CASE WHEN usual < 1 THEN 9 ELSE 9 * usual END
"""

AIRPORT_TRAFFIC_SQL = MOVEMENTS_WITH + """
, names AS (
    SELECT aeropuerto, min(denominacion) AS denominacion, arg_min(provincia, denominacion) AS provincia
    FROM airports GROUP BY aeropuerto
), traffic AS (
    SELECT aeropuerto, count(*) AS movements, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros,
           count(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS takeoffs,
           count(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS landings
    FROM curated GROUP BY aeropuerto
)
SELECT t.aeropuerto, n.denominacion, n.provincia, t.movements, t.total_pasajeros, t.takeoffs, t.landings
FROM traffic t LEFT JOIN names n ON t.aeropuerto = n.aeropuerto
ORDER BY t.movements DESC, t.aeropuerto
"""

# Directed legs: take-offs depart from the reporting airport, landings arrive there.
LEGS_WITH = """
, legs AS (
    SELECT CASE WHEN tipo_de_movimiento = 'Despegue' THEN upper(trim(aeropuerto)) ELSE upper(trim(origen_destino)) END AS departure,
           CASE WHEN tipo_de_movimiento = 'Despegue' THEN upper(trim(origen_destino)) ELSE upper(trim(aeropuerto)) END AS arrival,
           pasajeros
    FROM curated
    WHERE tipo_de_movimiento IN ('Despegue', 'Aterrizaje') AND aeropuerto IS NOT NULL AND origen_destino IS NOT NULL
)
"""

ROUTE_PASSENGERS_SQL = MOVEMENTS_WITH + LEGS_WITH + """
SELECT departure, arrival, count(*) AS movements, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
FROM legs GROUP BY 1, 2
"""

PROVINCE_MONTHLY_TRAFFIC_SQL = MOVEMENTS_WITH + """
, provinces AS (
    SELECT aeropuerto, min(strip_accents(upper(trim(provincia)))) AS province FROM airports GROUP BY aeropuerto
)
SELECT CAST(date_trunc('month', c.fecha) AS DATE) AS month, p.province,
       count(*) AS movements, CAST(sum(c.pasajeros) AS BIGINT) AS total_pasajeros
FROM curated c LEFT JOIN provinces p ON c.aeropuerto = p.aeropuerto
GROUP BY 1, 2
"""

DOMESTIC_INTERNATIONAL_MONTHLY_SQL = f"""
WITH dated AS (
    SELECT {dmy_date('fecha')} AS fecha,
           CASE WHEN {fold('clasificacion_de_vuelo')} = 'domestico' THEN 'domestic'
                WHEN {fold('clasificacion_de_vuelo')} = 'internacional' THEN 'international'
                ELSE 'unknown' END AS kind,
           {trunc_int('pasajeros')} AS pax
    FROM flight_movements
)
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, kind, count(*) AS movements,
       count(*) FILTER (WHERE pax IS NULL) AS pasajeros_rows_null
FROM dated WHERE fecha IS NOT NULL GROUP BY 1, 2
"""

DAILY_AIRPORT_MOVEMENTS_SQL = MOVEMENTS_WITH + """
SELECT fecha, aeropuerto,
       count(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS takeoffs,
       count(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS landings,
       count(*) AS movements, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
FROM curated GROUP BY 1, 2
"""

AIRCRAFT_BY_AIRLINE_SQL = MOVEMENTS_WITH + """
, counts AS (
    SELECT aerolinea_nombre, aeronave, count(*) AS movements
    FROM curated WHERE aerolinea_nombre IS NOT NULL AND aeronave IS NOT NULL GROUP BY 1, 2
)
SELECT aerolinea_nombre, aeronave, movements,
       CAST(rank() OVER (PARTITION BY aerolinea_nombre ORDER BY movements DESC) AS INTEGER) AS rank
FROM counts
"""

MOVEMENTS_BY_HOUR_SQL = MOVEMENTS_WITH + """
, hours AS (
    SELECT CASE WHEN regexp_full_match(horautc, '([0-9]+):([0-5][0-9])')
                 AND TRY_CAST(regexp_extract(horautc, '([0-9]+):([0-5][0-9])', 1) AS INTEGER) BETWEEN 0 AND 23
                THEN TRY_CAST(regexp_extract(horautc, '([0-9]+):([0-5][0-9])', 1) AS INTEGER) END AS hour,
           tipo_de_movimiento
    FROM curated
)
SELECT hour, tipo_de_movimiento, count(*) AS movements FROM hours GROUP BY 1, 2
"""

# Daily counts a stream keeps current: the same answer as the batch report.
DAILY_MOVEMENTS_STREAM_SQL = DAILY_AIRPORT_MOVEMENTS_SQL

AIRLINE_MONTH_STREAM_SQL = MONTHLY_PASSENGERS_BY_AIRLINE_SQL

AIRLINE_MONTH_SHARE_STREAM_SQL = MOVEMENTS_WITH + """
, totals AS (
    SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, aerolinea_nombre, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
    FROM curated WHERE aerolinea_nombre IS NOT NULL GROUP BY 1, 2
)
SELECT month, aerolinea_nombre, total_pasajeros,
       total_pasajeros / nullif(CAST(sum(total_pasajeros) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM totals
"""

DAILY_MOVEMENTS_WITH_LATENESS_SQL = f"""
WITH rows AS (
    SELECT {dmy_date('fecha')} AS fecha, received_at, clasificacion_de_vuelo FROM flight_movements
)
SELECT fecha,
       count(*) FILTER (WHERE (received_at AT TIME ZONE 'UTC') < CAST(fecha + INTERVAL 46 DAY AS TIMESTAMP)) AS movements,
       count(*) FILTER (WHERE (received_at AT TIME ZONE 'UTC') >= CAST(fecha + INTERVAL 46 DAY AS TIMESTAMP)) AS dropped_late
FROM rows
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND {fold('clasificacion_de_vuelo')} = 'domestico'
GROUP BY fecha
"""
