"""Reference SQL (DuckDB dialect) for the flight reports, used by the tests as an independent check."""

from __future__ import annotations

from waypoint.plans.flights import END_COLUMNS
from waypoint.plans.aviation_sql import MOVEMENTS_WITH, TEXT_COLUMNS, dmy_date, fold, to_double, trunc_int


def instant(date: str, time: str) -> str:
    """UTC instant of a DATE and a time of day; NULL unless the time is h:mm or hh:mm."""
    return (
        f"CASE WHEN regexp_full_match({time}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
        f"THEN {date} + to_minutes(60 * CAST(split_part({time}, ':', 1) AS INTEGER) + CAST(split_part({time}, ':', 2) AS INTEGER)) END"
    )


FLIGHTS_PAIR_ENDS_SQL = f"""
WITH ends AS (
    SELECT flight_id, lower(trim(tipo_de_movimiento)) AS kind, report_id, aeropuerto, origen_destino,
           {instant(dmy_date('fecha'), 'horautc')} AS at, {trunc_int('pasajeros')} AS pasajeros
    FROM flight_ends
    WHERE flight_id IS NOT NULL AND lower(trim(tipo_de_movimiento)) IN ('despegue', 'aterrizaje')
    QUALIFY row_number() OVER (PARTITION BY flight_id, kind ORDER BY report_id DESC) = 1
), t AS (SELECT * FROM ends WHERE kind = 'despegue'), l AS (SELECT * FROM ends WHERE kind = 'aterrizaje')
SELECT coalesce(t.flight_id, l.flight_id) AS flight_id,
       CASE WHEN t.flight_id IS NULL THEN l.origen_destino ELSE t.aeropuerto END AS departure,
       CASE WHEN l.flight_id IS NULL THEN t.origen_destino ELSE l.aeropuerto END AS arrival,
       t.at AS takeoff_at, l.at AS landing_at,
       CASE WHEN l.at >= t.at THEN CAST(date_diff('minute', t.at, l.at) AS INTEGER) END AS minutes,
       coalesce(t.pasajeros, l.pasajeros) AS pasajeros,
       CASE WHEN l.flight_id IS NULL THEN 'takeoff' WHEN t.flight_id IS NULL THEN 'landing' ELSE 'both' END AS ends
FROM t FULL JOIN l ON t.flight_id = l.flight_id
"""

FLIGHT_ENDS_HISTORY_SQL = """
WITH ends AS (
    SELECT flight_id, CASE lower(trim(tipo_de_movimiento)) WHEN 'despegue' THEN 'takeoff' ELSE 'landing' END AS movement, report_id,
           {columns}, row({columns}) AS content
    FROM flight_ends
    WHERE flight_id IS NOT NULL AND lower(trim(tipo_de_movimiento)) IN ('despegue', 'aterrizaje')
), marked AS (
    SELECT *, CASE WHEN content IS DISTINCT FROM lag(content) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS starts
    FROM ends WINDOW w AS (PARTITION BY flight_id, movement ORDER BY report_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY flight_id, movement ORDER BY report_id) AS version FROM marked
), versions AS (
    SELECT flight_id, movement, CAST(version AS INTEGER) AS version, min(report_id) AS from_report, count(*) AS reports, {columns}
    FROM numbered GROUP BY ALL
)
SELECT v.flight_id, v.movement, v.version, v.from_report, n.from_report AS until_report, v.reports, {own},
       CASE WHEN v.version > 1 THEN concat_ws(',', {changed}) END AS changed
FROM versions v
LEFT JOIN versions n ON n.flight_id = v.flight_id AND n.movement = v.movement AND n.version = v.version + 1
LEFT JOIN versions p ON p.flight_id = v.flight_id AND p.movement = v.movement AND p.version = v.version - 1
""".format(
    columns=", ".join(END_COLUMNS),
    own=", ".join(f"v.{c}" for c in END_COLUMNS),
    changed=", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in END_COLUMNS),
)

FLIGHT_CONNECTIONS_SQL = f"""
WITH flights AS (
    SELECT * FROM ({FLIGHTS_PAIR_ENDS_SQL}) WHERE minutes IS NOT NULL AND departure <> arrival
), journeys AS (
    SELECT a.departure, a.arrival AS via, b.arrival, a.flight_id, min(date_diff('minute', a.takeoff_at, b.landing_at)) AS minutes
    FROM flights a JOIN flights b ON b.departure = a.arrival AND b.arrival <> a.departure
     AND b.takeoff_at BETWEEN a.landing_at + INTERVAL 60 MINUTE AND a.landing_at + INTERVAL 240 MINUTE
    GROUP BY ALL
), direct AS (SELECT departure, arrival, count(*) AS n FROM flights GROUP BY ALL)
SELECT departure, via, arrival, count(*) AS connections, CAST(min(minutes) AS INTEGER) AS fastest_minutes, coalesce(any_value(n), 0) AS direct_flights
FROM journeys LEFT JOIN direct USING (departure, arrival) GROUP BY departure, via, arrival
"""

AIRPORT_PEAK_HOUR_SQL = MOVEMENTS_WITH + f"""
, timed AS (
    SELECT upper(trim(aeropuerto)) AS airport, {instant('fecha', 'horautc')} AS start FROM curated
), stretches AS (
    SELECT airport, start, count(*) OVER (PARTITION BY airport ORDER BY start RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS n
    FROM timed WHERE airport IS NOT NULL AND start IS NOT NULL
)
SELECT airport, start AS peak_start, n AS peak_movements FROM stretches
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY n DESC, start) = 1
"""

AIRLINE_PASSENGER_KM_SQL = MOVEMENTS_WITH + f"""
, places AS (
    SELECT upper(trim(aeropuerto)) AS code, radians({to_double('latitud')}) AS lat, radians({to_double('longitud')}) AS lon FROM airports
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY denominacion NULLS LAST, latitud NULLS LAST, longitud NULLS LAST) = 1
), legs AS (
    SELECT aerolinea_nombre, pasajeros,
           2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS km
    FROM curated LEFT JOIN places a ON a.code = upper(trim(aeropuerto)) LEFT JOIN places b ON b.code = upper(trim(origen_destino))
    WHERE tipo_de_movimiento = 'Despegue' AND aerolinea_nombre IS NOT NULL
)
SELECT aerolinea_nombre, count(*) AS takeoffs, count(*) FILTER (WHERE km IS NULL) AS unmeasured,
       coalesce(sum(pasajeros * km), 0) AS passenger_km, avg(km) AS mean_km
FROM legs GROUP BY 1
"""

AIRLINE_TOTALS_RECONCILED_SQL = MOVEMENTS_WITH + """
, names AS (
    SELECT regexp_replace(trim(regexp_replace(strip_accents(upper(replace(aerolinea_nombre, '.', ''))), ' +', ' ', 'g')), ' (SA|SRL)$', '') AS airline,
           aerolinea_nombre, count(*) AS n, sum(pasajeros) AS passengers
    FROM curated WHERE aerolinea_nombre IS NOT NULL GROUP BY aerolinea_nombre
)
SELECT airline, count(*) AS names, first(aerolinea_nombre ORDER BY n DESC, aerolinea_nombre) AS usual_name,
       CAST(sum(n) AS BIGINT) AS movements, CAST(sum(passengers) AS BIGINT) AS total_pasajeros
FROM names GROUP BY airline
"""

FLIGHTS_CURATED_ONCE_SQL = f"""
WITH rows AS (
    SELECT {dmy_date('fecha')} AS fecha, {TEXT_COLUMNS}, coalesce({trunc_int('pasajeros')}, 0) AS pasajeros, received_at, source_file
    FROM flight_movements WHERE {fold('clasificacion_de_vuelo')} = 'domestico'
)
SELECT fecha, {TEXT_COLUMNS}, pasajeros, count(*) AS copies, first(source_file ORDER BY received_at, source_file) AS first_file
FROM rows WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' GROUP BY ALL
"""
