"""Reference SQL (DuckDB dialect) for the aviation jobs, used by the tests as an independent check.

Each constant states a job's answer directly over the raw tables, registered as views
named ``flight_movements`` and ``airports``. The shared ``WITH`` clause defines the
loaded and curated movements exactly as the jobs specify them.
"""

from __future__ import annotations


def dmy_date(col: str) -> str:
    """Day/month/year text to DATE, NULL unless it has the d/m/yyyy shape and is a real date."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


# Decimal number text, as the jobs accept it (RE2 syntax, matched in full).
NUMERIC_SHAPE = r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"


def to_double(col: str) -> str:
    """Numeric text to DOUBLE; junk, NaN and values beyond DOUBLE give NULL."""
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({col}, '{NUMERIC_SHAPE}') AND isfinite({d}) THEN {d} END"


def trunc_int(col: str) -> str:
    """Numeric text truncated toward zero to INTEGER; junk, NaN and infinities give NULL."""
    return f"TRY_CAST(trunc({to_double(col)}) AS INTEGER)"


def round_int(col: str) -> str:
    """Numeric text rounded half away from zero to INTEGER; else NULL."""
    return f"TRY_CAST(round({to_double(col)}) AS INTEGER)"


def fold(col: str) -> str:
    """Trimmed, lower case, accents removed."""
    return f"strip_accents(lower(trim({col})))"


TEXT_COLUMNS = (
    "horautc, clase_de_vuelo, clasificacion_de_vuelo, tipo_de_movimiento, "
    "aeropuerto, origen_destino, aerolinea_nombre, aeronave"
)

# Loaded flights (load window) and curated domestic movements.
MOVEMENTS_WITH = f"""
WITH loaded AS (
    SELECT {dmy_date('fecha')} AS fecha, {TEXT_COLUMNS}, {trunc_int('pasajeros')} AS pasajeros, source_file
    FROM flight_movements
), flights AS (
    SELECT * FROM loaded WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
), curated AS (
    SELECT fecha, {TEXT_COLUMNS}, coalesce(pasajeros, 0) AS pasajeros
    FROM flights WHERE {fold('clasificacion_de_vuelo')} = 'domestico'
)
"""

FLIGHTS_LOAD_SQL = MOVEMENTS_WITH + f"SELECT fecha, {TEXT_COLUMNS}, pasajeros FROM flights"

FLIGHTS_LOAD_REPORT_SQL = MOVEMENTS_WITH + f"SELECT fecha, {TEXT_COLUMNS}, pasajeros, source_file FROM flights"

FLIGHTS_CURATE_SQL = MOVEMENTS_WITH + "SELECT * FROM curated"

FLIGHTS_PREVIEW_SQL = MOVEMENTS_WITH + (
    f"SELECT fecha, {TEXT_COLUMNS}, pasajeros FROM flights ORDER BY fecha DESC NULLS LAST, "
    "horautc NULLS LAST, clase_de_vuelo NULLS LAST, clasificacion_de_vuelo NULLS LAST, "
    "tipo_de_movimiento NULLS LAST, aeropuerto NULLS LAST, origen_destino NULLS LAST, "
    "aerolinea_nombre NULLS LAST, aeronave NULLS LAST, pasajeros NULLS LAST LIMIT 5"
)


def _float(col: str) -> str:
    f = f"TRY_CAST({col} AS FLOAT)"
    return f"CASE WHEN regexp_full_match({col}, '{NUMERIC_SHAPE}') AND isfinite({f}) THEN {f} END"


AIRPORTS_LOAD_SQL = f"""
SELECT aeropuerto, oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
       {_float('elev')} AS elev, uom_elev, ref, {_float('distancia_ref')} AS distancia_ref,
       direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
FROM airports
"""

AIRPORTS_CURATE_SQL = f"""
SELECT aeropuerto, oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
       {_float('elev')} AS elev, uom_elev, ref, coalesce({_float('distancia_ref')}, CAST(0 AS FLOAT)) AS distancia_ref,
       direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
FROM airports
"""

FLIGHT_COUNT_SQL = MOVEMENTS_WITH + (
    "SELECT count(*) AS cantidad_vuelos FROM curated WHERE fecha BETWEEN DATE '2021-12-01' AND DATE '2022-01-31'"
)

AIRLINE_PASSENGERS_EXACT_SQL = MOVEMENTS_WITH + (
    "SELECT CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros FROM curated "
    "WHERE aerolinea_nombre = 'Aerolíneas Argentinas'"
)

AIRLINE_PASSENGERS_LIKE_SQL = MOVEMENTS_WITH + (
    "SELECT CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros FROM curated "
    "WHERE contains(upper(aerolinea_nombre), 'AEROLINEAS ARGENTINAS')"
)

FLIGHT_BOARD_JOINED_SQL = MOVEMENTS_WITH + """
SELECT c.fecha, c.horautc AS hora, c.origen_destino AS codigo_aeropuerto_salida, d.denominacion AS ciudad_salida,
       c.aeropuerto AS codigo_aeropuerto_arribo, a.denominacion AS ciudad_arribo, c.pasajeros
FROM curated c
JOIN airports d ON c.origen_destino = d.iata
JOIN airports a ON c.aeropuerto = a.iata
WHERE c.fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
ORDER BY c.fecha DESC
"""

FLIGHT_BOARD_UNION_SQL = MOVEMENTS_WITH + """
SELECT fecha, horautc AS hora, aeropuerto AS codigo_aeropuerto_salida, origen_destino AS ciudad_salida, pasajeros,
       CAST(NULL AS VARCHAR) AS codigo_aeropuerto_arribo, CAST(NULL AS VARCHAR) AS ciudad_arribo
FROM curated WHERE tipo_de_movimiento = 'Despegue' AND fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
UNION ALL
SELECT fecha, horautc, NULL, NULL, pasajeros, aeropuerto, origen_destino
FROM curated WHERE tipo_de_movimiento = 'Aterrizaje' AND fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
ORDER BY fecha DESC
"""

FLIGHT_BOARD_SQL = MOVEMENTS_WITH + """
, legs AS (
    SELECT fecha, horautc AS hora,
           CASE WHEN tipo_de_movimiento = 'Despegue' THEN aeropuerto ELSE origen_destino END AS dep,
           CASE WHEN tipo_de_movimiento = 'Despegue' THEN origen_destino ELSE aeropuerto END AS arr,
           pasajeros
    FROM curated
    WHERE tipo_de_movimiento IN ('Despegue', 'Aterrizaje') AND fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
)
SELECT l.fecha, l.hora, l.dep AS codigo_aeropuerto_salida, d.denominacion AS ciudad_salida,
       l.arr AS codigo_aeropuerto_arribo, a.denominacion AS ciudad_arribo, l.pasajeros
FROM legs l JOIN airports d ON l.dep = d.aeropuerto JOIN airports a ON l.arr = a.aeropuerto
ORDER BY l.fecha DESC
"""

TOP_AIRLINES_SQL = MOVEMENTS_WITH + """
SELECT aerolinea_nombre, CAST(sum(pasajeros) AS BIGINT) AS total_pasajeros
FROM curated WHERE aerolinea_nombre IS NOT NULL
GROUP BY aerolinea_nombre ORDER BY total_pasajeros DESC, aerolinea_nombre LIMIT 10
"""

TOP_AIRCRAFT_BY_CODE_SQL = MOVEMENTS_WITH + """
SELECT aeronave, count(*) AS cantidad_vuelos
FROM curated
WHERE aeronave IS NOT NULL AND (contains(upper(origen_destino), 'AEP') OR contains(upper(origen_destino), 'EZE'))
GROUP BY aeronave ORDER BY cantidad_vuelos DESC, aeronave LIMIT 10
"""

TOP_AIRCRAFT_BY_PROVINCE_SQL = MOVEMENTS_WITH + f"""
SELECT aeronave, count(*) AS cantidad_vuelos
FROM curated c
WHERE tipo_de_movimiento = 'Despegue' AND aeronave IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM airports a
      WHERE a.aeropuerto = c.aeropuerto
        AND {fold('a.provincia')} IN ('buenos aires', 'ciudad autonoma de buenos aires')
  )
GROUP BY aeronave ORDER BY cantidad_vuelos DESC, aeronave LIMIT 10
"""

FLIGHTS_QUARANTINE_SQL = f"""
SELECT fecha, pasajeros, tipo_de_movimiento, source_file,
       CASE WHEN ({dmy_date('fecha')}) IS NULL THEN 'bad_date'
            WHEN pasajeros IS NOT NULL AND ({to_double('pasajeros')}) IS NULL THEN 'bad_passengers'
            WHEN tipo_de_movimiento IS NULL OR tipo_de_movimiento NOT IN ('Despegue', 'Aterrizaje') THEN 'bad_movement_type'
       END AS reason
FROM flight_movements
WHERE ({dmy_date('fecha')}) IS NULL
   OR (pasajeros IS NOT NULL AND ({to_double('pasajeros')}) IS NULL)
   OR tipo_de_movimiento IS NULL OR tipo_de_movimiento NOT IN ('Despegue', 'Aterrizaje')
"""

RAW_LANDING_SQL = """
SELECT 'flight_movements' AS source, source_file AS file, count(*) AS rows FROM flight_movements GROUP BY source_file
UNION ALL SELECT 'rental_listings', 'rental_listings', count(*) FROM rental_listings HAVING count(*) > 0
UNION ALL SELECT 'airports', 'airports', count(*) FROM airports HAVING count(*) > 0
UNION ALL SELECT 'us_states', 'us_states', count(*) FROM us_states HAVING count(*) > 0
"""
