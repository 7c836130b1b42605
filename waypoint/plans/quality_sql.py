"""Reference SQL (DuckDB dialect) for the delivery checks, used by the tests as an independent check."""

from __future__ import annotations

from waypoint.plans.aviation_sql import dmy_date, fold, to_double

REPORT_COLUMNS = (
    "fecha, horautc, clase_de_vuelo, clasificacion_de_vuelo, tipo_de_movimiento, aeropuerto, "
    "origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_del_dato"
)

# Month before the (UTC) month a report arrived in.
EXPECTED_MONTH = "CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH AS DATE)"

FLIGHTS_QUALITY_BY_FILE_SQL = f"""
WITH rows AS (
    SELECT source_file, received_at, {dmy_date('fecha')} AS d, pasajeros,
           {fold('clasificacion_de_vuelo')} AS kind, {EXPECTED_MONTH} AS expected
    FROM flight_movements
)
SELECT source_file, min(received_at) AS received_at, count(*) AS rows,
       count(*) FILTER (WHERE d IS NULL) AS bad_date,
       count(*) FILTER (WHERE d IS NOT NULL AND d NOT BETWEEN DATE '2021-01-01' AND DATE '2022-06-30') AS out_of_window,
       count(*) FILTER (WHERE pasajeros IS NOT NULL AND ({to_double('pasajeros')}) IS NULL) AS bad_passengers,
       count(*) FILTER (WHERE pasajeros IS NULL) AS null_passengers,
       count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('domestico', 'internacional')) AS unknown_classification,
       count(*) FILTER (WHERE CAST(date_trunc('month', d) AS DATE) < expected) AS late
FROM rows GROUP BY source_file
"""

LATE_MOVEMENTS_SQL = f"""
WITH rows AS (
    SELECT source_file, CAST(date_trunc('month', {dmy_date('fecha')}) AS DATE) AS movement_month, {EXPECTED_MONTH} AS expected
    FROM flight_movements
)
SELECT source_file, movement_month, count(*) AS late_rows,
       CAST(max(date_diff('month', movement_month, expected)) AS INTEGER) AS months_late
FROM rows WHERE movement_month < expected
GROUP BY 1, 2
"""

REPEATED_MOVEMENTS_SQL = f"""
SELECT {REPORT_COLUMNS}, source_file, count(*) AS copies
FROM flight_movements GROUP BY ALL HAVING count(*) > 1
"""

RESENT_MOVEMENTS_SQL = f"""
WITH per_file AS (
    SELECT {REPORT_COLUMNS}, source_file, min(received_at) AS received_at FROM flight_movements GROUP BY ALL
)
SELECT {REPORT_COLUMNS}, count(*) AS files, first(source_file ORDER BY received_at, source_file) AS first_file
FROM per_file GROUP BY ALL HAVING count(*) >= 2
"""

AIRLINE_NAME_VARIANTS_SQL = """
WITH names AS (
    SELECT aerolinea_nombre, count(*) AS rows,
           trim(regexp_replace(strip_accents(upper(aerolinea_nombre)), ' +', ' ', 'g')) AS folded_name
    FROM flight_movements WHERE aerolinea_nombre IS NOT NULL GROUP BY aerolinea_nombre
)
SELECT folded_name, aerolinea_nombre, rows FROM names
WHERE folded_name IN (SELECT folded_name FROM names GROUP BY folded_name HAVING count(*) >= 2)
"""

AIRPORTS_DUPLICATE_CODES_SQL = """
WITH roles AS (
    SELECT 'aeropuerto' AS role, aeropuerto AS code, denominacion FROM airports
    UNION ALL SELECT 'iata', iata, denominacion FROM airports
)
SELECT role, code, count(*) AS registrations, count(DISTINCT denominacion) AS names
FROM roles WHERE code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNMATCHED_AIRPORT_CODES_SQL = """
WITH usage AS (
    SELECT 'airport' AS role, aeropuerto AS code FROM flight_movements WHERE aeropuerto IS NOT NULL
    UNION ALL SELECT 'other_end', origen_destino FROM flight_movements WHERE origen_destino IS NOT NULL
)
SELECT role, code, count(*) AS rows,
       code IN (SELECT aeropuerto FROM airports WHERE aeropuerto IS NOT NULL) AS matched_by_local_code
FROM usage
WHERE code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY 1, 2
"""


def _cells(table: str, typed: tuple[str, ...] = ()) -> str:
    """Every cell of ``table`` as text, with the number it is ordered by for the ``typed`` columns."""
    texts = f"SELECT * EXCLUDE ({', '.join(typed)}) FROM {table}" if typed else f"SELECT * FROM {table}"
    cells = [f"SELECT '{table}' AS table_name, column_name, true AS is_text, 0 AS ord, v FROM ({texts}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))"]
    for c in typed:
        order, shown = (f"epoch_us({c})", f"strftime({c}, '%Y-%m-%d %H:%M:%S')") if c == "received_at" else (c, f"CAST({c} AS VARCHAR)")
        cells.append(f"SELECT '{table}', '{c}', false, {order}, {shown} FROM {table}")
    return " UNION ALL ".join(cells)


SOURCES_PROFILE_SQL = f"""
WITH cells AS (
    {_cells('flight_movements', ('received_at',))} UNION ALL {_cells('flight_ends', ('report_id', 'flight_id'))}
    UNION ALL {_cells('airports')} UNION ALL {_cells('rental_listings')} UNION ALL {_cells('us_states')}
), counted AS (
    SELECT table_name, column_name, is_text, ord, v, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls,
       CASE WHEN is_text THEN CAST(coalesce(sum(n) FILTER (WHERE trim(v, ' ') = ''), 0) AS BIGINT) END AS blanks,
       CASE WHEN is_text THEN CAST(coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')), 0) AS BIGINT) END AS numbers,
       count(v) AS distinct_values,
       first(v ORDER BY ord, v) FILTER (WHERE v IS NOT NULL) AS min_value,
       first(v ORDER BY ord DESC, v DESC) FILTER (WHERE v IS NOT NULL) AS max_value,
       first(v ORDER BY n DESC, ord, v) FILTER (WHERE v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_rows
FROM counted GROUP BY table_name, column_name, is_text
"""
