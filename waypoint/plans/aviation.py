"""Aviation warehouse: load movement reports and the airport registry, curate, answer questions.

Movement reports arrive as semicolon-delimited text, one file per month. The load parses
day/month/year dates strictly, keeps the load window, and types passengers tolerantly.
Curation keeps domestic movements (the classification compared without surrounding
spaces, case or accents) and sets missing passenger counts to 0. The questions run on the
curated tables and are plain filter / aggregate / top-k plans: one partial aggregation per
task, a single shuffle, and ``TakeOrderedAndProject`` for rankings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.dates import between_dates, parse_dmy, parsed_between_dates
from waypoint.functions.numbers import to_float, trunc_int
from waypoint.functions.text import fold_key
from waypoint.operators.ranking import top_k
from waypoint.operators.relational import contains_text, count_rows, join_dimension_twice, sum_total, union_all
from waypoint.schemas import AIRPORT_COLUMNS, AIRPORTS_UNUSED, FLIGHT_COLUMNS, FLIGHTS_UNUSED
from waypoint.sources.catalog import Warehouse
from waypoint.sources.files import csv_scan_header

# Load window of the flights table, both ends inclusive.
LOAD_START = dt.date(2021, 1, 1)
LOAD_END = dt.date(2022, 6, 30)
# Period of the departure / arrival boards.
BOARD_START = dt.date(2022, 1, 1)
BOARD_END = dt.date(2022, 6, 30)
# Literal values the reports use.
DOMESTIC = "domestico"
INTERNATIONAL = "internacional"
TAKEOFF = "Despegue"
LANDING = "Aterrizaje"

DateLike = str | dt.date


def normalize_header(name: str) -> str:
    """Report header to column name: trimmed, lower case, dots and spaces as ``_``."""
    return name.strip().lower().replace(".", "_").replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


# --- loads ------------------------------------------------------------------------------


def load_flights(
    raw: DataFrame | Sequence[DataFrame],
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed flights: report rows dated in ``[start, end]`` with integer passengers.

    Several report frames (say one per year) are unioned, each read once. ``fecha`` is
    parsed strictly as day/month/year; rows with an unparseable date drop out of the
    window. ``pasajeros`` is truncated toward zero (``'12.7'`` -> 12), junk gives NULL.
    Other columns are copied as text unchanged; unused columns are not output unless
    named in ``keep`` (appended last).
    """
    frames = [raw] if isinstance(raw, DataFrame) else list(raw)
    text_cols = [c for c in FLIGHT_COLUMNS if c not in ("fecha", "pasajeros")]
    typed = [
        f.select(
            parse_dmy("fecha").alias("fecha"),
            *text_cols,
            trunc_int("pasajeros").alias("pasajeros"),
            *keep,
        )
        for f in frames
    ]
    return union_all(*typed).filter(parsed_between_dates("fecha", start, end))


# Spellings that reports use most; they settle the check without folding the text.
COMMON_DOMESTIC = ("Doméstico", "Domestico")
COMMON_INTERNATIONAL = ("Internacional", "INTERNACIONAL")


def is_domestic(col: Column | str = "clasificacion_de_vuelo") -> Column:
    """Domestic classification, ignoring surrounding spaces, case and accents.

    The usual spellings are answered by an exact comparison; only other text pays for
    folding (regular expression and character translation), with the same result.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isin(*COMMON_DOMESTIC), F.lit(True))
        .when(c.isin(*COMMON_INTERNATIONAL), F.lit(False))
        .otherwise(fold_key(c) == F.lit(DOMESTIC))
    )


def curate_flights(flights: DataFrame) -> DataFrame:
    """Domestic movements with missing passenger counts set to 0 (type kept as INT)."""
    return flights.filter(is_domestic()).fillna(0, ["pasajeros"])


def curated_movements(raw: DataFrame, start: DateLike = LOAD_START, end: DateLike = LOAD_END) -> DataFrame:
    """Curated domestic movements straight from raw report rows (load, then curate)."""
    return curate_flights(load_flights(raw, start, end))


def load_airports(raw: DataFrame) -> DataFrame:
    """The 21 wanted registry columns, picked by name wherever they stand.

    ``elev`` and ``distancia_ref`` become FLOAT from decimal text with a point; empty
    text, a decimal comma (``'2,5'``) or junk give NULL. Other columns stay text.
    """
    floats = {"elev", "distancia_ref"}
    return raw.select(*[to_float(c).alias(c) if c in floats else F.col(c) for c in AIRPORT_COLUMNS])


def curate_airports(airports: DataFrame) -> DataFrame:
    """Airports with a missing reference distance set to 0.0 (still FLOAT)."""
    return airports.fillna(0.0, ["distancia_ref"])


def aviation_elt(
    spark: SparkSession,
    flight_paths: str | Sequence[str],
    airport_paths: str | Sequence[str],
    warehouse: Warehouse,
    sep: str = ";",
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
) -> DataFrame:
    """The whole aviation job, re-runnable: delimited files to four warehouse tables.

    Reads the report files and the registry with their headers (all text, no inference),
    drops the unused columns by name, and overwrites ``flights``, ``airports``,
    ``flights_curated`` and ``airports_curated``, each in its own folder. A missing input
    path fails the job before anything is written. Returns the stored curated movements.
    """
    raw_flights = normalize_headers(csv_scan_header(spark, flight_paths, sep)).drop(*FLIGHTS_UNUSED)
    raw_airports = normalize_headers(csv_scan_header(spark, airport_paths, sep)).drop(*AIRPORTS_UNUSED)
    flights = warehouse.save_overwrite(load_flights(raw_flights, start, end), "flights")
    airports = warehouse.save_overwrite(load_airports(raw_airports), "airports")
    curated = warehouse.save_overwrite(curate_flights(flights), "flights_curated")
    warehouse.save_overwrite(curate_airports(airports), "airports_curated")
    return curated


# --- questions --------------------------------------------------------------------------


def flight_count(curated: DataFrame, start: DateLike = "2021-12-01", end: DateLike = "2022-01-31") -> DataFrame:
    """Number of curated movements dated in ``[start, end]``: ``cantidad_vuelos``.

    Each row is a movement, so a flight reported at both ends counts twice.
    """
    return count_rows(curated.filter(between_dates("fecha", start, end)), "cantidad_vuelos")


def airline_passengers_exact(
    curated: DataFrame,
    airline: str = "Aerolíneas Argentinas",
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
) -> DataFrame:
    """Passengers of movements whose airline equals ``airline`` exactly; NULL when none."""
    kept = curated.filter(between_dates("fecha", start, end) & (F.col("aerolinea_nombre") == F.lit(airline)))
    return sum_total(kept, "pasajeros", "total_pasajeros")


def airline_passengers_like(
    curated: DataFrame,
    text: str = "AEROLINEAS ARGENTINAS",
    fold: bool = False,
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
) -> DataFrame:
    """Passengers of movements whose airline contains ``text`` ignoring case.

    Accents matter unless ``fold``; NULL names never match. NULL when nothing matches.
    """
    kept = curated.filter(between_dates("fecha", start, end) & contains_text("aerolinea_nombre", text, fold))
    return sum_total(kept, "pasajeros", "total_pasajeros")


BOARD_COLUMNS = [
    "fecha",
    "hora",
    "codigo_aeropuerto_salida",
    "ciudad_salida",
    "codigo_aeropuerto_arribo",
    "ciudad_arribo",
    "pasajeros",
]


def _newest_first() -> list[Column]:
    """Latest date and time first; the codes only spread the rows of a busy day over several partitions."""
    return [F.desc("fecha"), F.desc_nulls_last("hora"), F.asc("codigo_aeropuerto_salida"), F.asc("codigo_aeropuerto_arribo")]


def _board(
    movements: DataFrame, airports: DataFrame, departure: Column, arrival: Column, key: str, city_col: str
) -> DataFrame:
    legs = movements.select(
        "fecha",
        F.col("horautc").alias("hora"),
        departure.alias("codigo_aeropuerto_salida"),
        arrival.alias("codigo_aeropuerto_arribo"),
        "pasajeros",
    )
    roles = {
        "ciudad_salida": ("codigo_aeropuerto_salida", city_col),
        "ciudad_arribo": ("codigo_aeropuerto_arribo", city_col),
    }
    return join_dimension_twice(legs, airports, roles, key).select(*BOARD_COLUMNS).orderBy(*_newest_first())


def flight_board_joined(
    curated: DataFrame,
    airports: DataFrame,
    start: DateLike = BOARD_START,
    end: DateLike = BOARD_END,
    airport_key: str = "iata",
    city_col: str = "denominacion",
) -> DataFrame:
    """Board with both airports' names, taking ``origen_destino`` as the departure always.

    Both codes must match the registry exactly (inner joins; a code registered twice gives
    a row per match). Newest first. The registry is a bounded dimension joined by Spark's
    size-checked broadcast.
    """
    period = curated.filter(between_dates("fecha", start, end))
    return _board(period, airports, F.col("origen_destino"), F.col("aeropuerto"), airport_key, city_col)


def flight_board(
    curated: DataFrame,
    airports: DataFrame,
    start: DateLike = BOARD_START,
    end: DateLike = BOARD_END,
    airport_key: str = "aeropuerto",
    city_col: str = "denominacion",
) -> DataFrame:
    """Board whose direction follows the movement type.

    A take-off departs from ``aeropuerto`` to ``origen_destino``; a landing departs from
    ``origen_destino`` to ``aeropuerto``; other types vanish. Codes are looked up as the registry's
    local codes, which small fields have, too. One scan, with ``when``
    swapping the two codes, instead of a union of two filtered scans.
    """
    tipo = F.col("tipo_de_movimiento")
    period = curated.filter(between_dates("fecha", start, end) & tipo.isin(TAKEOFF, LANDING))
    takeoff = tipo == F.lit(TAKEOFF)
    departure = F.when(takeoff, F.col("aeropuerto")).otherwise(F.col("origen_destino"))
    arrival = F.when(takeoff, F.col("origen_destino")).otherwise(F.col("aeropuerto"))
    return _board(period, airports, departure, arrival, airport_key, city_col)


def flight_board_union(curated: DataFrame, start: DateLike = BOARD_START, end: DateLike = BOARD_END) -> DataFrame:
    """Board where take-offs fill only the departure columns and landings only the arrival ones.

    The other end's code stands in the city column, as the board was specified; there is
    no registry lookup. Other movement types vanish. Newest first.
    """
    tipo = F.col("tipo_de_movimiento")
    period = curated.filter(between_dates("fecha", start, end) & tipo.isin(TAKEOFF, LANDING))
    takeoff = tipo == F.lit(TAKEOFF)
    landing = tipo == F.lit(LANDING)
    return period.select(
        "fecha",
        F.col("horautc").alias("hora"),
        F.when(takeoff, F.col("aeropuerto")).alias("codigo_aeropuerto_salida"),
        F.when(takeoff, F.col("origen_destino")).alias("ciudad_salida"),
        "pasajeros",
        F.when(landing, F.col("aeropuerto")).alias("codigo_aeropuerto_arribo"),
        F.when(landing, F.col("origen_destino")).alias("ciudad_arribo"),
    ).orderBy(*_newest_first())


def top_airlines(
    curated: DataFrame, start: DateLike = LOAD_START, end: DateLike = LOAD_END, k: int = 10
) -> DataFrame:
    """The ``k`` named airlines with most passengers; ties by name ascending."""
    named = curated.filter(between_dates("fecha", start, end) & F.col("aerolinea_nombre").isNotNull())
    totals = named.groupBy("aerolinea_nombre").agg(F.sum("pasajeros").cast("bigint").alias("total_pasajeros"))
    return top_k(totals, "total_pasajeros", k, ["aerolinea_nombre"])


def top_aircraft_by_code(
    curated: DataFrame,
    codes: Sequence[str] = ("AEP", "EZE"),
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
    k: int = 10,
) -> DataFrame:
    """The ``k`` aircraft types with most movements whose other-end code contains a code.

    The test is a case-insensitive substring, so longer codes holding ``AEP`` count too;
    the movement type is not checked.
    """
    other_end = F.upper(F.col("origen_destino"))
    hit = F.lit(False)
    for code in codes:
        hit = hit | other_end.contains(code.upper())
    kept = curated.filter(between_dates("fecha", start, end) & F.col("aeronave").isNotNull() & hit)
    counts = kept.groupBy("aeronave").agg(F.count(F.lit(1)).alias("cantidad_vuelos"))
    return top_k(counts, "cantidad_vuelos", k, ["aeronave"])


def top_aircraft_by_province(
    curated: DataFrame,
    airports: DataFrame,
    provinces: Sequence[str] = ("buenos aires", "ciudad autonoma de buenos aires"),
    start: DateLike = LOAD_START,
    end: DateLike = LOAD_END,
    k: int = 10,
    airport_key: str = "aeropuerto",
) -> DataFrame:
    """The ``k`` aircraft types with most take-offs from airports in the given provinces.

    Provinces compare without surrounding spaces, case or accents. A semi join keeps each
    movement once even when its code matches several registry rows.
    """
    wanted = [fold_key(F.lit(p)) for p in provinces]
    local = airports.filter(fold_key("provincia").isin(*wanted) & F.col(airport_key).isNotNull()).select(
        F.col(airport_key).alias("code")
    )
    takeoffs = curated.filter(
        between_dates("fecha", start, end)
        & (F.col("tipo_de_movimiento") == F.lit(TAKEOFF))
        & F.col("aeronave").isNotNull()
    )
    kept = takeoffs.join(local, takeoffs["aeropuerto"] == local["code"], "left_semi")
    counts = kept.groupBy("aeronave").agg(F.count(F.lit(1)).alias("cantidad_vuelos"))
    return top_k(counts, "cantidad_vuelos", k, ["aeronave"])
