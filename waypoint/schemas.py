"""Table schemas and header mappings of the two warehouses."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S = StringType()

# The eleven columns of a monthly movement report, in file order.
REPORT_COLUMNS = [
    "fecha",
    "horautc",
    "clase_de_vuelo",
    "clasificacion_de_vuelo",
    "tipo_de_movimiento",
    "aeropuerto",
    "origen_destino",
    "aerolinea_nombre",
    "aeronave",
    "pasajeros",
    "calidad_del_dato",
]

# Raw movement rows as delivered: report columns as text plus the delivering file and its arrival.
RAW_MOVEMENTS = _struct(
    [(c, S) for c in REPORT_COLUMNS] + [("source_file", S), ("received_at", TimestampType())]
)

# Typed flights table (and the curated table, which has the same shape).
FLIGHTS = _struct(
    [
        ("fecha", DateType()),
        ("horautc", S),
        ("clase_de_vuelo", S),
        ("clasificacion_de_vuelo", S),
        ("tipo_de_movimiento", S),
        ("aeropuerto", S),
        ("origen_destino", S),
        ("aerolinea_nombre", S),
        ("aeronave", S),
        ("pasajeros", IntegerType()),
    ]
)
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]

# Columns of the movement reports that analysis never uses.
FLIGHTS_UNUSED = ["calidad_del_dato"]

# The 21 wanted registry columns, in table order.
AIRPORTS = _struct(
    [
        ("aeropuerto", S),
        ("oac", S),
        ("iata", S),
        ("tipo", S),
        ("denominacion", S),
        ("coordenadas", S),
        ("latitud", S),
        ("longitud", S),
        ("elev", FloatType()),
        ("uom_elev", S),
        ("ref", S),
        ("distancia_ref", FloatType()),
        ("direccion_ref", S),
        ("condicion", S),
        ("control", S),
        ("region", S),
        ("uso", S),
        ("trafico", S),
        ("sna", S),
        ("concesionado", S),
        ("provincia", S),
    ]
)
AIRPORT_COLUMNS = [f.name for f in AIRPORTS.fields]

# Registry columns that analysis never uses; they may stand anywhere in the file.
AIRPORTS_UNUSED = ["fir", "inhab"]

# Rental analytics table: a rated listing with its state name, eleven columns.
RENTAL_ANALYTICS = _struct(
    [
        ("fueltype", S),
        ("rating", IntegerType()),
        ("rentertripstaken", IntegerType()),
        ("reviewcount", IntegerType()),
        ("city", S),
        ("state_name", S),
        ("owner_id", IntegerType()),
        ("rate_daily", IntegerType()),
        ("make", S),
        ("model", S),
        ("year", IntegerType()),
    ]
)

# Short names for raw rental listing headers; other headers keep their name.
RENTAL_RENAMES = {
    "location_city": "city",
    "location_country": "country",
    "location_latitude": "latitude",
    "location_longitude": "longitude",
    "location_state": "state",
    "vehicle_make": "make",
    "vehicle_model": "model",
    "vehicle_type": "type",
    "vehicle_year": "car_year",
}

# Short names for raw US-states headers; other headers keep their name.
STATE_RENAMES = {
    "record_year": "geo_year",
    "iso_3166_3_area_code": "iso_area_code",
    "area_type": "type",
    "usps_state_abbreviation": "state_abbr",
    # The same columns under the publisher's own headers.
    "year": "geo_year",
    "united_states_postal_service_state_abbreviation": "state_abbr",
}

# Expected warehouse schemas, for the schema report.
EXPECTED_TABLES = {
    "flights": FLIGHTS,
    "flights_curated": FLIGHTS,
    "airports": AIRPORTS,
    "airports_curated": AIRPORTS,
    "rental_analytics": RENTAL_ANALYTICS,
}
