"""Column functions and relational operators on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from waypoint.functions import fold_key, fold_name, parse_dmy, round_half_up_int, to_float, trunc_int
from waypoint.operators import relational as R
from waypoint.operators.ranking import bottom_k, top_k
from waypoint.plans.aviation import curate_airports, curate_flights, load_flights
from waypoint.plans.rentals import header_rename_plan, snake_header


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_dmy_is_strict(spark):
    values = [
        "17/08/2021", "7/8/2021", "31/02/2021", "x", "2021-08-17", "07/08/21", "", None, "29/02/2024", " 7/8/2021",
        "7/8/2021\n", "007/08/2021",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_dmy("v")).collect()]
    assert got == [
        dt.date(2021, 8, 17), dt.date(2021, 8, 7), None, None, None, None, None, None, dt.date(2024, 2, 29), None,
        None, None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_do_not_depend_on_ansi_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = ["2.5", "3.49", "3.5", "n/a", "NaN", "12", "12.0", "12.7", "-3.7", "", None, "Infinity", "1e999"]
        rows = one_col(spark, values).select(round_half_up_int("v"), trunc_int("v")).collect()
        assert [r[0] for r in rows] == [3, 3, 4, None, None, 12, 12, 13, -4, None, None, None, None]
        assert [r[1] for r in rows] == [2, 3, 3, None, None, 12, 12, 12, -3, None, None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_to_float_rejects_decimal_comma(spark):
    got = [r[0] for r in one_col(spark, ["2.5", "2,5", "", None, "12", "NaN"]).select(to_float("v")).collect()]
    assert got == [2.5, None, None, None, 12.0, None]


def test_fold_key_handles_composed_and_decomposed_accents(spark):
    values = ["Doméstico", "Doméstico", "DOMÉSTICO ", " Domestico", "Internacional", None]
    got = [r[0] for r in one_col(spark, values).select(fold_key("v")).collect()]
    assert got == ["domestico"] * 4 + ["internacional", None]


def test_fold_name_collapses_inner_spaces(spark):
    got = one_col(spark, ["  Aerolíneas   Argentinas "]).select(fold_name("v")).first()[0]
    assert got == "AEROLINEAS ARGENTINAS"


def test_load_keeps_window_and_curate_keeps_domestic(spark):
    # Made-up report rows around the edges of the load window.
    rows = [
        ("31/12/2020", "Doméstico", "10"),
        ("1/1/2021", "Doméstico", "12.7"),
        ("30/06/2022", "DOMESTICO", None),
        ("1/7/2022", "Doméstico", "5"),
        ("15/3/2021", "Internacional", "5"),
        ("15/3/2021", None, "5"),
        ("15/3/2021", "Doméstico ", "N/D"),
    ]
    cols = ["fecha", "clasificacion_de_vuelo", "pasajeros"]
    raw = spark.createDataFrame(rows, cols)
    for c in ["horautc", "clase_de_vuelo", "tipo_de_movimiento", "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    loaded = load_flights(raw)
    assert loaded.count() == 5
    curated = curate_flights(loaded).orderBy("fecha", "pasajeros").collect()
    assert [(r.fecha, r.pasajeros) for r in curated] == [
        (dt.date(2021, 1, 1), 12),
        (dt.date(2021, 3, 15), 0),
        (dt.date(2022, 6, 30), 0),
    ]


def test_null_distance_becomes_zero_and_stays_float(spark):
    schema = StructType([StructField("aeropuerto", StringType()), StructField("distancia_ref", FloatType())])
    out = curate_airports(spark.createDataFrame([("A", None), ("B", 2.5)], schema))
    assert out.schema["distancia_ref"].dataType == FloatType()
    assert sorted(r.distancia_ref for r in out.collect()) == [0.0, 2.5]


def test_rename_rejects_collisions():
    assert header_rename_plan(["location.city", "fuelType"], {"location_city": "city"}) == ["city", "fuel_type"]
    with pytest.raises(ValueError):
        R.rename_plan(["a.b", "a b"])
    with pytest.raises(ValueError):
        header_rename_plan(["vehicle_type", "Type"], {"vehicle_type": "type"})
    assert snake_header("Geo Point") == "geo_point"


def test_conform_schema_raises_on_missing_column(spark):
    df = spark.createDataFrame([("12.7", "x")], "Rating string, name string")
    target = StructType([StructField("rating", StringType()), StructField("missing", StringType())])
    with pytest.raises(ValueError):
        R.conform_schema(df, target)


def test_conform_schema_truncates_text_to_int(spark):
    from pyspark.sql.types import IntegerType

    df = spark.createDataFrame([("12.7",), ("x",), ("12",)], "Rating string")
    out = R.conform_schema(df, StructType([StructField("rating", IntegerType())]))
    assert [r.rating for r in out.collect()] == [12, None, 12]


def test_join_lookup_multiplies_on_duplicate_dimension_key(spark):
    fact = spark.createDataFrame([("ca", 1), ("zz", 2), (None, 3)], "state string, id int")
    dim = spark.createDataFrame([("CA", "california"), ("ca", "california bis")], "abbr string, name string")
    out = R.join_lookup(fact, dim, "state", "abbr")
    assert sorted(r.name for r in out.collect()) == ["california", "california bis"]


def test_empty_input_aggregates(spark):
    empty = spark.createDataFrame([], "x int")
    assert R.count_rows(empty).first()[0] == 0
    assert R.sum_total(empty, "x").first()[0] is None


def test_top_k_breaks_ties_by_key_under_any_partitioning(spark):
    rows = [(f"k{i:02d}", 10 if i % 3 == 0 else i) for i in range(30)]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "key string, metric int").repartition(parts)
        got = [r.key for r in top_k(df, "metric", 4, ["key"]).collect()]
        assert got == ["k29", "k28", "k26", "k25"]
        low = [r.key for r in bottom_k(df, "metric", 3, ["key"]).collect()]
        assert low == ["k01", "k02", "k04"]


def test_union_by_name_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, left string")
    b = spark.createDataFrame([(2, "y")], "id int, right string")
    out = R.union_by_name(a, b)
    assert out.columns == ["id", "left", "right"]
    assert sorted(out.collect(), key=lambda r: r.id)[1].left is None


def test_filters_three_valued_logic(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert R.filter_not_equals(df, "v", "a").count() == 1
    assert R.filter_not_null(df, ["v"]).count() == 2
    assert R.filter_contains(df, "v", "A").count() == 1
    assert R.filter_equals(spark.createDataFrame([("Aerolíneas",)], "v string"), "v", "AEROLINEAS", fold=True).count() == 1


def test_between_dates_edges(spark):
    from waypoint.functions import between_dates

    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2022, 1, 2), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    one_day = [r[0] for r in df.select(between_dates("d", "2022-01-01", "2022-01-01")).collect()]
    assert one_day == [False, True, False, None]
    window = [r[0] for r in df.select(between_dates("d", dt.date(2021, 12, 31), "2022-01-01")).collect()]
    assert window == [True, True, False, None]
    reversed_bounds = df.filter(between_dates("d", "2022-01-02", "2021-12-31")).count()
    assert reversed_bounds == 0


def test_year_to_date_and_back(spark):
    from waypoint.functions import extract_year, year_to_date

    df = spark.createDataFrame([(2015,), (0,), (10000,), (None,), (1,)], "y int")
    rows = df.select(year_to_date("y").alias("d")).select("d", extract_year("d").alias("y")).collect()
    assert [(r.d, r.y) for r in rows] == [
        (dt.date(2015, 1, 1), 2015), (None, None), (None, None), (None, None), (dt.date(1, 1, 1), 1)
    ]
