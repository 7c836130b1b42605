"""Loads, tables and files: re-runs, missing inputs, quoting, column order and per-report reloads."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from waypoint.plans import aviation, rentals
from waypoint.plans.exports import export_round_trip, store_in_declared_table
from waypoint.plans.report_loads import load_reports
from waypoint.schemas import AIRPORT_COLUMNS, FLIGHTS
from waypoint.sources import files
from waypoint.sources.catalog import Warehouse, create_external_table
from waypoint.sources.files import write_delimited
from waypoint.sources.landing import Source, land_raw

REPORT_HEADER = [
    "fecha", "horautc", "clase_de_vuelo", "clasificacion_de_vuelo", "tipo_de_movimiento", "aeropuerto",
    "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros", "calidad_del_dato",
]


def fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def write_text(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def report_files(folder: str) -> list[str]:
    # Made-up reports: one per year; the second has a repeated row and an undated one.
    head = ";".join(REPORT_HEADER)
    first = write_text(f"{folder}/2021.csv", [
        head,
        '17/08/2021;10:00;Regular;Doméstico;Despegue;AEP;COR;"AEROLINEAS; ARGENTINAS";A1;12.7;DEFINITIVO',
        "31/12/2020;10:00;Regular;Doméstico;Despegue;AEP;COR;X;A1;5;DEFINITIVO",
    ])
    second = write_text(f"{folder}/2022.csv", [
        head,
        "1/2/2022;11:00;Regular;DOMESTICO ;Aterrizaje;COR;AEP;Y;A2;;PROVISORIO",
        "1/2/2022;11:00;Regular;DOMESTICO ;Aterrizaje;COR;AEP;Y;A2;;PROVISORIO",
        "N/D;11:00;Regular;Doméstico;Aterrizaje;COR;AEP;Y;A2;3;PROVISORIO",
        "5/3/2022;11:00;Regular;Internacional;Aterrizaje;COR;MIA;Y;A2;3;PROVISORIO",
    ])
    return [first, second]


def registry_file(folder: str) -> str:
    # Made-up registry with the unused 'fir' column in the middle and 'inhab' last.
    cols = AIRPORT_COLUMNS[:15] + ["fir"] + AIRPORT_COLUMNS[15:] + ["inhab"]
    def row(code, dist):
        values = {c: f"{c}-{code}" for c in cols}
        values.update({"aeropuerto": code, "iata": code, "elev": "12.5", "distancia_ref": dist, "coordenadas": '"34°S, 58°W"'})
        return ";".join(values[c] for c in cols)
    return write_text(f"{folder}/airports.csv", [";".join(cols), row("AEP", ""), row("COR", "2,5"), row("MIA", "7.25")])


def test_aviation_elt_is_rerunnable(spark, scratch):
    folder = fresh(scratch, "aviation")
    reports, registry = report_files(folder), registry_file(folder)
    wh = Warehouse(spark, fresh(scratch, "wh"), "aviation_test")
    first = aviation.aviation_elt(spark, reports, registry, wh).collect()
    again = aviation.aviation_elt(spark, reports, registry, wh).collect()
    assert_same_rows(first, again, "re-run")
    assert sorted((r.fecha, r.pasajeros, r.aerolinea_nombre) for r in first) == [
        (dt.date(2021, 8, 17), 12, "AEROLINEAS; ARGENTINAS"),
        (dt.date(2022, 2, 1), 0, "Y"),
        (dt.date(2022, 2, 1), 0, "Y"),
    ]
    assert wh.table("flights").count() == 4
    airports = {r.aeropuerto: r for r in wh.table("airports_curated").collect()}
    assert airports["AEP"].distancia_ref == 0.0 and airports["COR"].distancia_ref == 0.0
    assert airports["MIA"].distancia_ref == 7.25 and airports["MIA"].region == "region-MIA"
    assert airports["MIA"].coordenadas == "34°S, 58°W"
    assert len({wh.location(t) for t in ("flights", "airports", "flights_curated", "airports_curated")}) == 4


def test_aviation_elt_fails_on_missing_input(spark, scratch):
    folder = fresh(scratch, "aviation")
    wh = Warehouse(spark, fresh(scratch, "wh"), "aviation_missing")
    with pytest.raises(FileNotFoundError):
        aviation.aviation_elt(spark, [f"{folder}/absent.csv"], registry_file(folder), wh)


def test_rental_elt_is_rerunnable_and_drops_texas(spark, scratch):
    folder = fresh(scratch, "rental")
    listings = write_text(f"{folder}/listings.csv", [
        "fuelType,rating,renterTripsTaken,reviewCount,location.city,location.country,location.latitude,"
        "location.longitude,location.state,owner.id,rate.daily,vehicle.make,vehicle.model,vehicle.type,vehicle.year",
        "HYBRID,3.5,10,4,Austin,US,30,-97,TX,1,50,Toyota,Prius,car,2015",
        "Electric,4.49,3,,San Jose,US,37,-121,CA,2,80.5,TESLA,Model 3,car,2019",
        "GASOLINE,,3,1,Miami,US,25,-80,FL,3,40,Ford,F150,truck,2012",
        "GASOLINE,2.5,3,1,Nowhere,US,0,0,ZZ,4,40,Ford,F150,truck,2012",
        "DIESEL,NaN,3,1,Reno,US,39,-119,NV,5,40,Ram,1500,truck,20l8",
    ])
    states = write_text(f"{folder}/states.csv", [
        "Geo Point;Geo Shape;Year;Official Code State;Official Name State;Iso 3166-3 Area Code;Type;"
        "United States Postal Service state abbreviation;State FIPS Code;State GNIS Code",
        '30, -97;"{""type"": ""Polygon"", ""note"": ""a;b""}";2022;48;Texas;USA;state;TX;48;1779801',
        '37, -121;"{}";2022;06;California;USA;state;CA;06;1779778',
    ])
    overrides = {"united_states_postal_service_state_abbreviation": "state_abbr"}
    raw_states = spark.read.options(header=True, sep=";", escape='"').csv(states)
    renamed = raw_states.toDF(*rentals.header_rename_plan(raw_states.columns, overrides))
    assert "state_abbr" in renamed.columns
    wh = Warehouse(spark, fresh(scratch, "wh"), "rental_test")
    listings_df = spark.read.options(header=True, escape='"').csv(listings)
    states_df = renamed.select(
        F.col("official_name_state"), F.col("state_abbr").alias("usps_state_abbreviation"),
    )
    out = rentals.rental_analytics(listings_df, states_df).collect()
    assert [(r.fueltype, r.rating, r.state_name, r.rate_daily, r.reviewcount) for r in out] == [
        ("electric", 4, "california", 80, None)
    ]
    with pytest.raises(FileNotFoundError):
        rentals.rental_elt(spark, f"{folder}/absent.csv", states, wh)


def test_delimited_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values with separators, quotes, line breaks, edge spaces, empty text and NULL.
    rows = [
        (dt.date(2022, 1, 1), "a;b", 'say "hi"', "line\nbreak", " padded ", "", None, 1),
        (dt.date(2022, 1, 2), None, "", "x,y", "Doméstico ", "ok", "z", None),
    ]
    schema = "fecha date, a string, b string, c string, d string, e string, f string, n int"
    df = spark.createDataFrame(rows, schema)
    back = export_round_trip(df, fresh(scratch, "export"))
    assert back.schema == df.schema
    assert_same_rows(back.collect(), rows, "round trip")


def test_report_reload_replaces_only_that_file(spark, scratch):
    # Made-up raw rows of two report files.
    def raw(rows):
        cols = REPORT_HEADER + ["source_file"]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))

    def r(fecha, pax, file):
        return (fecha, "10:00", "Regular", "Doméstico", "Despegue", "AEP", "COR", "X", "A1", pax, "D", file)

    wh = Warehouse(spark, fresh(scratch, "wh"), "reports_test")
    load_reports(raw([r("1/1/2021", "1", "a.csv"), r("2/1/2021", "2", "b.csv")]), wh)
    load_reports(raw([r("3/1/2021", "30", "b.csv"), r("4/1/2021", "40", "b.csv")]), wh, files=["b.csv"])
    table = load_reports(raw([r("3/1/2021", "30", "b.csv"), r("4/1/2021", "40", "b.csv")]), wh, files=["b.csv"])
    got = sorted((x.source_file, x.pasajeros) for x in table.collect())
    assert got == [("a.csv", 1), ("b.csv", 30), ("b.csv", 40)]
    # A corrected b.csv whose only row is now outside the load window empties b.csv.
    table = load_reports(raw([r("3/1/2020", "9", "b.csv")]), wh)
    assert sorted((x.source_file, x.pasajeros) for x in table.collect()) == [("a.csv", 1)]


def test_declaring_twice_is_harmless(spark, scratch):
    wh = Warehouse(spark, fresh(scratch, "wh"), "declared_test")
    rows = spark.createDataFrame([(dt.date(2021, 5, 1), "x", 3)], "fecha date, horautc string, pasajeros int")
    flights = rows.select(
        "fecha", "horautc", *[F.lit(None).cast("string").alias(c) for c in REPORT_HEADER[2:9]], "pasajeros"
    )
    first = store_in_declared_table(flights, wh, "flights", FLIGHTS).collect()
    create_external_table(spark, wh.database, "flights", FLIGHTS, wh.location("flights"))
    assert wh.table("flights").collect() == first
    assert wh.table("flights").schema == FLIGHTS


def test_raw_landing_counts_rows_per_file_and_requires_inputs(spark, scratch):
    src = fresh(scratch, "src")
    spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "source_file string, v int").write.parquet(src)
    raw_zone = fresh(scratch, "raw")
    sources = [Source("movements", [src], file_column="source_file"), Source("copy", [src])]
    report = sorted(tuple(r) for r in land_raw(spark, sources, raw_zone).collect())
    assert report == [("copy", "copy", 3), ("movements", "a", 2), ("movements", "b", 1)]
    assert sorted(tuple(r) for r in land_raw(spark, sources, raw_zone).collect()) == report
    with pytest.raises(FileNotFoundError):
        land_raw(spark, [Source("missing", [f"{src}-absent"])], raw_zone)


def test_write_delimited_partitions_by_report(spark, scratch):
    out = fresh(scratch, "reports")
    df = spark.createDataFrame([("x", "r1.csv"), ("y", "r2.csv")], "v string, source_file string")
    write_delimited(df, out, ";", partition_by=["source_file"])
    assert sorted(os.listdir(out))[-2:] == ["source_file=r1.csv", "source_file=r2.csv"]


def test_schema_report_after_both_loads(spark, scratch):
    from waypoint.schemas import EXPECTED_TABLES
    from waypoint.sources.catalog import schema_report

    folder = fresh(scratch, "report")
    suffix = uuid.uuid4().hex[:6]
    aviation_wh = Warehouse(spark, fresh(scratch, "wh"), f"aviation_{suffix}")
    aviation.aviation_elt(spark, report_files(folder), registry_file(folder), aviation_wh)
    rental_wh = Warehouse(spark, fresh(scratch, "wh"), f"rental_{suffix}")
    # Made-up listing and state rows, already under the short raw names.
    listings = spark.createDataFrame(
        [("HYBRID", "4.5", "3", "2", "Austin", "US", "30", "-97", "CA", "1", "50", "Toyota", "Prius", "car", "2015")],
        ", ".join(f"{c} string" for c in [
            "fuel_type", "rating", "renter_trips_taken", "review_count", "location_city", "location_country",
            "location_latitude", "location_longitude", "location_state", "owner_id", "rate_daily", "vehicle_make",
            "vehicle_model", "vehicle_type", "vehicle_year",
        ]),
    )
    states = spark.createDataFrame([("California", "CA")], "official_name_state string, usps_state_abbreviation string")
    rental_wh.save_overwrite(rentals.rental_analytics(listings, states), "rental_analytics")
    rows = schema_report(spark, [aviation_wh.database, rental_wh.database], EXPECTED_TABLES).collect()
    assert {r.table_name for r in rows} == set(EXPECTED_TABLES)
    assert all(r.matches for r in rows), [r for r in rows if not r.matches]
    missing = schema_report(spark, [aviation_wh.database], EXPECTED_TABLES).collect()
    assert {r.table_name for r in missing if r.actual_type is None} == {"rental_analytics"}
    assert not any(r.matches for r in missing if r.table_name == "rental_analytics")


def test_landed_copy_is_unchanged(spark, scratch):
    from tests.conftest import data_dir

    raw_zone = fresh(scratch, "raw")
    source = f"{data_dir('odd')}/airports.parquet"
    land_raw(spark, [Source("airports", [source])], raw_zone)
    original = spark.read.parquet(source)
    landed = spark.read.parquet(f"{raw_zone}/airports")
    assert landed.schema == original.schema
    assert_same_rows(landed.collect(), original.collect(), "landed copy")


def test_quarantine_loads_only_good_rows(spark):
    from tests.conftest import data_dir
    from waypoint import jobs
    from waypoint.plans.quality import split_quarantine

    folder = data_dir("odd")
    bad = jobs.flights_quarantine(spark, folder)
    good, _ = split_quarantine(jobs.raw_movements(spark, folder))
    stored = jobs.aviation_warehouse(spark, "aviation_checked").table("flights")
    assert_same_rows(stored.collect(), aviation.load_flights(good).collect(), "good rows loaded")
    assert bad.count() + good.count() == jobs.raw_movements(spark, folder).count()


def test_exported_text_is_cut_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 3)
    df = spark.range(10).select(F.concat(F.lit("line\n"), "id").alias("t")).coalesce(1)
    folder = fresh(scratch, "cut")
    assert_same_rows(export_round_trip(df, folder).collect(), df.collect(), "cut export")
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 4


def test_a_report_is_not_scattered_over_files(spark, scratch):
    rows = [("1/1/2021", "5", f"r{i % 2}.csv") for i in range(40)]
    df = spark.createDataFrame(rows, "fecha string, pasajeros string, source_file string").repartition(4)
    missing = [c for c in FLIGHTS.fieldNames() if c not in df.columns]
    root = fresh(scratch, "gathered")
    load_reports(df.withColumns({c: F.lit("x") for c in missing}), Warehouse(spark, root, "gathered_reports"))
    for name in ("r0.csv", "r1.csv"):
        assert len([f for f in os.listdir(f"{root}/gathered_reports/flights/source_file={name}") if f.endswith(".parquet")]) == 1
