"""Flight reports on small made-up movements with the cases that matter: late copies, lone ends, midnight and ties."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from waypoint.plans import flights
from waypoint.plans.rentals import rental_elt
from waypoint.schemas import RAW_MOVEMENTS
from waypoint.sources.catalog import Warehouse

ENDS = "report_id long, flight_id long, tipo_de_movimiento string, fecha string, horautc string, aeropuerto string, origen_destino string, pasajeros string"


def test_pair_ends(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        (1, 7, "Despegue", "31/12/2021", "23:50", "AEP", "COR", "N/D"),
        (2, 7, " ATERRIZAJE ", "1/1/2022", "0:40", "COR", "AEP", "12.9"),
        # Sent again: the later report replaces the earlier one whole, its unreadable time included.
        (4, 8, "Despegue", "2/1/2022", "24:10", "EZE", None, None),
        (3, 8, "Despegue", "2/1/2022", "10:00", "AEP", "BHI", "50"),
        (5, 9, "aterrizaje", "31/02/2022", "9:05", "MDZ", "aep", "3"),
        # Landed before it took off.
        (6, 10, "Despegue", "3/1/2022", "10:00", "A", "B", "1"),
        (7, 10, "Aterrizaje", "3/1/2022", "09:59", "B", "A", "2"),
        (8, None, "Despegue", "3/1/2022", "10:00", "A", "B", "1"),
        (9, 11, "Sobrevuelo", "3/1/2022", "10:00", "A", "B", "1"),
        (10, 11, None, "3/1/2022", "10:00", "A", "B", "1"),
    ]
    out = {r[0]: tuple(r[1:]) for r in flights.pair_ends(spark.createDataFrame(rows, ENDS)).collect()}
    at = lambda *x: dt.datetime(*x)
    assert out == {
        7: ("AEP", "COR", at(2021, 12, 31, 23, 50), at(2022, 1, 1, 0, 40), 50, 12, "both"),
        8: ("EZE", None, None, None, None, None, "takeoff"),
        9: ("aep", "MDZ", None, None, None, 3, "landing"),
        10: ("A", "B", at(2022, 1, 3, 10), at(2022, 1, 3, 9, 59), None, 1, "both"),
    }


def test_ends_history_keeps_versions_and_their_span(spark):
    schema = ENDS + ", aerolinea_nombre string, aeronave string"
    first = ("1/1/2022", "10:00", "AEP", "COR", "5", "X", None)
    later = ("1/1/2022", "10:05", "AEP", "COR", "5", "X", "A320")
    sent = [(1, "Despegue", first), (4, " despegue", first), (5, "DESPEGUE", later), (7, "Despegue", later), (9, "Despegue", first), (2, "Aterrizaje", first), (3, "Sobrevuelo", first), (6, None, later)]

    def history(sent):
        ends = spark.createDataFrame([(number, 7, kind, *content) for number, kind, content in sent] + [(90, None, "Despegue", *first)], schema)
        return sorted(((r.movement, r.version, r.from_report, r.until_report, r.reports, r.horautc, r.changed) for r in flights.ends_history(ends.repartition(3)).collect()))

    differing = "horautc,aeronave"
    expected = [("landing", 1, 2, None, 1, "10:00", None), ("takeoff", 1, 1, 5, 2, "10:00", None), ("takeoff", 2, 5, 9, 2, "10:05", differing), ("takeoff", 3, 9, None, 1, "10:00", differing)]
    assert history(sent) == expected
    # The latest content sent once more only adds to its number of reports.
    assert history(sent + [(12, "Despegue", first)]) == expected[:3] + [("takeoff", 3, 9, None, 2, "10:00", differing)]


@pytest.mark.parametrize("shortest, longest", [(60, 240), (0, 0), (5, 7)])
def test_connections_match_all_pairs(spark, shortest, longest):
    rng = random.Random(longest)
    rows = []
    for _ in range(250):
        start = 20 * 1440 + rng.randrange(1500)
        rows.append((rng.choice(["A", "B", "C", "D", None]), rng.choice("ABC"), start, start + rng.choice([20, 60, 90])))
    at = lambda name: F.timestamp_seconds(F.col(name) * 60)
    flown = spark.createDataFrame(rows, "departure string, arrival string, t long, l long")
    result = flights.flight_connections(flown.withColumns({"takeoff_at": at("t"), "landing_at": at("l"), "minutes": F.col("l") - F.col("t")}), shortest, longest)
    known = [r for r in rows if r[0] and r[0] != r[1]]
    journeys = {}
    for a in known:
        for arrival in "ABC":
            ends = [b[3] - a[2] for b in known if b[0] == a[1] and b[1] == arrival != a[0] and shortest <= b[2] - a[3] <= longest]
            if ends:
                journeys.setdefault((a[0], a[1], arrival), []).append(min(ends))
    direct = Counter(r[:2] for r in known)
    assert journeys
    assert {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()} == {k: (len(v), min(v), direct[k[0], k[2]]) for k, v in journeys.items()}


@pytest.mark.parametrize("block", [1440, 60, 7])
def test_peak_hour_matches_all_windows(spark, block):
    rng = random.Random(block)
    start = dt.date(2022, 1, 1)
    rows = []
    for airport in ("aep ", "COR", "X"):
        for _ in range(200 if airport != "X" else 1):
            minute = rng.choice([rng.randrange(4 * 1440), 1440 + rng.randrange(-40, 40)])
            rows.append((airport, start + dt.timedelta(minute // 1440), f"{minute % 1440 // 60}:{minute % 60:02}"))
    moved = spark.createDataFrame(rows + [("COR", start, "24:00"), ("COR", start, None), (None, start, "1:00")], "aeropuerto string, fecha date, horautc string")
    found = {r.airport: (r.peak_start, r.peak_movements) for r in flights.airport_peak_hour(moved, block=block).collect()}
    expected = {}
    for airport in {r[0] for r in rows}:
        times = [dt.datetime.combine(day, dt.time(*map(int, time.split(":")))) for a, day, time in rows if a == airport]
        counts = {t: sum(t <= other < t + dt.timedelta(minutes=60) for other in times) for t in times}
        best = max(counts.values())
        expected[airport.strip().upper()] = (min(t for t in counts if counts[t] == best), best)
    assert found == expected


def test_known_distances(spark):
    airports = [("AEP", "b", "0", "0"), ("AEP", "a", "0", "90"), ("COR", None, "0.0", "180"), ("N", "n", "90", "0"), ("BAD", "x", "S/D", "1")]
    moved = [("L", "Despegue", "aep", "COR ", 10), ("L", "Despegue", "N", "N", 5), ("L", "Despegue", "AEP", None, 5), ("L", "Aterrizaje", "COR", "AEP", 5), ("M", "Despegue", "AEP", "BAD", 5), (None, "Despegue", "AEP", "COR", 5)]
    out = flights.airline_passenger_km(
        spark.createDataFrame(moved, "aerolinea_nombre string, tipo_de_movimiento string, aeropuerto string, origen_destino string, pasajeros int"),
        spark.createDataFrame(airports, "aeropuerto string, denominacion string, latitud string, longitud string"),
    )
    quarter = 6371 * 3.141592653589793 / 2
    found = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert found == {"L": (3, 1, pytest.approx(10 * quarter), pytest.approx(quarter / 2)), "M": (1, 1, 0.0, None)}


def test_airline_keys(spark):
    names = ["AEROLINEAS ARGENTINAS SA", "Aerolíneas  Argentinas", " aerolíneas argentinas S.A.", "SA", "SRL SA", "SALTA", "A SA SRL"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(flights.airline_key("n")).collect()]
    assert keys == ["AEROLINEAS ARGENTINAS"] * 3 + ["SA", "SRL", "SALTA", "A SA"]


def test_second_delivery_changes_only_copies(spark):
    row = lambda date, file, day, pax="5": (date, "10:00", "Regular", "Doméstico", "Despegue", "AEP", None, "X", None, pax, "PROVISORIO", file, dt.datetime(2022, 1, day, tzinfo=dt.timezone.utc))
    first = [row("7/8/2021", "b", 2), row("07/08/2021", "c", 1), row("7/8/2021", "a", 2, "6"), row("7/8/2021", "a", 2, "N/D")]
    once = {tuple(r)[:10]: tuple(r)[10:] for r in flights.curated_once(spark.createDataFrame(first, RAW_MOVEMENTS)).collect()}
    again = {tuple(r)[:10]: tuple(r)[10:] for r in flights.curated_once(spark.createDataFrame(first + first, RAW_MOVEMENTS)).collect()}
    assert Counter(once.values()) == Counter([(2, "c"), (1, "a"), (1, "a")])
    assert again == {k: (2 * copies, file) for k, (copies, file) in once.items()}


def test_publishers_files_with_line_breaks_in_any_order(spark, scratch):
    """The files are made up for the test."""
    base = os.path.join(scratch, f"publisher-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{base}/listings")
    with open(f"{base}/listings/a.csv", "w") as out:
        out.write('rating,fuelType,location.state,location.city,vehicle.make,vehicle.model,renterTripsTaken,reviewCount,owner.id,rate.daily,vehicle.year,vehicle.type\n')
        out.write('3.5,HYBRID,CA,"San\nJose, ""north""",Kia,Soul,4,2,9,30,2018,suv\n4,,TX,Austin,Kia,Soul,4,2,9,30,2018,suv\n')
    with open(f"{base}/listings/b.csv", "w") as out:
        out.write('fuelType,rating,location.state,location.city,vehicle.make,vehicle.model,renterTripsTaken,reviewCount,owner.id,rate.daily,vehicle.year,vehicle.type\n')
        out.write('"",5,ca,,Kia,Rio,,2,9,30,n/a,suv\n')
    with open(f"{base}/states.csv", "w") as out:
        out.write("Official Name State;United States Postal Service state abbreviation;Type\nCalifornia;CA;state\nTexas;TX;state\n")
    name = os.path.basename(base).replace("-", "_")
    loaded = rental_elt(spark, f"{base}/listings", f"{base}/states.csv", Warehouse(spark, base, name), multi_line=True)
    assert sorted(map(tuple, loaded.select("fueltype", "rating", "city", "state_name", "model", "year").collect())) == [
        ("", 5, None, "california", "rio", None),
        ("hybrid", 4, 'san\njose, "north"', "california", "soul", 2018),
    ]
