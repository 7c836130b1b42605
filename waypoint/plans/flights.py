"""Reports that go beyond single movements: whole flights and their connections, busiest hours, distances and reconciled airlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from waypoint.functions.dates import parse_dmy
from waypoint.functions.numbers import to_double, trunc_int
from waypoint.functions.text import clean_code, fold_name
from waypoint.plans.aviation import TAKEOFF, curate_flights, load_flights
from waypoint.schemas import FLIGHT_COLUMNS

# Hour 0 to 23 and two-digit minutes.
TIME_SHAPE = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
MINUTES_PER_DAY = 1440
EARTH_RADIUS_KM = 6371.0
# What a report says about one end of a flight, in the order of the reports' columns.
END_COLUMNS = ("fecha", "horautc", "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros")
# Legal forms that may end an airline's name.
LEGAL_FORMS = ("SA", "SRL")


def utc_minute(date: Column | str, time: Column | str) -> Column:
    """Minutes since 1970 (UTC) of a DATE and a time of day such as ``'9:05'``; NULL when either is missing or unreadable."""
    text = F.col(time) if isinstance(time, str) else time
    parts = F.split(text, ":")
    minute = parts[0].try_cast("int") * 60 + parts[1].try_cast("int")
    return F.when(text.rlike(TIME_SHAPE), F.unix_date(date).cast("long") * MINUTES_PER_DAY + minute)


def _instant(minute: Column) -> Column:
    return F.timestamp_seconds(minute * 60)


def identified_ends(ends: DataFrame) -> DataFrame:
    """Reports that name their flight and are of a take-off or landing, with ``kind``: 'despegue' or 'aterrizaje'."""
    kind = F.lower(F.trim("tipo_de_movimiento"))
    return ends.filter(F.col("flight_id").isNotNull() & kind.isin("despegue", "aterrizaje")).withColumn("kind", kind)


def pair_ends(ends: DataFrame) -> DataFrame:
    """One row per identified flight from the reports of its take-off and its landing.

    Of several reports of one end, the one with the highest number replaces the others whole. A missing end is filled in from
    the other one as far as that tells it: the airport, but not the time. Rows without a flight number or of another movement
    type are left out. Both ends are picked in one aggregation, so the reports are shuffled once.
    """
    report = F.struct("report_id", "aeropuerto", "origen_destino", utc_minute(parse_dmy("fecha"), "horautc").alias("minute"), trunc_int("pasajeros").alias("pasajeros"))
    known = identified_ends(ends).select("flight_id", "kind", report.alias("report"))
    last = lambda name: F.max(F.when(F.col("kind") == name, F.col("report")))
    flights = known.groupBy("flight_id").agg(last("despegue").alias("t"), last("aterrizaje").alias("l"))
    minutes = F.col("l.minute") - F.col("t.minute")
    return flights.select(
        "flight_id",
        F.when(F.col("t").isNotNull(), F.col("t.aeropuerto")).otherwise(F.col("l.origen_destino")).alias("departure"),
        F.when(F.col("l").isNotNull(), F.col("l.aeropuerto")).otherwise(F.col("t.origen_destino")).alias("arrival"),
        _instant(F.col("t.minute")).alias("takeoff_at"),
        _instant(F.col("l.minute")).alias("landing_at"),
        F.when(minutes >= 0, minutes).cast("int").alias("minutes"),
        F.coalesce("t.pasajeros", "l.pasajeros").alias("pasajeros"),
        F.when(F.col("l").isNull(), "takeoff").when(F.col("t").isNull(), "landing").otherwise("both").alias("ends"),
    )


def ends_history(ends: DataFrame) -> DataFrame:
    """Every version of each reported flight end, with the span of reports it held for.

    A later report replaces an earlier one whole. Reports in a row that say the same are one version; content that comes back after
    another is a new one. ``changed`` names the columns that differ from the version before. Only the first report of a version
    is kept, and its neighbours tell the rest, so the reports are shuffled and sorted once.
    """
    movement = F.when(F.col("kind") == "despegue", "takeoff").otherwise("landing")
    reports = identified_ends(ends).select("flight_id", movement.alias("movement"), "report_id", *END_COLUMNS)
    end = Window.partitionBy("flight_id", "movement")
    in_order = end.orderBy("report_id")
    differing = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), c) for c in END_COLUMNS]
    compared = reports.withColumns(
        {"position": F.row_number().over(in_order), "total": F.count(F.lit(1)).over(end), "differing": F.concat_ws(",", *differing)}
    )
    firsts = compared.filter("position = 1 or differing <> ''")
    next_position = F.coalesce(F.lead("position").over(in_order), F.col("total") + 1)
    return firsts.select(
        "flight_id",
        "movement",
        F.row_number().over(in_order).alias("version"),
        F.col("report_id").alias("from_report"),
        F.lead("report_id").over(in_order).alias("until_report"),
        (next_position - F.col("position")).alias("reports"),
        *END_COLUMNS,
        F.when(F.col("position") > 1, F.col("differing")).alias("changed"),
    )


def flight_connections(flights: DataFrame, shortest: int = 60, longest: int = 240) -> DataFrame:
    """Journeys with one change of flight: how many first flights meet an onward one, and the fastest journey.

    ``flights`` are those of :func:`pair_ends`. An onward flight leaves ``shortest`` to ``longest`` minutes after the first one landed, for
    another airport than the journey's start. Flights that land, or leave, on one route in the same minute are taken together first,
    and a busy airport's time is cut into blocks. Each block lists the onward flights that its landings may meet, sorted by where they
    go. A first flight looks them up there, so pairs of flights are neither stored nor shuffled, only flights and totals of routes.
    Flights without both times, without both airports or back to where they began are left out.
    """
    minute = lambda name: (F.unix_seconds(name) / 60).cast("long")
    known = flights.filter("minutes is not null and departure <> arrival").select("departure", "arrival", minute("takeoff_at").alias("left"), minute("landing_at").alias("landed"))
    block = lambda at: F.floor(at / (longest - shortest + 1))
    landings = known.select("departure", F.col("arrival").alias("via"), "landed", "left", block(F.col("landed")).alias("block")).repartition("via", "block")
    firsts = landings.groupBy("via", "block", "departure", "landed").agg(F.count(F.lit(1)).alias("n"), F.max("left").alias("left"))
    met_by = F.explode(F.sequence(block(F.col("left") - longest), block(F.col("left") - shortest)))
    takeoffs = known.select(F.col("departure").alias("via"), "arrival", F.col("left").alias("leaves"), F.col("landed").alias("ends"), met_by.alias("block")).repartition("via", "block")
    onwards = takeoffs.groupBy("via", "block", "arrival", "leaves").agg(F.min("ends").alias("ends"))
    lists = onwards.groupBy("via", "block").agg(F.sort_array(F.collect_list(F.struct("arrival", "ends", "leaves"))).alias("onwards"))
    in_time = lambda o: o["leaves"].between(F.col("landed") + shortest, F.col("landed") + longest) & (o["arrival"] != F.col("departure"))
    met = firsts.join(lists, ["via", "block"]).withColumn("onwards", F.filter("onwards", in_time))
    # The same first flights may meet several onward ones to an airport: the first in the list ends earliest.
    earliest = F.filter("onwards", lambda o, i: (i == 0) | (o["arrival"] != F.get("onwards", i - 1)["arrival"]))
    journeys = met.select("departure", "via", "n", "left", F.explode(earliest).alias("o")).select("departure", "via", "o.arrival", "n", (F.col("o.ends") - F.col("left")).alias("minutes"))
    routes = journeys.groupBy("departure", "via", "arrival").agg(F.sum("n").alias("connections"), F.min("minutes").cast("int").alias("fastest_minutes"))
    direct = known.groupBy("departure", "arrival").agg(F.count(F.lit(1)).alias("direct_flights"))
    joined = routes.join(direct, ["departure", "arrival"], "left")
    return joined.select("departure", "via", "arrival", "connections", "fastest_minutes", F.coalesce("direct_flights", F.lit(0)).alias("direct_flights"))


def airport_peak_hour(curated: DataFrame, minutes: int = 60, block: int = MINUTES_PER_DAY) -> DataFrame:
    """The most movements each airport had within ``minutes`` minutes, and the first movement from which on it had them.

    Movements are first counted by minute. An airport's time is cut into blocks, so that a busy one is no single task; a minute also
    goes to the block before its own if a stretch from there can reach it. Movements without a readable time or an airport are left out.
    """
    counts = curated.select(clean_code("aeropuerto").alias("airport"), utc_minute("fecha", "horautc").alias("minute"))
    counts = counts.filter("airport is not null and minute is not null").groupBy("airport", "minute").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("minute") / block)
    reaching = F.sequence(F.floor((F.col("minute") - (minutes - 1)) / block), own)
    dealt = counts.withColumns({"own": own, "block": F.explode(reaching)})
    ahead = Window.partitionBy("airport", "block").orderBy("minute").rangeBetween(0, minutes - 1)
    stretches = dealt.withColumn("movements", F.sum("n").over(ahead)).filter("own = block")
    best = stretches.groupBy("airport").agg(F.max(F.struct("movements", (-F.col("minute")).alias("start"))).alias("best"))
    return best.select("airport", _instant(-F.col("best.start")).alias("peak_start"), F.col("best.movements").alias("peak_movements"))


def _nulls_last(*columns: str) -> list[Column]:
    return [c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]


def airline_passenger_km(curated: DataFrame, airports: DataFrame) -> DataFrame:
    """Passenger-kilometres of each named airline's take-offs, by great circle between the two airports.

    Where a code is registered more than once, the first row by name and coordinates counts. Take-offs between airports
    whose position isn't known are counted apart. Take-offs are added up by route before positions are looked up.
    """
    first = F.min(F.struct(*_nulls_last("denominacion", "latitud", "longitud"))).alias("first")
    registry = airports.select(clean_code("aeropuerto").alias("code"), "denominacion", "latitud", "longitud").groupBy("code").agg(first)
    places = registry.select("code", F.radians(to_double("first.latitud")).alias("lat"), F.radians(to_double("first.longitud")).alias("lon"))
    side = lambda name: places.select(*[F.col(c).alias(f"{name}_{c}") for c in places.columns])
    takeoffs = curated.filter((F.col("tipo_de_movimiento") == TAKEOFF) & F.col("aerolinea_nombre").isNotNull())
    routes = takeoffs.groupBy("aerolinea_nombre", clean_code("aeropuerto").alias("from_code"), clean_code("origen_destino").alias("to_code")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("pasajeros").alias("passengers")
    )
    joined = routes.join(side("from"), "from_code", "left").join(side("to"), "to_code", "left")
    half = lambda a, b: F.pow(F.sin((F.col(b) - F.col(a)) / 2), 2)
    chord = half("from_lat", "to_lat") + F.cos("from_lat") * F.cos("to_lat") * half("from_lon", "to_lon")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    measured = joined.withColumn("km", F.when(chord.isNotNull(), km))
    flown = F.sum(F.when(F.col("km").isNotNull(), F.col("flights")))
    return measured.groupBy("aerolinea_nombre").agg(
        F.sum("flights").alias("takeoffs"),
        F.coalesce(F.sum(F.when(F.col("km").isNull(), F.col("flights"))), F.lit(0)).alias("unmeasured"),
        F.coalesce(F.sum(F.col("passengers") * F.col("km")), F.lit(0.0)).alias("passenger_km"),
        (F.sum(F.col("flights") * F.col("km")) / flown).alias("mean_km"),
    )


def airline_key(name: Column | str) -> Column:
    """An airline's name without case, accents, full stops, extra spaces and a legal form at its end."""
    plain = fold_name(F.replace(F.col(name) if isinstance(name, str) else name, F.lit("."), F.lit("")))
    return F.regexp_replace(plain, rf" ({'|'.join(LEGAL_FORMS)})\z", "")


def airline_totals_reconciled(curated: DataFrame) -> DataFrame:
    """Movements and passengers per airline, all spellings and legal forms of its name taken as one.

    Rows are first added up by exact name, so names are compared once each. ``usual_name`` is the spelling most movements have.
    """
    names = curated.filter(F.col("aerolinea_nombre").isNotNull()).groupBy("aerolinea_nombre").agg(F.count(F.lit(1)).alias("n"), F.sum("pasajeros").alias("passengers"))
    usual = F.min(F.struct((-F.col("n")).alias("n"), "aerolinea_nombre"))["aerolinea_nombre"]
    return names.groupBy(airline_key("aerolinea_nombre").alias("airline")).agg(
        F.count(F.lit(1)).alias("names"), usual.alias("usual_name"), F.sum("n").alias("movements"), F.sum("passengers").alias("total_pasajeros")
    )


def curated_once(raw: DataFrame) -> DataFrame:
    """Curated domestic movements with repeated and re-sent rows as one: ``copies`` of them, first delivered in ``first_file``.

    Rows are equal when all columns of a curated movement are, NULL counting as equal to NULL. They are dealt out by these columns first:
    few are copies, so adding up where they are read would only sort all rows of a large file in one task's memory.
    """
    rows = curate_flights(load_flights(raw, keep=["received_at", "source_file"])).repartition(*FLIGHT_COLUMNS)
    first = F.min(F.struct("received_at", "source_file"))["source_file"]
    return rows.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), first.alias("first_file"))
