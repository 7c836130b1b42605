"""Delivery checks for movement reports and the airport registry.

These reports make the defects of a delivery visible before or while loading: bad dates,
unusable passenger counts, unknown classifications, late and repeated rows, airline names
that differ only in spelling, and codes the registry cannot resolve. Each is a single
grouped aggregation (or two, for checks across files), so hot keys are combined inside
each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.dates import month_start, parse_dmy, utc_date
from waypoint.functions.numbers import is_numeric_text
from waypoint.functions.text import fold_key, fold_name
from waypoint.plans.aviation import DOMESTIC, INTERNATIONAL, LANDING, LOAD_END, LOAD_START, TAKEOFF
from waypoint.schemas import REPORT_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def received_month(col: Column | str = "received_at") -> Column:
    """First day of the UTC month in which a report arrived."""
    return month_start(utc_date(col))


def flights_quality_by_file(
    raw: DataFrame, start: dt.date = LOAD_START, end: dt.date = LOAD_END
) -> DataFrame:
    """Per report file: rows and the count of each defect.

    ``late`` counts valid dates whose month is before the month preceding the file's
    arrival month (a report arriving in March normally covers February).
    """
    fecha = parse_dmy("fecha")
    pax = F.col("pasajeros")
    kind = fold_key("clasificacion_de_vuelo")
    rows = raw.select(
        "source_file",
        "received_at",
        fecha.alias("d"),
        pax.isNull().alias("pax_null"),
        (pax.isNotNull() & ~is_numeric_text(pax)).alias("pax_bad"),
        (kind.isNull() | ~kind.isin(DOMESTIC, INTERNATIONAL)).alias("unknown_kind"),
    )
    d = F.col("d")
    return rows.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        _count().alias("rows"),
        _count_if(d.isNull()).alias("bad_date"),
        _count_if(d.isNotNull() & ~d.between(F.lit(start), F.lit(end))).alias("out_of_window"),
        _count_if(F.col("pax_bad")).alias("bad_passengers"),
        _count_if(F.col("pax_null")).alias("null_passengers"),
        _count_if(F.col("unknown_kind")).alias("unknown_classification"),
        _count_if(month_start(d) < F.add_months(received_month(), -1)).alias("late"),
    )


QUARANTINE_REASON = "reason"


def quarantine_reason() -> Column:
    """Why a raw movement row cannot be typed (first failing check), or NULL when it can."""
    pax = F.col("pasajeros")
    tipo = F.col("tipo_de_movimiento")
    return (
        F.when(parse_dmy("fecha").isNull(), F.lit("bad_date"))
        .when(pax.isNotNull() & ~is_numeric_text(pax), F.lit("bad_passengers"))
        .when(tipo.isNull() | ~tipo.isin(TAKEOFF, LANDING), F.lit("bad_movement_type"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw movement rows into (good rows, quarantined rows with their reason)."""
    tagged = raw.withColumn(QUARANTINE_REASON, quarantine_reason())
    good = tagged.filter(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON)
    bad = tagged.filter(F.col(QUARANTINE_REASON).isNotNull()).select(
        "fecha", "pasajeros", "tipo_de_movimiento", "source_file", QUARANTINE_REASON
    )
    return good, bad


def late_movements(raw: DataFrame) -> DataFrame:
    """Late rows per (file, movement month): arrived after the month following their month.

    ``months_late`` is the number of whole months between the movement month and the
    month before the arrival month.
    """
    expected = F.add_months(received_month(), -1)
    rows = raw.select("source_file", month_start(parse_dmy("fecha")).alias("movement_month"), expected.alias("expected"))
    late = rows.filter(F.col("movement_month") < F.col("expected"))
    return late.groupBy("source_file", "movement_month").agg(
        _count().alias("late_rows"),
        F.max(F.months_between("expected", "movement_month")).cast("int").alias("months_late"),
    )


def repeated_movements(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once within the same report file, with their multiplicity.

    NULLs compare equal, as grouping treats them. Partial aggregation folds copies inside
    each task, so even a row repeated across a third of the input costs one partial row
    per task.
    """
    keys = REPORT_COLUMNS + ["source_file"]
    return raw.groupBy(*keys).agg(_count().alias("copies")).filter(F.col("copies") > 1)


def resent_movements(raw: DataFrame) -> DataFrame:
    """Report rows delivered in two or more files: the number of files and the first one.

    First per (row, file), then per row: ``first_file`` is the file that arrived first,
    ties by name. Rows are dealt out by their report columns, which serves both steps, so
    they are shuffled once.
    """
    per_file = raw.repartition(*REPORT_COLUMNS).groupBy(*REPORT_COLUMNS, "source_file").agg(F.min("received_at").alias("received_at"))
    first = F.min(F.struct("received_at", "source_file"))
    return (
        per_file.groupBy(*REPORT_COLUMNS)
        .agg(_count().alias("files"), first.alias("first"))
        .filter(F.col("files") >= 2)
        .select(*REPORT_COLUMNS, "files", F.col("first.source_file").alias("first_file"))
    )


def airline_name_variants(raw: DataFrame) -> DataFrame:
    """Airline spellings that fold to the same name, for reconciliation.

    The fold trims, upper-cases, removes accents (composed or decomposed) and collapses
    inner spaces. Names are counted first, so the fold groups see one row per spelling.
    """
    names = (
        raw.filter(F.col("aerolinea_nombre").isNotNull())
        .groupBy("aerolinea_nombre")
        .agg(_count().alias("rows"))
        .withColumn("folded_name", fold_name("aerolinea_nombre"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded_name"))
    return (
        names.withColumn("spellings", spellings)
        .filter(F.col("spellings") >= 2)
        .select("folded_name", "aerolinea_nombre", "rows")
    )


def airports_duplicate_codes(airports: DataFrame) -> DataFrame:
    """Codes registered more than once, per role (local code or IATA), with distinct names."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("code")) for role in ("aeropuerto", "iata")])
    stacked = (
        airports.select(F.explode(roles).alias("r"), "denominacion")
        .select("r.role", "r.code", "denominacion")
        .filter(F.col("code").isNotNull())
    )
    return (
        stacked.groupBy("role", "code")
        .agg(_count().alias("registrations"), F.count_distinct("denominacion").alias("names"))
        .filter(F.col("registrations") >= 2)
    )


def unmatched_airport_codes(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Movement codes the registry's IATA column cannot resolve, per role, with their usage.

    Codes are counted first (one row per role and code), then checked against the
    registry, so the lookups see a small, aggregated side.
    """
    roles = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("airport").alias("role"), F.col("aeropuerto").alias("code")),
                F.struct(F.lit("other_end").alias("role"), F.col("origen_destino").alias("code")),
            )
        ).alias("r")
    ).select("r.role", "r.code")
    usage = roles.filter(F.col("code").isNotNull()).groupBy("role", "code").agg(_count().alias("rows"))
    iata = airports.filter(F.col("iata").isNotNull()).select(F.col("iata").alias("code")).distinct()
    local = airports.select(F.col("aeropuerto").alias("code")).distinct().withColumn("local", F.lit(True))
    unmatched = usage.join(iata, "code", "left_anti")
    return unmatched.join(local, "code", "left").select(
        "role", "code", "rows", F.coalesce(F.col("local"), F.lit(False)).alias("matched_by_local_code")
    )
