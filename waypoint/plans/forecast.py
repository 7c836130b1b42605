"""Passenger forecasts from the curated monthly history.

Each airline's monthly passenger totals get a least-squares linear trend, fitted with
Spark's regression aggregates (``regr_slope`` / ``regr_intercept``) in one grouped
aggregation, and projected over the next months. Months without movements count as 0 so
the trend sees the real calendar; an airline with a single month gets a flat forecast.
The same aggregation fits the trend once more without the latest months, to tell how far off it would have been there.
There is no seasonal term: less than two years of history can't tell a season from growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.dates import month_start


def _month_index(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def monthly_history(curated: DataFrame) -> DataFrame:
    """Passengers per (named airline, month), months without movements filled with 0.

    The calendar runs from each airline's first month to the last month of the data.
    """
    named = curated.filter(F.col("aerolinea_nombre").isNotNull())
    totals = named.groupBy("aerolinea_nombre", month_start("fecha").alias("month")).agg(
        F.sum("pasajeros").cast("bigint").alias("total_pasajeros")
    )
    last = totals.agg(F.max("month")).first()[0]
    if last is None:
        return totals.withColumn("t", _month_index("month"))
    spans = totals.groupBy("aerolinea_nombre").agg(F.min("month").alias("first"))
    calendar = spans.select(
        "aerolinea_nombre",
        F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = calendar.join(totals, ["aerolinea_nombre", "month"], "left").select(
        "aerolinea_nombre", "month", F.coalesce("total_pasajeros", F.lit(0)).alias("total_pasajeros")
    )
    return filled.withColumn("t", _month_index("month"))


def _trend(until: int) -> Column:
    """Slope and intercept of the totals at least ``until`` months before the last; with one such month, flat."""
    total = F.when(F.col("age") >= until, F.col("total_pasajeros"))
    slope = F.regr_slope(total, F.col("t"))
    level = F.when(slope.isNotNull(), F.regr_intercept(total, F.col("t"))).otherwise(F.avg(total))
    return F.struct(F.coalesce(slope, F.lit(0.0)).alias("slope"), level.alias("intercept"))


def _projected(trend: str, t: Column) -> Column:
    """Passengers in month ``t``, none below 0; NULL without a trend."""
    passengers = F.col(f"{trend}.intercept") + F.col(f"{trend}.slope") * t
    return F.when(passengers.isNotNull(), F.greatest(F.round(passengers), F.lit(0.0))).cast("bigint")


def monthly_passenger_forecast(curated: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast passengers per named airline for the ``horizon`` months (12 at most) after the data.

    Columns: ``aerolinea_nombre, month, forecast_pasajeros, history_months, slope``, and how the method does on the last ``horizon`` months
    of the data when it learns from those before: ``held_out_pasajeros`` flew in them, ``held_out_off`` is by how many passengers the forecasts
    miss, added up over the months, and ``last_year_off`` the same for taking the values of a year earlier. They add up over airlines. NULL: too little history.
    """
    history = monthly_history(curated)
    last = F.max("t").over(Window.partitionBy("aerolinea_nombre"))
    month = F.struct("t", F.col("total_pasajeros").alias("total"))
    months_from = lambda age: F.sort_array(F.collect_list(F.when(F.col("age").between(age, age + horizon - 1), month)))
    fits = history.withColumn("age", last - F.col("t")).groupBy("aerolinea_nombre").agg(
        _trend(0).alias("trend"),
        _trend(horizon).alias("earlier_trend"),
        months_from(0).alias("held_out"),
        months_from(12).alias("year_before"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("history_months"),
    )
    added_up = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)
    missed = F.transform("held_out", lambda m: F.abs(_projected("earlier_trend", m["t"]) - m["total"]))
    missed_last_year = F.zip_with("held_out", "year_before", lambda now, then: F.abs(now["total"] - then["total"]))
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    return ahead.select(
        "aerolinea_nombre",
        F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        _projected("trend", t).alias("forecast_pasajeros"),
        F.col("history_months").cast("int").alias("history_months"),
        F.col("trend.slope").alias("slope"),
        added_up(F.transform("held_out", lambda m: m["total"])).alias("held_out_pasajeros"),
        added_up(missed).alias("held_out_off"),
        added_up(missed_last_year).alias("last_year_off"),
    )
