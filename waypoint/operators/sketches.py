"""Approximate aggregates with stated error bounds.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) are mergeable sketches: each task builds a small sketch for its
rows and only sketches cross the shuffle, so memory per group stays bounded however many
rows a hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_aircraft_by_airline(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft types per named airline (relative standard deviation ``rsd``).

    With ``rsd=0.01`` about 95% of estimates fall within 2% of the exact count; small
    sets are counted exactly by the sparse representation.
    """
    named = curated.filter(F.col("aerolinea_nombre").isNotNull() & F.col("aeronave").isNotNull())
    return named.groupBy("aerolinea_nombre").agg(
        F.approx_count_distinct("aeronave", rsd).cast("bigint").alias("aircraft_types")
    )


def passenger_quantiles_by_airline(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of passengers per movement, per named airline.

    Each result is a value present in the group whose rank is within ``n / accuracy`` of
    the exact rank.
    """
    named = curated.filter(F.col("aerolinea_nombre").isNotNull())
    q = F.percentile_approx("pasajeros", [0.5, 0.9], accuracy)
    return named.groupBy("aerolinea_nombre").agg(q.alias("q")).select(
        "aerolinea_nombre", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
