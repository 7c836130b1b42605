"""The domestic route network: reachability, connected parts and airport importance.

Routes come from curated movements: a take-off links its airport to the other end, a
landing the other end to its airport, codes trimmed and upper-cased. Movements are
aggregated to one weighted edge per route before any iteration, so the iterative jobs
run over routes, not over movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.text import clean_code
from waypoint.operators.graph import connected_components, pagerank, shortest_hops
from waypoint.plans.traffic import directed_legs


def routes(curated: DataFrame) -> DataFrame:
    """Directed routes with their movement count: ``departure, arrival, weight``."""
    return directed_legs(curated).groupBy("departure", "arrival").agg(F.count(F.lit(1)).alias("weight"))


def airports_reachable(curated: DataFrame, start: str = "AEP") -> DataFrame:
    """Airports reachable from ``start`` over directed routes, with the fewest legs."""
    start_code = start.strip().upper()
    hops = shortest_hops(routes(curated), start_code, "departure", "arrival")
    return hops.select(F.col("vertex").alias("airport"), F.col("hops").cast("int").alias("legs"))


def route_links(curated: DataFrame) -> DataFrame:
    """Undirected links between the two codes of every curated movement with both codes."""
    codes = curated.select(clean_code("aeropuerto").alias("a"), clean_code("origen_destino").alias("b"))
    return codes.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()


def route_network_components(curated: DataFrame) -> DataFrame:
    """Each code's connected part (named by its smallest code) and the part's size."""
    parts = connected_components(route_links(curated), "a", "b")
    return parts.select(F.col("vertex").alias("airport"), "component", F.col("size").cast("bigint").alias("size"))


def airport_rank(curated: DataFrame, damping: float = 0.85) -> DataFrame:
    """Passenger-network importance of each code: weighted PageRank over directed routes."""
    scores = pagerank(routes(curated), "departure", "arrival", "weight", damping=damping)
    return scores.select(F.col("vertex").alias("airport"), "score")
