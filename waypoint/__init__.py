"""waypoint: batch and streaming warehouse jobs for flight movements and car rentals on Spark.

Two domains share one toolkit:

* aviation: monthly movement reports and an airport registry are loaded into typed
  warehouse tables, curated to domestic movements and queried (counts, passenger totals,
  boards, rankings, route-network analyses, data-quality reports, streaming loads);
* car rental: raw listings and a US-states reference are cleaned, joined and loaded into a
  rental analytics table, then queried (eco rentals, state and model rankings, averages).

Everything is expressed with DataFrame and Spark SQL built-ins so Catalyst can push filters
into Parquet scans, prune columns and pick join strategies; Python runs only where a
stateful streaming operator needs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
