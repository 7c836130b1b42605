"""Reference SQL (DuckDB dialect) for the route-network jobs, used by the tests as an independent check.

Recursive CTEs enumerate reachability directly, which is quadratic in the number of
airports: fine as a check on test-sized data, not as a production plan.
"""

from __future__ import annotations

from waypoint.plans.aviation_sql import MOVEMENTS_WITH
from waypoint.plans.traffic_sql import LEGS_WITH

AIRPORTS_REACHABLE_SQL = MOVEMENTS_WITH + LEGS_WITH + """
, routes AS (SELECT DISTINCT departure AS src, arrival AS dst FROM legs),
vertices AS (SELECT src AS v FROM routes UNION SELECT dst FROM routes),
bfs AS (
    WITH RECURSIVE walk(vertex, legs) AS (
        SELECT src, 0 FROM routes WHERE src = 'AEP'
        UNION
        SELECT r.dst, w.legs + 1 FROM walk w JOIN routes r ON w.vertex = r.src
        WHERE w.legs < (SELECT count(*) FROM vertices)
    )
    SELECT vertex, min(legs) AS legs FROM walk GROUP BY vertex
)
SELECT vertex AS airport, CAST(legs AS INTEGER) AS legs FROM bfs WHERE vertex <> 'AEP'
"""

ROUTE_NETWORK_COMPONENTS_SQL = MOVEMENTS_WITH + """
, links AS (
    SELECT DISTINCT upper(trim(aeropuerto)) AS a, upper(trim(origen_destino)) AS b
    FROM curated WHERE aeropuerto IS NOT NULL AND origen_destino IS NOT NULL
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
    WITH RECURSIVE closure(v, u) AS (
        SELECT a, a FROM edges
        UNION
        SELECT c.v, e.b FROM closure c JOIN edges e ON c.u = e.a
    )
    SELECT v, min(u) AS component, count(DISTINCT u) AS size FROM closure GROUP BY v
)
SELECT v AS airport, component, CAST(size AS BIGINT) AS size FROM reach
"""
