"""Graph jobs against brute-force versions on made-up edges and on the route network."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from tests.conftest import data_dir
from waypoint import jobs
from waypoint.operators.graph import connected_components, pagerank, shortest_hops
from waypoint.plans.aviation import curated_movements
from waypoint.plans.network import route_links, routes

# Made-up edges: a chain, a branch, a self loop, a repeated edge, a cycle and an isolated pair.
EDGES = [
    ("A", "B", 3), ("B", "C", 1), ("C", "D", 2), ("B", "E", 1), ("E", "E", 4),
    ("A", "B", 2), ("D", "A", 1), ("X", "Y", 5), ("Z", "Z", 1),
]


def brute_hops(edges, start):
    adj = {}
    for s, d, *_ in edges:
        adj.setdefault(s, set()).add(d)
    seen, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for u in adj.get(v, ()):
            if u not in seen:
                seen[u] = seen[v] + 1
                queue.append(u)
    seen.pop(start)
    return seen


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, weight in edges:
        w[idx[s], idx[d]] += weight
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_shortest_hops_small(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, weight long")
    got = {r.vertex: r.hops for r in shortest_hops(df, "A").collect()}
    assert got == brute_hops(EDGES, "A")


def test_components_small(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, weight long")
    got = {r.vertex: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == brute_components(EDGES)


def test_pagerank_small(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, weight long")
    got = {r.vertex: r.score for r in pagerank(df).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_airport_rank_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    edges = [(r.departure, r.arrival, r.weight) for r in routes(curated_movements(jobs.raw_movements(spark, folder))).collect()]
    want = brute_pagerank(edges)
    got = {r.airport: r.score for r in jobs.airport_rank(spark, folder).collect()}
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_components_match_brute_force_on_routes(spark):
    folder = data_dir("odd")
    links = [(r.a, r.b) for r in route_links(curated_movements(jobs.raw_movements(spark, folder))).collect()]
    want = brute_components(links)
    got = {r.airport: (r.component, r.size) for r in jobs.route_network_components(spark, folder).collect()}
    assert got == want
