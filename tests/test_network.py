"""Graph operators against brute-force versions on graphs built here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.operators import connected_components, hops_from, pagerank, undirected_nodes
from flightmart.operators import graph
from flightmart.plans import network
from flightmart.plans.facts import current_flights
from tests.helpers import flight, flights


def random_edges(seed=3, nodes=30, edges=45):
    rnd = random.Random(seed)
    names = [f"N{i:02d}" for i in range(nodes)]
    return names, [(rnd.choice(names), rnd.choice(names)) for _ in range(edges)]


def test_components_match_union_find(spark):
    names, edges = random_edges()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    check = graph._are_stars
    monkeypatch.setattr(graph, "_are_stars", lambda links: rounds.append(1) or check(links))
    order = list(range(1001))
    random.Random(8).shuffle(order)
    for nodes in (range(1001), order):
        rounds.clear()
        chain = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(2000, 2000)], "src long, dst long")
        found = {r.node: r.component for r in connected_components(chain).collect()}
        assert found == {n: 0 for n in range(1001)} | {2000: 2000}
        assert len(rounds) <= 20


def test_pagerank_matches_dense_solution(spark):
    names, edges = random_edges(seed=5)
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    w = {}
    for a, b in edges:
        if a != b:
            w[(a, b)] = w.get((a, b), 0) + 1.0
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] += c
    out = m.sum(axis=0)
    g = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - 0.85 * g, np.full(n, 0.15 / n))
    r = r / r.sum()
    wdf = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src string, dst string, w double")
    ndf = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {x.node: x.rank for x in pagerank(wdf, ndf).collect()}
    assert max(abs(got[k] - r[idx[k]]) / r[idx[k]] for k in nodes) < 1e-4


def test_hops_match_python_bfs(spark):
    names, edges = random_edges(seed=11, edges=60)
    start = edges[0][0]
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
    want, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in want:
                    want[v] = want[u] + 1
                    nxt.append(v)
        frontier = nxt
    df = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.hops for r in hops_from(df, start).collect()} == want


def test_same_day_connections_against_pairs(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(120):
        dep = rnd.randrange(0, 1400)
        arr = (dep + rnd.randrange(30, 300)) % 1440
        rows.append(flight(number=str(i), origin=rnd.choice("ABCD") * 3, dest=rnd.choice("ABCD") * 3,
                           dep=str(dep // 60 * 100 + dep % 60), crs_arr_time=str(arr // 60 * 100 + arr % 60),
                           fl_date=rnd.choice(["2023-01-02", "2023-01-03"]),
                           cancelled=rnd.choice(["0.0", "0.0", "0.0", "1.0"])))
    cur = current_flights(flights(spark, rows))
    got = {r.airport: (r.connections, r.onward_destinations) for r in network.same_day_connections(cur).collect()}
    legs = [r for r in cur.collect() if not r.is_cancelled]
    mins = lambda t: int(t[:2]) * 60 + int(t[3:])
    want = {}
    for a in legs:
        if mins(a.crs_arrival_time) < mins(a.crs_departure_time):
            continue
        for d in legs:
            if (d.pk != a.pk and d.origin_airport == a.destination_airport and d.dt == a.dt
                    and d.destination_airport != a.origin_airport
                    and 45 <= mins(d.crs_departure_time) - mins(a.crs_arrival_time) <= 180):
                c, s = want.get(a.destination_airport, (0, set()))
                want[a.destination_airport] = (c + 1, s | {d.destination_airport})
    assert got == {k: (c, len(s)) for k, (c, s) in want.items()}


def test_undirected_nodes(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "d")], "src string, dst string")
    assert sorted(r.node for r in undirected_nodes(df).collect()) == ["a", "b", "c", "d"]


def test_most_reliable_trips_match_all_paths(spark):
    rnd = random.Random(12)
    names = "ABCDEFGH"
    leg = {(a, b): rnd.choice([0.3, 0.6, 0.9, 1.0]) for a in names[:7] for b in names if a != b and rnd.random() < 0.3}
    best = dict(leg)
    for b in names:
        for a in names:
            for c in names:
                if a != c and (a, b) in best and (b, c) in best:
                    best[a, c] = max(best.get((a, c), 0), best[a, b] * best[b, c])
    routes = spark.createDataFrame([(a, b, x) for (a, b), x in leg.items()],
                                   "origin_airport string, destination_airport string, reliability double")
    rows = network.most_reliable_trips(routes).collect()
    assert len(rows) == len(best) > len(leg)
    for r in rows:
        assert abs(r.reliability - best[r.origin_airport, r.destination_airport]) < 1e-12
        assert (r.path[0], r.path[-1]) == (r.origin_airport, r.destination_airport) and len(set(r.path)) == len(r.path)
        product = 1.0
        for step in zip(r.path, r.path[1:]):
            product *= leg[step]
        assert abs(product - r.reliability) < 1e-12
    assert network.most_reliable_trips(routes.limit(0)).count() == 0


def test_route_reliability_counts_good_flights(spark):
    raw = flights(spark, [flight(number="1"), flight(number="2", dep_delay="5.0"), flight(number="3", cancelled="1.0"),
                          flight(number="4", origin="CCC"), flight(number="5", dest="AAA"), flight(number="6", dest=None)])
    got = {(r.origin_airport, r.destination_airport): r.reliability for r in network.route_reliability(current_flights(raw)).collect()}
    assert got == {("AAA", "BBB"): (1 + 20 * 0.5) / 23, ("CCC", "BBB"): (1 + 20 * 0.5) / 21}


@pytest.mark.parametrize("report, operator", [("route_components", "connected_components"),
                                              ("airport_pagerank", "pagerank"), ("hops_from_hub", "hops_from")])
def test_network_reports_read_the_flights_once(spark, monkeypatch, report, operator):
    """The graph operators get stored routes, not a plan that selects current flights again."""
    given = []
    original = getattr(network, operator)
    monkeypatch.setattr(network, operator, lambda edges, *more, **named: given.append(edges) or original(edges, *more, **named))
    current = current_flights(flights(spark, [flight(), flight(number="2", origin="BBB", dest="AAA")]))
    assert {r.airport for r in getattr(network, report)(current).collect()} == {"AAA", "BBB"}
    assert "Window" not in given[0]._jdf.queryExecution().executedPlan().toString()
