"""Approximate reports within their stated error, on the small tables."""

import math
import os

from pyspark.sql import functions as F

from flightmart import jobs
from flightmart.plans import analytics, facts, sketches
from flightmart.sources import RawTables


def current(spark, data_dir):
    return facts.current_flights(RawTables(spark, os.path.join(data_dir, "sf0.001")).flights())


def test_quantiles_within_rank_error(spark, data_dir):
    cur = current(spark, data_dir)
    approx = {r.airline_iata_code: r for r in sketches.approx_delay_quantiles(cur).collect()}
    values = {}
    for r in cur.where(F.col("delay_time").isNotNull()).select("airline_iata_code", "delay_time").collect():
        values.setdefault(r.airline_iata_code, []).append(r.delay_time)
    for code, xs in values.items():
        xs.sort()
        n = len(xs)
        assert approx[code].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            t = math.ceil(q * n)
            err = max(1, 0.01 * n)
            ok = [xs[i - 1] for i in range(1, n + 1) if abs(i - t) <= err]
            assert getattr(approx[code], name) in ok


def test_distinct_counts_within_error(spark, data_dir):
    cur = current(spark, data_dir)
    got = {r.airline_iata_code: (r.routes, r.destinations) for r in sketches.approx_distinct_routes(cur).collect()}
    exact = {}
    for r in cur.collect():
        rs, ds = exact.setdefault(r.airline_iata_code, (set(), set()))
        if r.origin_airport is not None and r.destination_airport is not None:
            rs.add((r.origin_airport, r.destination_airport))
        if r.destination_airport is not None:
            ds.add(r.destination_airport)
    for code, (rs, ds) in exact.items():
        for est, true in zip(got[code], (len(rs), len(ds))):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_distinct_keys_and_top_routes(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001")).flights()
    fact = facts.derive_fact(raw)
    got = {r.year: (r.rows, r.distinct_keys) for r in sketches.approx_distinct_keys_by_year(fact).collect()}
    want = {r.year: (r.rows, r.keys) for r in fact.groupBy(F.year("dt").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pk").alias("keys")).collect()}
    for y, (rows, keys) in want.items():
        assert got[y][0] == rows and abs(got[y][1] - keys) <= 0.03 * keys
    cur = facts.current_flights(raw)
    coded = cur.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    n = coded.count()
    counts = {(r.origin_airport, r.destination_airport): r["count"]
              for r in coded.groupBy("origin_airport", "destination_airport").count().collect()}
    top = {(r.origin_airport, r.destination_airport): r.est_flights for r in sketches.top_routes(cur).collect()}
    for route, c in counts.items():
        if c >= 0.002 * n:
            assert route in top
        if c < 0.001 * n:
            assert route not in top
    assert all(abs(top[k] - counts[k]) <= 0.001 * n for k in top)


def test_sample_within_bounds(spark, data_dir):
    cur = current(spark, data_dir)
    exact = {r.airline_iata_code: (r.flights, r.delay_rate) for r in
             analytics.performance_measures(cur, ["airline_iata_code"]).collect()}
    for r in analytics.sampled_delay_rate(cur, seed=17).collect():
        n, p = exact[r.airline_iata_code]
        assert abs(r.sampled - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        assert abs(r.est_delay_rate - p) <= 4 * math.sqrt(p * (1 - p) / r.sampled) + 1 / r.sampled
