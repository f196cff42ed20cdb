"""Helpers for building small raw inputs and comparing results.

All flight, airline and airport rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime
import math

from flightmart.sources.schemas import RAW_AIRLINES, RAW_AIRPORTS, RAW_FLIGHTS


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def flights(spark, rows):
    """Raw flight rows from dicts; absent fields are NULL."""
    return _frame(spark, RAW_FLIGHTS, rows)


def airlines(spark, rows):
    return _frame(spark, RAW_AIRLINES, rows)


def airports(spark, rows):
    return _frame(spark, RAW_AIRPORTS, rows)


def flight(fl_date="2023-01-02", carrier="AA", number="1", origin="AAA", dest="BBB", dep="900",
           received="2023-01-03 03:00:00", source="flights/2023/01/03/batch_0.csv", **more):
    """One raw flight row; keyword arguments override or add raw fields."""
    row = {"fl_date": fl_date, "op_carrier": carrier, "op_carrier_fl_num": number, "origin": origin,
           "dest": dest, "crs_dep_time": dep, "crs_arr_time": "1100", "dep_time": dep + ".0",
           "dep_delay": "0.0", "cancelled": "0.0", "diverted": "0.0", "distance": "400.0",
           "source_file": source, "received_at": datetime.datetime.fromisoformat(received)}
    row.update(more)
    return row


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    """Equal as multisets of rows, floats compared with a tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=_key)
    for x, y in zip(g, w):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
