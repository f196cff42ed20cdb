"""Each job against the DuckDB statement of its result."""

import os

import duckdb
import pytest

from flightmart import jobs
from flightmart.oracles import ORACLE_SQL
from tests.helpers import assert_same_rows

TABLES = ("flight_records", "airline_registry", "airport_codes")

# Jobs checked on the table copy with nulls, repeated rows and repeated keys.
ODD_CHECKED = ("build_dim_airlines", "build_dim_airports", "build_dim_date", "build_fct_flights",
               "fact_key_report", "upsert_flight_corrections", "star_flights", "airline_performance",
               "calendar_rollup", "exact_delay_percentiles", "same_day_connections", "raw_column_profile",
               "duplicate_flight_rows", "conflicting_flight_keys", "unknown_dimension_codes", "on_time_streaks")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    res = duck(folder).sql(ORACLE_SQL[name])
    assert df.columns == res.columns
    assert_same_rows([tuple(r) for r in df.collect()], res.fetchall())


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_small_tables(spark, data_dir, name):
    check(spark, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, data_dir, name):
    check(spark, os.path.join(data_dir, "odd"), name)
