"""The physical plans are the ones intended: pruned scans, no Python
evaluation, top-1 cut before the shuffle, broadcast dimensions, partition
pruning on the stored fact."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from flightmart import jobs
from flightmart.plans import analytics, dimensions, facts, loads
from flightmart.sources import RawTables
from flightmart.sources.schemas import FCT_FLIGHTS
from tests.helpers import flight, flights


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tables(spark, data_dir):
    return RawTables(spark, os.path.join(data_dir, "sf0.001"))


def test_fact_derivation_is_short_enough_to_compile(spark, data_dir):
    """The JVM only interprets methods above 8,000 bytes of bytecode."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        facts.derive_fact(tables(spark, data_dir).flights(), keep=("received_at",)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) < 8000


def test_daily_load_joins_the_last_days_without_moving_the_flights(spark, workdir, monkeypatch):
    kept = []
    monkeypatch.setattr(loads, "replace_partitions", lambda df, path, by: kept.append(df))
    monkeypatch.setattr(loads, "rebuild_dim_date", lambda spark, root: None)
    loads.load_daily(spark, flights(spark, [flight(), flight(number="2", received="2023-01-04 03:00:00")]), workdir)
    p = plan(kept[0])
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p
    assert [r.flight_number for r in kept[0].collect()] == [2]


def test_resumed_appends_pick_deliveries_without_moving_the_flights(spark, workdir, monkeypatch):
    kept = []
    monkeypatch.setattr(loads, "append_partitioned", lambda df, path, by: kept.append(df))
    assert loads.resume_fact_appends(spark, flights(spark, [flight(), flight(number="2")]), workdir) == 1
    p = plan(kept[0])
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p
    assert kept[0].count() == 2


def test_merged_flights_are_stored_in_columns(spark, workdir):
    """Later steps read the few columns they need, not whole rows."""
    rows = facts.derive_fact(flights(spark, [flight()]), keep=("received_at",))
    loads.merge_current(spark, rows, workdir)
    for part in loads.merge_versions(spark, rows, workdir):
        p = plan(part.select("month"))
        assert "Scan parquet" in p and "ExistingRDD" not in p and part.count() == 1


def test_current_flights_cuts_top1_on_both_sides(spark, data_dir):
    p = plan(facts.current_flights(tables(spark, data_dir).flights()))
    assert p.count("WindowGroupLimit") >= 2 and "Partial" in p and "Final" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_key_report_reads_only_key_columns(spark, data_dir):
    p = plan(facts.fact_key_report(facts.derive_fact(tables(spark, data_dir).flights())))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "fl_date" in schema and "op_carrier" in schema and "distance" not in schema and "dep_delay" not in schema


def test_no_python_in_any_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.airline_performance, jobs.star_flights, jobs.same_day_connections, jobs.calendar_rollup,
                jobs.exact_delay_percentiles, jobs.raw_column_profile, jobs.build_fct_flights):
        p = plan(job(spark, root))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_star_join_broadcasts_checked_dimensions(spark, data_dir):
    t = tables(spark, data_dir)
    star = analytics.star_flights(facts.current_flights(t.flights()), dimensions.dim_airlines(t.airlines()),
                                  dimensions.dim_airports(t.airports()))
    tree = plan(star).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in tree


def test_stored_fact_prunes_partitions(spark, data_dir, workdir):
    raw = tables(spark, data_dir).flights().where(F.col("fl_date").startswith("2021-01"))
    loads.append_deliveries(raw, workdir)
    stored = loads.read_stored(spark, workdir, loads.FACT, FCT_FLIGHTS).where(F.col("dt") == "2021-01-15")
    p = plan(stored)
    assert "PartitionFilters: [isnotnull(dt" in p and "2021-01-15" in p


def test_merge_reads_only_touched_partitions(spark, workdir):
    from flightmart.plans.loads import CURRENT, CURRENT_SCHEMA, touched_partitions
    from tests.helpers import flight, flights

    rows = facts.derive_fact(flights(spark, [flight(fl_date=f"2023-0{m}-02", number=str(m)) for m in range(1, 7)]),
                             keep=("received_at",))
    loads.merge_current(spark, rows, workdir)
    batch = rows.where(F.col("flight_number") == 3).withColumn("month", F.trunc("dt", "month"))
    old = touched_partitions(loads.read_stored(spark, workdir, CURRENT, CURRENT_SCHEMA), batch, "month")
    p = plan(old)
    assert "PartitionFilters" in p and "2023-03-01" in p
    assert old.count() == 1
