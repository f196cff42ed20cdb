"""Stored partitions, upkeep of the fact, and comparing reports, on small made-up
flights with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from flightmart.plans import comparisons, facts, loads, upkeep
from flightmart.sources import table_path
from flightmart.sources.versions import publish_partitions, read_published
from tests.helpers import flight, flights

DAY = datetime.date


def test_unfinished_version_is_never_read(spark, workdir):
    first = spark.sql("select 1 as n, date'2023-01-01' as month union all select 2, null union all select 3, date'2023-02-01'")
    read = lambda: sorted(r.n for r in read_published(spark, workdir, "t", first.schema, "month").collect())
    assert read() == []
    publish_partitions(first, workdir, "t", "month")
    # A run that stopped after writing its rows but before logging them.
    (first.withColumn("version", F.lit("stopped")).write.mode("append").partitionBy("version", "month")
     .parquet(table_path(workdir, "t")))
    assert read() == [1, 2, 3]
    publish_partitions(spark.sql("select 7 as n, cast(null as date) as month"), workdir, "t", "month")
    assert read() == [1, 3, 7]


def test_partition_sizes_count_rows_and_files(spark, workdir):
    batch = flights(spark, [flight(number="1"), flight(number="2"), flight(fl_date="no date")])
    loads.append_deliveries(batch, workdir)
    loads.append_deliveries(batch, workdir)
    sizes = {r.dt: (r.rows, r.files) for r in upkeep.fact_partition_sizes(spark, workdir).collect()}
    assert sizes == {DAY(2023, 1, 2): (4, 2), None: (2, 2)}


def test_lost_flights_return_once(spark, workdir):
    raw = flights(spark, [flight(number="1"), flight(number="2"),
                          flight(number="2", received="2023-01-09 03:00:00", dep_delay="9.0")])
    loads.load_daily(spark, raw, workdir)  # the later delivery replaces the day and drops flight 1
    current = facts.fact_to_store(raw)
    report = lambda: [tuple(r) for r in upkeep.restore_lost_flights(spark, current, workdir).collect()]
    assert report() == [(DAY(2023, 1, 2), 1, 1, 2)]
    assert report() == [(DAY(2023, 1, 2), 2, 0, 2)]


def test_airlines_against_peers(spark):
    rows = [flight(carrier="AA", number="1", dep_delay="5.0"), flight(carrier="AA", number="2"),
            flight(carrier="BB", number="3", dep_delay="5.0"), flight(carrier="BB", number="4", dep="1000"),
            flight(carrier=None, number="5", dep="959")]
    got = {r[0]: tuple(r)[1:] for r in
           comparisons.airline_delays_against_peers(facts.current_flights(flights(spark, rows))).collect()}
    # At 9: AA has 2 flights (1 late), BB 1 (1 late), the unnamed airline 1 (none late).
    assert got["AA"] == (2, 2, 1, 1.0, 1.0)
    assert got["BB"] == (2, 1, 1, pytest.approx(1 / 3), pytest.approx(3.0))
    assert got[None] == (1, 1, 0, pytest.approx(2 / 3), 0.0)


def test_rates_change_with_later_deliveries(spark):
    rows = [flight(number="1", received="2023-01-03 03:00:00"), flight(number="2", received="2023-01-03 03:00:00"),
            flight(number="1", received="2023-03-01 03:00:00", dep_delay="8.0"),
            flight(number="1", received="2023-03-02 03:00:00", dep_delay="9.0"),
            flight(number="3", received="2023-04-01 03:00:00", cancelled="1.0"), flight(fl_date="no date")]
    got = comparisons.monthly_rate_revisions(facts.derive_fact(flights(spark, rows), keep=("received_at",)))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (DAY(2023, 1, 1), 2, 0, 0, 0.0, 0.0, None, None),
        (DAY(2023, 3, 1), 2, 1, 0, 0.5, 0.0, 0.5, 0.0),
        (DAY(2023, 4, 1), 3, 1, 1, pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3 - 0.5),
         pytest.approx(1 / 3))]


def _stored(spark, root):
    rows = loads.read_stored(spark, root, loads.FACT, upkeep.FCT_FLIGHTS)
    return sorted((str(r.dt), r.flight_number) for r in rows.collect())


def _appended(spark, root):
    for k in range(3):
        batch = [flight(number=str(n)) for n in range(40)] + [flight(fl_date="no date"), flight(fl_date="2023-01-05")][:2 - k // 2]
        loads.append_deliveries(flights(spark, batch).coalesce(1), root)


def test_compaction_keeps_rows_and_changes_nothing_twice(spark, workdir):
    _appended(spark, workdir)
    rows = _stored(spark, workdir)
    run = lambda **kw: {r.dt: (r.rows, r.files_before, r.files_after) for r in upkeep.compact_fact_partitions(spark, workdir, **kw).collect()}
    assert run() == {DAY(2023, 1, 2): (120, 3, 1), None: (3, 3, 1), DAY(2023, 1, 5): (2, 2, 1)}
    assert _stored(spark, workdir) == rows
    assert run() == {DAY(2023, 1, 2): (120, 1, 1), None: (3, 1, 1), DAY(2023, 1, 5): (2, 1, 1)}
    loads.append_deliveries(flights(spark, [flight(number="99")]), workdir)
    assert run()[DAY(2023, 1, 2)] == (121, 2, 1)


def test_large_dates_get_files_of_about_the_target(spark, workdir):
    for _ in range(6):
        loads.append_deliveries(flights(spark, [flight(number=str(n)) for n in range(40)]).coalesce(1), workdir)
    (size,) = {r.bytes for r in upkeep._partition_files(spark, workdir).collect()}
    for files_before in (6, 3):
        (row,) = upkeep.compact_fact_partitions(spark, workdir, target_bytes=size // 3).collect()
        assert (row.rows, row.files_before, row.files_after) == (240, files_before, 3)


@pytest.mark.parametrize("stop_at", ["_copy_partitions", "_switch", "_log"])
def test_compaction_resumes_after_a_stop(spark, workdir, monkeypatch, stop_at):
    _appended(spark, workdir)
    rows, work = _stored(spark, workdir), getattr(upkeep, stop_at)

    def stops(*args, **kw):
        if stop_at != "_log" or not kw["open_"]:
            raise RuntimeError("stopped")
        work(*args, **kw)
    monkeypatch.setattr(upkeep, stop_at, stops)
    with pytest.raises(RuntimeError):
        upkeep.compact_fact_partitions(spark, workdir)
    monkeypatch.undo()
    assert {r.files_after for r in upkeep.compact_fact_partitions(spark, workdir).collect()} == {1}
    assert _stored(spark, workdir) == rows
