"""Streams over delivery files landing in a folder, stopped and restarted."""

import os

from pyspark.sql import functions as F

from flightmart import streaming
from flightmart.plans import dimensions, facts, loads
from flightmart.sources import as_declared
from flightmart.sources.schemas import RAW_FLIGHTS
from flightmart.sources.versions import read_published
from flightmart.streaming.jobs import DAILY_COUNTS, STREAM_FACT_COLUMNS
from tests.helpers import airlines, assert_same_rows, flight, flights


def deliveries(spark):
    """Three delivery files with repeats, a correction, a late row and a bad date."""
    d1 = [flight(number="1", dep_delay="20.0"), flight(number="2"), flight(number="2"),
          flight(fl_date="13/01/2023", number="3")]
    d2 = [flight(number="1", dep_delay="45.0", received="2023-01-04 03:00:00", source="f/2023/01/04/b0.csv"),
          flight(fl_date="2022-11-01", number="4", received="2023-01-04 03:00:00", source="f/2023/01/04/b0.csv")]
    d3 = [flight(carrier="BB", number="5", dep="2359", received="2023-01-05 03:00:00", source="f/2023/01/05/b0.csv"),
          flight(number="1", dep_delay="45.0", received="2023-01-05 03:00:00", source="f/2023/01/05/b0.csv")]
    return [flights(spark, d) for d in (d1, d2, d3)]


def land(batches, folder):
    for i, df in enumerate(batches):
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"delivery={i}"))


def source(spark, folder):
    stream = spark.readStream.schema(RAW_FLIGHTS).option("maxFilesPerTrigger", 1).parquet(folder)
    return as_declared(stream, RAW_FLIGHTS)


def run_in_two_goes(spark, workdir, start):
    """Land the first delivery, run, land the rest, run again from the checkpoint."""
    batches = deliveries(spark)
    inbox = os.path.join(workdir, "inbox")
    land(batches[:1], inbox)
    for q in start(source(spark, inbox)):
        q.awaitTermination()
    for i, df in enumerate(batches[1:], 1):
        df.coalesce(1).write.mode("append").parquet(os.path.join(inbox, f"delivery={i}"))
    for q in start(source(spark, inbox)):
        q.awaitTermination()
    raw = batches[0].unionAll(batches[1]).unionAll(batches[2])
    return as_declared(raw, RAW_FLIGHTS)


def test_fact_ingest_exactly_once(spark, workdir):
    out = os.path.join(workdir, "fct")
    raw = run_in_two_goes(spark, workdir, lambda s: [streaming.ingest_fact(s, out, f"{workdir}/ckpt")])
    got = spark.read.parquet(out).select(*STREAM_FACT_COLUMNS)
    want = facts.derive_fact(raw, keep=("received_at",)).select(*STREAM_FACT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_current_flights_stream_equals_batch_merge(spark, workdir):
    raw = run_in_two_goes(spark, workdir, lambda s: [streaming.upsert_current(s, workdir, f"{workdir}/ckpt")])
    got = loads.read_current(spark, workdir)
    want = facts.current_flights(raw)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert {r.flight_number: r.delay_time for r in got.where(F.col("airline_iata_code") == "AA").collect()
            if r.dt is not None and r.dt.year == 2023}[1] == 45


def test_daily_counts_restart_without_double_counting(spark, workdir):
    raw = run_in_two_goes(spark, workdir,
                          lambda s: [streaming.daily_airline_counts(s, workdir, f"{workdir}/ckpt")])
    got = read_published(spark, workdir, "daily_airline_counts", DAILY_COUNTS, "month").drop("month")
    want = (facts.derive_fact(raw, keep=("received_at",)).groupBy("airline_iata_code", "dt")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_cancelled").alias("cancelled"),
                 F.max("received_at").alias("last_received_at")))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_hourly_delays_and_late_rows(spark, workdir):
    run_in_two_goes(spark, workdir, lambda s: [streaming.airport_hourly_delays(s, workdir, f"{workdir}/ckpt")])
    hours = lambda df: {(r.origin_airport, str(r.window_start)): (r.flights, r.delayed) for r in df.collect()}
    assert hours(streaming.read_closed_hours(spark, workdir)) == {}
    # The 2022-11-01 row arrives two months late and is not counted; the
    # bad-date row has no hour; 23:59 falls in the 23:00 window.
    assert hours(streaming.read_open_hours(spark, workdir)) == {
        ("AAA", "2023-01-02 09:00:00"): (5, 3), ("AAA", "2023-01-02 23:00:00"): (1, 0)}


def test_each_hour_is_published_once(spark, workdir):
    inbox = f"{workdir}/inbox"
    seen = []
    for i, rows in enumerate([
        [flight(number="1", dep_delay="5.0"), flight(fl_date="2030-01-01", number="9")],  # dated far ahead
        [flight(number="2", received="2023-01-05 10:00:00")],                             # just in time
        [flight(number="3", received="2023-01-05 10:00:01"), flight(fl_date="2023-01-05", dep="2400", received="2023-01-05 10:00:01")],
        [flight(fl_date="2023-01-05", number="4", dep="2400", received="2023-01-09 00:00:00")],
        [flight(fl_date="x", received="2023-01-20 00:00:00")],
    ]):
        flights(spark, rows).coalesce(1).write.parquet(f"{inbox}/delivery={i}")
        streaming.airport_hourly_delays(source(spark, inbox), workdir, f"{workdir}/ckpt").awaitTermination()
        seen.append(sorted((str(r.window_start), r.flights, r.delayed, r.delay_rate)
                           for r in streaming.read_closed_hours(spark, workdir).collect()))
    nine, midnight = ("2023-01-02 09:00:00", 2, 1, 0.5), ("2023-01-06 00:00:00", 2, 0, 0.0)
    assert seen == [[], [], [nine], [nine], [nine, midnight]]
    assert [str(r.window_start) for r in streaming.read_open_hours(spark, workdir).collect()] == ["2030-01-01 09:00:00"]


def test_quarantine_and_enrichment(spark, workdir):
    def start(s):
        return streaming.quarantine_late_rows(s, f"{workdir}/q", f"{workdir}/fct", f"{workdir}/ckpt")

    run_in_two_goes(spark, workdir, start)
    late = spark.read.parquet(f"{workdir}/q").collect()
    # Late: received after flight date + 3 days at 00:00 (the third delivery
    # arrives at 03:00 on the fifth for flights of the second).
    assert sorted((r.op_carrier_fl_num, r.lag_days) for r in late) == [("1", 3), ("4", 64), ("5", 3)]
    assert spark.read.parquet(f"{workdir}/fct").count() == 8 - 3
    reg = dimensions.dim_airlines(airlines(spark, [{"airline_id": "1", "name": "One", "iata": "AA", "active": "Y"}]))
    raw = run_in_two_goes(spark, f"{workdir}/e", lambda s: [
        streaming.enrich_airlines(s, reg, f"{workdir}/enriched", f"{workdir}/e/ckpt")])
    rows = spark.read.parquet(f"{workdir}/enriched").collect()
    assert len(rows) == raw.count()
    assert {r.airline_iata_code: r.airline_name for r in rows} == {"AA": "One", "BB": None}
