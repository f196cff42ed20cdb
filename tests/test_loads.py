import datetime

import pytest
from pyspark.sql import functions as F

from flightmart.plans import facts, loads
from flightmart.plans.dimensions import dim_date
from flightmart.plans.facts import derive_fact
from flightmart.sources import path_exists, table_path
from flightmart.sources.schemas import DIM_DATE, FCT_FLIGHTS
from tests.helpers import airlines, airports, flight, flights


def day_batch(spark, day, rows):
    """Raw rows delivered on ``day`` (a YYYY-MM-DD text)."""
    out = []
    for i, kw in enumerate(rows):
        kw = dict(kw)
        kw.setdefault("received", f"{day} 03:00:00")
        kw.setdefault("source", f"flights/{day.replace('-', '/')}/batch_{i % 2}.csv")
        out.append(flight(**kw))
    return flights(spark, out)


def stored_fact(spark, root):
    return loads.read_stored(spark, root, loads.FACT, FCT_FLIGHTS)


def test_store_fact_checks_keys_before_any_write(spark, workdir):
    good = day_batch(spark, "2023-01-03", [dict(number="1"), dict(number="2")])
    loads.store_fact(derive_fact(good), workdir)
    assert stored_fact(spark, workdir).count() == 2
    dup = day_batch(spark, "2023-01-04", [dict(number="7", origin="AAA"), dict(number="7", origin="CCC")])
    with pytest.raises(facts.FactKeyError):
        loads.store_fact(derive_fact(dup), workdir)
    assert stored_fact(spark, workdir).count() == 2
    dates = loads.read_stored(spark, workdir, "dim_date", DIM_DATE).collect()
    assert [r.dt for r in dates] == [datetime.date(2023, 1, 2)]


def test_build_warehouse_stores_one_version_per_flight(spark, workdir):
    reg = airlines(spark, [{"airline_id": "1", "name": "One", "iata": "AA", "active": "Y", "country": "NA"}])
    codes = airports(spark, [{"ident": "X1", "iata_code": "AAA", "name": "A", "type": "large_airport",
                              "iso_country": "NA", "continent": "NA", "iso_region": "NA-1"}])
    ok = day_batch(spark, "2023-01-03", [dict(number="1"), dict(number="2")])
    ok = ok.unionAll(ok).unionAll(day_batch(spark, "2023-01-09", [dict(number="1", dep_delay="30.0")]))
    counts = {r.table_name: r.row_count for r in loads.build_warehouse(spark, ok, reg, codes, workdir).collect()}
    assert counts == {"dim_airlines": 1, "dim_airports": 1, "dim_date": 1, "fct_flights": 2}
    stored = loads.read_stored(spark, workdir, "dim_airports", loads.DIM_AIRPORTS).first()
    assert stored.iso_country == "NA"
    assert {r.flight_number: r.delay_time for r in stored_fact(spark, workdir).collect()} == {1: 30, 2: 0}


def test_load_daily_replaces_dates_and_repeats_safely(spark, workdir):
    day1 = day_batch(spark, "2023-01-03", [dict(fl_date="2023-01-02", number="1"),
                                           dict(fl_date="2023-01-02", number="2"),
                                           dict(fl_date="2022-12-01", number="3")])
    loads.load_daily(spark, day1, workdir)
    loads.load_daily(spark, day1, workdir)
    assert stored_fact(spark, workdir).count() == 3
    day2 = day_batch(spark, "2023-01-04", [dict(fl_date="2023-01-02", number="1", dep_delay="30.0")])
    loads.load_daily(spark, day2, workdir)
    rows = {(r.dt, r.flight_number): r.delay_time for r in stored_fact(spark, workdir).collect()}
    assert rows == {(datetime.date(2023, 1, 2), 1): 30, (datetime.date(2022, 12, 1), 3): 0}
    dates = {r.dt for r in loads.read_stored(spark, workdir, "dim_date", DIM_DATE).collect()}
    assert dates == {datetime.date(2023, 1, 2), datetime.date(2022, 12, 1)}


def test_load_daily_in_one_pass_equals_day_by_day(spark, workdir):
    days = [day_batch(spark, "2023-01-03", [dict(fl_date="2023-01-02", number=str(i)) for i in range(3)]),
            day_batch(spark, "2023-01-04", [dict(fl_date="2023-01-03", number="9"),
                                            dict(fl_date="2023-01-02", number="5")]),
            day_batch(spark, "2023-01-05", [dict(fl_date="bad", number="1")])]
    one, each = f"{workdir}/one", f"{workdir}/each"
    loads.load_daily(spark, days[0].unionAll(days[1]).unionAll(days[2]), one)
    for d in days:
        loads.load_daily(spark, d, each)
    key = lambda r: (str(r.dt), r.pk)
    assert sorted(stored_fact(spark, one).collect(), key=key) == sorted(stored_fact(spark, each).collect(), key=key)


def test_append_twice_doubles(spark, workdir):
    batch = day_batch(spark, "2023-01-03", [dict(number="1"), dict(number="2")])
    loads.append_deliveries(batch, workdir)
    loads.append_deliveries(batch, workdir)
    assert stored_fact(spark, workdir).count() == 4


def test_resume_after_a_stop_mid_load(spark, workdir):
    raw = flights(spark, [flight(number=str(i), received=f"2023-01-0{3 + i % 3} 03:00:00",
                                 source=f"flights/2023/01/0{3 + i % 3}/batch_0.csv") for i in range(9)])
    # A run that stopped after appending its rows but before recording them.
    stopped = facts.derive_fact(raw.where(F.col("source_file").contains("/03/")), keep=("source_file",))
    stopped.withColumn("load_id", F.lit("stopped-run")).write.partitionBy("dt").mode("append").parquet(
        table_path(workdir, loads.FACT))
    assert loads.resume_fact_appends(spark, raw, workdir, days_per_run=1) == 3
    assert loads.resume_fact_appends(spark, raw, workdir) == 0
    got = sorted(r.flight_number for r in loads.read_resumed_fact(spark, workdir).collect())
    assert got == list(range(9))


def test_merge_current_is_idempotent_and_order_free(spark, workdir):
    first = day_batch(spark, "2023-01-03", [dict(number="1", dep_delay="5.0"), dict(number="2")])
    later = day_batch(spark, "2023-02-10", [dict(number="1", dep_delay="50.0")])
    rows = lambda df: facts.derive_fact(df, keep=("received_at",))
    a, b = f"{workdir}/a", f"{workdir}/b"
    loads.merge_current(spark, rows(first), a)
    loads.merge_current(spark, rows(later), a)
    loads.merge_current(spark, rows(later), a)
    loads.merge_current(spark, rows(first.unionAll(later)), b)
    got_a = sorted(tuple(r) for r in loads.read_current(spark, a).collect())
    got_b = sorted(tuple(r) for r in loads.read_current(spark, b).collect())
    assert got_a == got_b
    assert {r.flight_number: r.delay_time for r in loads.read_current(spark, a).collect()} == {1: 50, 2: 0}
    assert path_exists(spark, table_path(a, loads.CURRENT))


def test_second_load_keeps_earlier_dates(spark, workdir):
    for day in ("2023-01-02", "2023-02-03"):
        loads.load_flights(flights(spark, [flight(fl_date=day)]), workdir)
    assert sorted(str(r.dt) for r in loads.read_stored(spark, workdir, "dim_date", DIM_DATE).collect()) == [
        "2023-01-02", "2023-02-03"]


def test_date_dimension_stays_when_keys_repeat(spark, workdir):
    first, second = (flights(spark, [flight(fl_date=d)] * n) for d, n in (("2023-01-02", 1), ("2023-05-05", 2)))
    assert loads.store_dim_date_if_sound(dim_date(first), derive_fact(first), workdir)
    assert not loads.store_dim_date_if_sound(dim_date(second), derive_fact(second), workdir)
    assert [str(r.dt) for r in loads.read_stored(spark, workdir, "dim_date", DIM_DATE).collect()] == ["2023-01-02"]


def test_failing_rows_go_to_quarantine(spark, workdir):
    loads.load_valid_rows(flights(spark, [flight(), flight(fl_date="no date")]), workdir)
    assert [r.fl_date for r in spark.read.parquet(f"{workdir}/quarantine.parquet").collect()] == ["no date"]
    assert loads.read_stored(spark, workdir, loads.FACT, FCT_FLIGHTS).count() == 1
