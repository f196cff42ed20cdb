"""The stored airport-day summary.  All rows are made up for the tests."""

import random

from flightmart.plans import facts, summaries
from tests.helpers import assert_same_rows, flight, flights


def _deliveries():
    r = random.Random(4)
    days = []
    for day in range(1, 7):
        rows = []
        for _ in range(25):
            number = str(r.randrange(12))
            rows.append(flight(fl_date=r.choice(["2023-01-31", "2023-02-01", "soon"]), number=number, origin=r.choice(["AAA", "BBB", None]),
                               dep_delay=r.choice(["0.0", "30.0", None]), cancelled=r.choice(["0.0", "1.0"]),
                               received=f"2023-03-0{day} 03:00:00"))
        days.append(rows)
    return days


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_any_cut_into_batches_gives_the_same_summary(spark, workdir):
    days = _deliveries()
    seen = []
    for k, rows in enumerate(days[:3]):
        seen += rows
        summaries.refresh_airport_days(spark, flights(spark, rows), f"{workdir}/daily")
        want = summaries.summarise_airport_days(facts.current_flights(flights(spark, seen))).drop("month")
        assert_same_rows(_rows(summaries.read_airport_days(spark, f"{workdir}/daily")), _rows(want))
    summaries.refresh_airport_days(spark, flights(spark, days[1]), f"{workdir}/daily")
    assert_same_rows(_rows(summaries.read_airport_days(spark, f"{workdir}/daily")), _rows(want))
    summaries.refresh_airport_days(spark, flights(spark, seen), f"{workdir}/once")
    assert_same_rows(_rows(summaries.read_airport_days(spark, f"{workdir}/once")), _rows(want))


def test_flight_moves_and_a_stopped_run_is_repeated(spark, workdir, monkeypatch):
    first = [flight(number="1", origin="AAA", dep_delay="9.0"), flight(number="2", origin="CCC")]
    moved = [flight(number="1", origin="BBB", dep_delay="5.0", received="2023-01-09 03:00:00")]
    summaries.refresh_airport_days(spark, flights(spark, first), workdir)
    publish = summaries.publish_partitions

    def stops(df, root, name, by):
        if name == summaries.CURRENT:
            raise RuntimeError("stopped")
        publish(df, root, name, by)
    monkeypatch.setattr(summaries, "publish_partitions", stops)
    try:
        summaries.refresh_airport_days(spark, flights(spark, moved), workdir)
    except RuntimeError:
        pass
    monkeypatch.undo()
    summaries.refresh_airport_days(spark, flights(spark, moved), workdir)
    got = {(r.origin_airport, r.flights, r.delayed, r.mean_delay) for r in summaries.read_airport_days(spark, workdir).collect()}
    assert got == {("BBB", 1, 1, 5.0), ("CCC", 1, 0, 0.0)}
