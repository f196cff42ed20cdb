"""Repaired flight keys.  All rows are made up for the tests."""

from flightmart.plans import repairs
from tests.helpers import flight, flights


def test_repairs_join_the_versions_of_a_flight(spark, workdir):
    rows = [
        flight(dep_delay="1.0"),
        flight(fl_date="01/02/2023", dep_delay="7.0", received="2023-01-05 03:00:00"),
        flight(carrier=" aa", dep_delay="3.0", received="2023-01-04 03:00:00"),
        flight(fl_date="02/30/2023", number="2"),     # no real date
        flight(fl_date="1/02/2023", number="2"),      # not two digits
        flight(fl_date=None, carrier="  ", number="3"),
        flight(carrier=None, number="123A"),
    ]
    got = repairs.merge_repaired(spark, flights(spark, rows), workdir).collect()
    assert {(r.pk, r.delay_time, r.versions, r.repaired) for r in got} == {
        ("2023-01-0209:00AA1", 7, 3, 2), ("-09:00AA2", 0, 2, 0), ("-09:00-3", 0, 1, 1), ("2023-01-0209:00--", 0, 1, 0)}
    again = repairs.merge_repaired(spark, flights(spark, rows[:1]), workdir).collect()
    assert [(r.pk, r.delay_time, r.versions) for r in again] == [("2023-01-0209:00AA1", 7, 1)]


def test_no_rows(spark, workdir):
    assert repairs.merge_repaired(spark, flights(spark, []), workdir).collect() == []
