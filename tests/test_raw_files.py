"""Deliveries as CSV and JSON files.  All rows are made up for the tests."""

import datetime
import os

import pytest

from flightmart import jobs
from flightmart.plans import loads
from flightmart.sources import MissingColumnsError, read_airline_registry, read_flight_records
from flightmart.sources.raw_files import read_csv_files, read_json_records
from flightmart.sources.schemas import DIM_AIRLINES, DIM_AIRPORTS, FCT_FLIGHTS, FLIGHT_TEXT_COLUMNS
from tests.helpers import airlines, airports, flight, flights

HEADER = [c.upper() for c in FLIGHT_TEXT_COLUMNS if c != "source_file"]


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _deliver(path, rows, header):
    _write(path, ",".join(header), *(",".join(row.get(c.lower()) or "" for c in header) for row in rows))


def test_every_file_is_read_by_its_own_header(spark, workdir):
    _deliver(f"{workdir}/f/a b.csv", [flight(number="1", origin="AAA", dest="BBB")], HEADER)
    _deliver(f"{workdir}/f/b.csv", [flight(number="2", origin="CCC", dest="DDD")], HEADER[::-1])
    _deliver(f"{workdir}/f/c.csv", [flight(number="3", origin="EEE", dest="FFF")], ["EXTRA", *HEADER[5:], *HEADER[:5]])
    rows = read_flight_records(spark, f"{workdir}/f", "csv").collect()
    assert {(r.op_carrier_fl_num, r.origin, r.dest, r.fl_date, os.path.basename(r.source_file)[0]) for r in rows} == {
        ("1", "AAA", "BBB", "2023-01-02", "a"), ("2", "CCC", "DDD", "2023-01-02", "b"), ("3", "EEE", "FFF", "2023-01-02", "c")}
    _deliver(f"{workdir}/f/d.csv", [flight(number="4")], [c for c in HEADER if c != "DEST"])
    with pytest.raises(MissingColumnsError, match="dest"):
        read_flight_records(spark, f"{workdir}/f", "csv")


def test_values_survive_unchanged(spark, workdir):
    _write(f"{workdir}/x.csv", "Some Id,Name", '1," Ünal, ""A"" "', '2,"two\r\nlines"', r"3,\N", '4,""', "5,")
    rows = read_csv_files(spark, f"{workdir}/x.csv", ["some_id", "name"], "x").collect()
    assert {r.some_id: r.name or None for r in rows} == {"1": ' Ünal, "A" ', "2": "two\r\nlines", "3": r"\N", "4": None, "5": None}
    _write(f"{workdir}/x.json", '{"Id":"1","name":""}', '{"Id":"2"}', '{"Id":3,"name":" b "}')
    read = lambda needed: read_json_records(spark, f"{workdir}/x.json", needed, ["id", "name", "other"], "x")
    assert {(r.id, r.name, r.other) for r in read(["id", "name"]).collect()} == {("1", "", None), ("2", None, None), ("3", " b ", None)}
    with pytest.raises(MissingColumnsError, match="other"):
        read(["id", "other"])


def test_warehouse_from_files(spark, workdir):
    day = lambda n, **kw: flight(number=str(n), **kw)
    first = [day(1, dep_delay="30.0"), day(2, cancelled="1.0"), day(3, fl_date="2024-02-01", origin="ZZZ")]
    again = [day(1, dep_delay="10.0"), day(4, fl_date="soon", carrier="BB")]
    header = ["RECEIVED_AT", *HEADER]
    for row, at in [(r, "2023-01-03 03:00:00") for r in first] + [(r, "2023-02-03T03:00:00") for r in again]:
        row["received_at"] = at
    _deliver(f"{workdir}/flights/1.csv", first, header)
    _deliver(f"{workdir}/flights/2.csv", again, header[::-1])
    _write(f"{workdir}/airlines/a.csv", "Airline ID,Name,IATA,ICAO,Callsign,Country,Active", "1,One,AA,ONE,,Peru,Y")
    _write(f"{workdir}/airports/a.json", '{"ident":"A","type":"closed","name":"Big","elevation_ft":"1","iso_country":"NA",'
           '"iso_region":"NA-1","municipality":"T","gps_code":"G","iata_code":"AAA","coordinates":"1, 2"}')
    assert {tuple(r) for r in jobs.warehouse_from_raw_files(spark, workdir).collect()} == {
        (2023, "AA", "AAA", "One", "Big", "NA", 2, 1, 1, 5.0), (2024, "AA", "ZZZ", "One", None, None, 1, 0, 0, 0.0),
        (None, "BB", "AAA", None, "Big", "NA", 1, 0, 0, 0.0)}


def test_building_twice_changes_nothing(spark, workdir):
    at = datetime.datetime(2023, 1, 4)
    inputs = (flights(spark, [flight(number="1"), flight(number="1", dep_delay="9.0") | {"received_at": at}, flight(number="2")]),
              airlines(spark, [{"airline_id": "1", "name": "One", "iata": "AA", "country": "Peru", "active": "Y"}]),
              airports(spark, [{"ident": "A", "name": "Big", "iata_code": "AAA", "iso_country": "NA", "type": "closed"}]))
    states = []
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in loads.build_warehouse(spark, *inputs, workdir).collect()}
        stored = {n: sorted(map(str, loads.read_stored(spark, workdir, n, s).collect())) for n, s in (
            ("fct_flights", FCT_FLIGHTS), ("dim_airlines", DIM_AIRLINES), ("dim_airports", DIM_AIRPORTS))}
        assert counts == {"dim_date": 1} | {n: len(rows) for n, rows in stored.items()}
        states.append(stored)
    assert states[0] == states[1] and len(states[0]["fct_flights"]) == 2
