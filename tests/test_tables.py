import datetime

import pytest
from pyspark.sql import functions as F

from flightmart.plans import dimensions, facts, quality
from tests.helpers import airlines, airports, flight, flights


def test_dim_airlines_picks_best_registry_row(spark):
    reg = airlines(spark, [
        {"airline_id": "9", "name": "Nine Air", "iata": "AA", "icao": "NIN", "callsign": "NINE", "country": "Chile", "active": "Y"},
        {"airline_id": "10", "name": "Ten Air", "iata": "AA", "icao": "TEN", "callsign": "TENNER", "country": "Chile", "active": "Y"},
        {"airline_id": "1", "name": "Old Air", "iata": "BB", "icao": "OLD", "country": "Peru", "active": "N"},
        {"airline_id": "2", "name": "New Air, Ltd", "iata": "BB", "icao": "NEW", "callsign": "NEWBIE", "country": "Peru", "active": "Y"},
        {"airline_id": "3", "name": "Blank Air", "iata": "CC", "icao": "BLK", "country": "Kenya", "active": None},
        {"airline_id": "4", "name": "Lower Air", "iata": "CC", "icao": "LOW", "country": None, "active": "y"},
        {"airline_id": "5", "name": "Marker Air", "iata": "\\N", "icao": "\\N", "country": "Kenya", "active": "Y"},
        {"airline_id": "6", "name": "No Code", "iata": None, "icao": "NOC", "country": "Kenya", "active": "Y"},
        {"airline_id": "7", "name": "Dash", "iata": "-", "icao": "DSH", "country": "Kenya", "active": "Y"},
        {"airline_id": "8", "name": "Amp", "iata": "&T", "icao": "AMP", "country": "Kenya", "active": "Y"},
        {"airline_id": "11", "name": "Spaced", "iata": " AA", "icao": "SPC", "country": "Chile", "active": "Y"},
    ])
    got = {r.iata_code: (r.name, r.active) for r in dimensions.dim_airlines(reg).collect()}
    assert got == {"AA": ("Ten Air", True), "BB": ("New Air, Ltd", True), "CC": ("Lower Air", False),
                   "\\N": ("Marker Air", True), " AA": ("Spaced", True)}
    numeric = {r.iata_code: r.name for r in dimensions.dim_airlines(reg, numeric_ids=True).collect()}
    assert numeric["AA"] == "Nine Air"


def test_dim_airports_prefers_type_then_columns(spark):
    codes = airports(spark, [
        {"ident": "A1", "iata_code": "AAA", "name": "Big", "type": "large_airport", "elevation_ft": "13",
         "coordinates": "-73.5, 40.25", "iso_country": "US"},
        {"ident": "A2", "iata_code": "AAA", "name": "Abandoned", "type": "closed", "elevation_ft": "5",
         "coordinates": "-73, 40", "iso_country": "US"},
        {"ident": "B1", "iata_code": "BBB", "name": "Meadow", "type": "balloonport", "elevation_ft": "high",
         "coordinates": "2.5,48.75", "iso_country": "FR"},
        {"ident": "B2", "iata_code": "BBB", "name": "Hub", "type": "large_airport", "elevation_ft": "390",
         "coordinates": "2, 49", "iso_country": "FR"},
        {"ident": "C1", "iata_code": "CCC", "name": "Twin B", "type": "small_airport", "elevation_ft": "1",
         "coordinates": "17, -22", "iso_country": "NA"},
        {"ident": "C2", "iata_code": "CCC", "name": "Twin A", "type": "small_airport", "elevation_ft": "-12",
         "coordinates": "17.5", "iso_country": "NA"},
        {"ident": "Z0", "iata_code": "0", "name": "Zero", "type": "heliport", "iso_country": "US"},
        {"ident": "Z1", "iata_code": "-", "name": "Dash", "type": "seaplane_base", "iso_country": "US"},
        {"ident": "Z2", "iata_code": None, "name": "None", "type": "medium_airport", "iso_country": "US"},
    ])
    got = {r.iata_code: (r.name, r.elevation, r.longitude, r.latitude, r.iso_country)
           for r in dimensions.dim_airports(codes).collect()}
    assert got == {"AAA": ("Big", 13, -73.5, 40.25, "US"), "BBB": ("Meadow", None, 2.5, 48.75, "FR"),
                   "CCC": ("Twin A", -12, 17.5, None, "NA")}
    last = {r.iata_code: r.name for r in dimensions.dim_airports(codes, unknown_last=True).collect()}
    assert last["BBB"] == "Hub"
    conflicts = {r.iata_code: (r.records, r.types, r.kept_ident) for r in
                 dimensions.airport_code_conflicts(codes).collect()}
    assert conflicts == {"AAA": (2, 2, "A1"), "BBB": (2, 2, "B1"), "CCC": (2, 1, "C2")}


def fixture_flights(spark):
    base = dict(received="2019-01-05 03:00:00")
    rows = [
        flight("2018-01-01", "AA", "1", "AAA", "BBB", "5", dep_time="2400.0", dep_delay="-5.0", **base),
        flight("2018-06-30", "AA", "2", "AAA", "CCC", "930", dep_time="1010.0", dep_delay="40.0",
               carrier_delay="20.0", weather_delay="20.0", nas_delay="0.0", security_delay="0.0", **base),
        flight("2018-07-01", "BB", "3", "BBB", "AAA", "1545", dep_time="1615.0", dep_delay="30.0",
               carrier_delay="5.0", nas_delay="25.0", security_delay="0.0", **base),
        flight("2018-07-01", "BB", "4", "BBB", "ZZZ", "600", dep_time="620.0", dep_delay="20.0",
               carrier_delay="0.0", weather_delay="0.0", nas_delay="0.0", security_delay="0.0", **base),
        flight("2018-12-31", "CC", "5", "CCC", "AAA", "700", dep_time=None, dep_delay=None, cancelled="1.0",
               cancellation_code="B", **base),
        flight("12/31/2018", None, "6", "AAA", "BBB", "800", dep_time="800.0", dep_delay="0.5", cancelled=None,
               carrier_delay="0.0", weather_delay="0.0", nas_delay="0.0", security_delay="3.0", **base),
    ]
    return flights(spark, rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fact_rows(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        check_fact_rows(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def check_fact_rows(spark):
    got = {r.pk: (r.departure_time, r.delay_time, r.is_delayed, r.delay_is_carrier, r.is_cancelled,
                  r.main_delay_reason) for r in facts.derive_fact(fixture_flights(spark)).collect()}
    assert got == {
        "2018-01-0100:05AA1": ("24:00", -5, False, False, False, None),
        "2018-06-3009:30AA2": ("10:10", 40, True, True, False, "carrier"),
        "2018-07-0115:45BB3": ("16:15", 30, True, True, False, "nas"),
        "2018-07-0106:00BB4": ("06:20", 20, True, False, False, None),
        "2018-12-3107:00CC5": (None, None, False, False, True, None),
        "-08:00-6": ("08:00", 0, False, False, None, "security"),
    }


def test_dim_date_keeps_null_date(spark):
    got = {r.dt: r.semester for r in dimensions.dim_date(fixture_flights(spark)).collect()}
    assert got == {datetime.date(2018, 1, 1): 1, datetime.date(2018, 6, 30): 1, datetime.date(2018, 7, 1): 2,
                   datetime.date(2018, 12, 31): 2, None: 2}


def test_key_report_and_gate(spark):
    fact = facts.derive_fact(fixture_flights(spark))
    assert facts.fact_key_report(fact).first().asDict() == {"n_rows": 6, "n_keys": 6, "n_null": 0, "passed": True}
    again = facts.derive_fact(fixture_flights(spark).unionAll(fixture_flights(spark).limit(1)))
    assert facts.fact_key_report(again).first()["passed"] is False
    with pytest.raises(facts.FactKeyError, match="pk repeats"):
        facts.check_fact_keys(again)


def test_current_flights_latest_and_ties(spark):
    rows = [
        flight(dep_delay="5.0", received="2023-01-03 03:00:00"),
        flight(dep_delay="50.0", received="2023-02-10 03:00:00", source="flights/2023/02/10/batch_0.csv"),
        flight(number="2", dep_delay="7.0"),
        flight(number="2", dep_delay="9.0"),
        flight(number="3", dep_delay="1.0"),
        flight(number="3", dep_delay="1.0"),
    ]
    got = {r.flight_number: r.delay_time for r in facts.current_flights(flights(spark, rows)).collect()}
    assert got == {1: 50, 2: 9, 3: 1}


def test_missing_columns_fail(spark, workdir):
    from flightmart.sources import MissingColumnsError, read_flight_records

    df = fixture_flights(spark).drop("dest")
    df.write.parquet(f"{workdir}/f.parquet")
    with pytest.raises(MissingColumnsError, match="dest"):
        read_flight_records(spark, f"{workdir}/f.parquet")


def test_csv_read_by_header_and_reordered_file_fails(spark, workdir):
    from flightmart.sources import read_airline_registry

    with open(f"{workdir}/airlines.csv", "w") as f:
        f.write("airline_id,name,alias,iata,icao,callsign,country,active\n1,One,,AA,ONE,,Peru,Y\n")
    rows = read_airline_registry(spark, f"{workdir}/airlines.csv", fmt="csv").collect()
    assert rows[0].iata == "AA" and rows[0].alias is None
    with open(f"{workdir}/airlines.csv", "w") as f:
        f.write("airline_id,name,alias,iata,icao,callsign,country\n1,One,,AA,ONE,,Peru\n")
    from flightmart.sources import MissingColumnsError

    with pytest.raises(MissingColumnsError, match="active"):
        read_airline_registry(spark, f"{workdir}/airlines.csv", fmt="csv")


def test_headers_match_without_case_and_in_any_order(spark, workdir):
    from flightmart.sources import read_airline_registry

    with open(f"{workdir}/airlines.csv", "w") as f:
        f.write("Name,Airline ID,IATA,ICAO,Callsign,Country,Active\nOne,1,AA,ONE,,Peru,Y\n")
    (row,) = read_airline_registry(spark, f"{workdir}/airlines.csv", fmt="csv").collect()
    assert (row.airline_id, row.name, row.iata, row.alias, row.active) == ("1", "One", "AA", None, "Y")


def test_csv_deliveries_and_json_airports_round_trip(spark, workdir):
    import os

    from flightmart.sources import read_airport_codes, read_flight_records

    header = ("fl_date,op_carrier,op_carrier_fl_num,origin,dest,crs_dep_time,dep_time,dep_delay,taxi_out,"
              "wheels_off,wheels_on,taxi_in,crs_arr_time,arr_time,arr_delay,cancelled,cancellation_code,diverted,"
              "crs_elapsed_time,actual_elapsed_time,air_time,distance,carrier_delay,weather_delay,nas_delay,"
              "security_delay,late_aircraft_delay,extra")
    os.makedirs(f"{workdir}/flights/2023/01/03")
    for i, line in enumerate(["2023-01-02,AA,1,AAA,BBB,5,2400.0,-5.0,,,,,115,,,0.0,,0.0,,,,,,,,,,x",
                              "2023-01-02,AA,1,AAA,BBB,5,2400.0,-5.0,,,,,115,,,0.0,,0.0,,,,,,,,,,x"]):
        with open(f"{workdir}/flights/2023/01/03/batch_{i}.csv", "w") as f:
            f.write(header + "\n" + line + "\n")
    raw = read_flight_records(spark, f"{workdir}/flights/*/*/*/*.csv", fmt="csv")
    rows = facts.derive_fact(raw, keep=("source_file", "received_at")).collect()
    assert len(rows) == 2 and {r.pk for r in rows} == {"2023-01-0200:05AA1"}
    assert {os.path.basename(r.source_file) for r in rows} == {"batch_0.csv", "batch_1.csv"}
    assert all(r.received_at is not None and r.departure_time == "24:00" for r in rows)
    with open(f"{workdir}/airports.json", "w") as f:
        f.write('{"ident":"A1","iata_code":"AAA","name":"Big","type":"large_airport","elevation_ft":13,'
                '"municipality":"Town","gps_code":"G1",'
                '"coordinates":"-73.5, 40.25","iso_country":"NA","continent":"NA","iso_region":"NA-1"}\n')
        f.write('{"ident":"A2","iata_code":"","name":"Blank","type":"closed","iso_country":"NA",'
                '"continent":"NA","iso_region":"NA-1"}\n')
    codes = read_airport_codes(spark, f"{workdir}/airports.json", fmt="json")
    dim = dimensions.dim_airports(codes).orderBy(F.desc("iata_code")).collect()
    assert [(r.iata_code, r.elevation, r.iso_country) for r in dim] == [("AAA", 13, "NA"), ("", None, "NA")]


def test_current_flights_ignore_row_order_and_partitioning(spark, data_dir):
    import os

    from flightmart.sources import RawTables

    raw = RawTables(spark, os.path.join(data_dir, "sf0.001")).flights()
    a = sorted(tuple(r) for r in facts.current_flights(raw).collect())
    shuffled = raw.orderBy(F.rand(seed=3)).repartition(5)
    b = sorted(tuple(r) for r in facts.current_flights(shuffled).collect())
    assert a == b


def test_generic_measures_and_breakdowns(spark):
    from flightmart.operators import count_distinct_keys
    from flightmart.plans import analytics

    fact = facts.derive_fact(fixture_flights(spark))
    by_airline = {r.airline_iata_code: (r.flights, r.delayed) for r in
                  analytics.performance_by(fact, ["airline_iata_code"], F.col("dt").isNotNull()).collect()}
    assert by_airline == {"AA": (2, 1), "BB": (2, 2), "CC": (1, 0)}
    shares = {(r.airline_iata_code, r.main_delay_reason): r.share for r in
              analytics.cause_breakdown(fact, "main_delay_reason", "airline_iata_code").collect()}
    assert shares == {("AA", "carrier"): 1.0, ("BB", "nas"): 1.0, (None, "security"): 1.0}
    assert count_distinct_keys(fact.select("airline_iata_code"), "airline_iata_code") == 4


@pytest.mark.parametrize("broadcast_lines", [0, 10])
def test_duplicate_lines_are_compared_in_full(spark, monkeypatch, broadcast_lines):
    """Two lines that differ only in which of two columns is NULL have equal hashes."""
    monkeypatch.setattr(quality, "BROADCAST_LINES", broadcast_lines)
    raw = flights(spark, [flight(number="1"), flight(number="1", source="flights/2023/01/04/batch_0.csv"),
                          flight(number="2", dep_time=None, dep_delay="5"), flight(number="2", dep_time="5", dep_delay=None),
                          flight(number="3")])
    found = quality.duplicate_flight_rows(raw)
    assert [(r.op_carrier_fl_num, r.copies, r.files) for r in found.collect()] == [("1", 2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
