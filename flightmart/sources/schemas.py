"""Declared schemas of the raw inputs and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw flight columns, as delivered, in file order.
FLIGHT_TEXT_COLUMNS = (
    "fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest",
    "crs_dep_time", "dep_time", "dep_delay", "taxi_out", "wheels_off",
    "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay",
    "cancelled", "cancellation_code", "diverted", "crs_elapsed_time",
    "actual_elapsed_time", "air_time", "distance", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
    "source_file",
)

AIRLINE_COLUMNS = ("airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active")

AIRPORT_COLUMNS = (
    "ident", "type", "name", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "gps_code", "iata_code", "local_code", "coordinates",
)


def _text(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_FLIGHTS = T.StructType(_text(FLIGHT_TEXT_COLUMNS) + [T.StructField("received_at", T.TimestampNTZType(), True)])
RAW_AIRLINES = T.StructType(_text(AIRLINE_COLUMNS))
RAW_AIRPORTS = T.StructType(_text(AIRPORT_COLUMNS))

DIM_AIRLINES = T.StructType([
    T.StructField("iata_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

DIM_AIRPORTS = T.StructType([
    T.StructField("iata_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("elevation", T.IntegerType()),
    T.StructField("gps_code", T.StringType()),
    T.StructField("iso_country", T.StringType()),
    T.StructField("iso_region", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
])

DIM_DATE = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("semester", T.IntegerType()),
])

_S, _I, _B = T.StringType(), T.IntegerType(), T.BooleanType()
FCT_FLIGHTS = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("airline_iata_code", _S),
    T.StructField("flight_number", _I),
    T.StructField("origin_airport", _S),
    T.StructField("destination_airport", _S),
    T.StructField("crs_departure_time", _S),
    T.StructField("departure_time", _S),
    T.StructField("crs_arrival_time", _S),
    T.StructField("arrival_time", _S),
    T.StructField("wheels_off_time", _S),
    T.StructField("wheels_on_time", _S),
    T.StructField("air_time", _I),
    T.StructField("crs_elapsed_time", _I),
    T.StructField("actual_elapsed_time", _I),
    T.StructField("delay_time", _I),
    T.StructField("is_delayed", _B),
    T.StructField("delay_is_carrier", _B),
    T.StructField("is_cancelled", _B),
    T.StructField("cancellation_code", _S),
    T.StructField("main_delay_reason", _S),
    T.StructField("pk", _S),
])

FACT_COLUMNS = tuple(f.name for f in FCT_FLIGHTS.fields)
