"""Runnable jobs: one function per report or load, taking a Spark session and
the folder holding the raw tables (``flight_records``, ``airline_registry``,
``airport_codes`` as Parquet).

Jobs that store tables or keep streaming state write under a fresh folder in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import (
    analytics,
    comparisons,
    dimensions,
    facts,
    forecasts,
    loads,
    models,
    network,
    operations,
    quality,
    repairs,
    sketches,
    summaries,
    upkeep,
)
from flightmart.plans.facts import RAW_EXTRAS
from flightmart.sources import (
    RawTables,
    read_airline_registry,
    read_airport_codes,
    read_flight_records,
    scratch_path,
    table_path,
)
from flightmart.sources.schemas import DIM_AIRLINES, DIM_AIRPORTS, DIM_DATE, FCT_FLIGHTS
from flightmart.sources.versions import read_published
from flightmart import streaming


def _current(spark: SparkSession, root: str, extras=()) -> DataFrame:
    return facts.current_flights(RawTables(spark, root).flights(), extras=extras)


def _airlines(spark, root):
    return dimensions.dim_airlines(RawTables(spark, root).airlines())


def _airports(spark, root):
    return dimensions.dim_airports(RawTables(spark, root).airports())


# Dimensions and the fact.

def build_dim_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored airline dimension and return it."""
    out = scratch_path(spark, "dimensions")
    loads.store_dim_airlines(_airlines(spark, root), out)
    return loads.read_stored(spark, out, "dim_airlines", DIM_AIRLINES)


def build_dim_airlines_numeric_ids(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_airlines(RawTables(spark, root).airlines(), numeric_ids=True)


def build_dim_airports(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored airport dimension and return it."""
    out = scratch_path(spark, "dimensions")
    loads.store_dim_airports(_airports(spark, root), out)
    return loads.read_stored(spark, out, "dim_airports", DIM_AIRPORTS)


def build_dim_airports_unknown_last(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_airports(RawTables(spark, root).airports(), unknown_last=True)


def airport_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.airport_code_conflicts(RawTables(spark, root).airports())


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar of all flight dates, stored only when the fact keys are sound."""
    flights = RawTables(spark, root).flights()
    dates = dimensions.dim_date(flights)
    loads.store_dim_date_if_sound(dates, facts.fact_to_store(flights), scratch_path(spark, "dimensions"))
    return dates


def build_fct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Store the latest version of each flight; return all rows as derived."""
    flights = RawTables(spark, root).flights()
    loads.load_flights(flights, scratch_path(spark, "fact"))
    return facts.derive_fact(flights)


def fact_key_report(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_key_report(facts.derive_fact(RawTables(spark, root).flights()))


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_preview(facts.derive_fact(RawTables(spark, root).flights()))


def upsert_flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered row into a stored current-flights table."""
    out = scratch_path(spark, "current")
    rows = facts.derive_fact(RawTables(spark, root).flights(), keep=("received_at",))
    loads.merge_current(spark, rows, out)
    return loads.read_current(spark, out)


def star_flights(spark: SparkSession, root: str) -> DataFrame:
    return analytics.star_flights(_current(spark, root), _airlines(spark, root), _airports(spark, root))


# Loads.

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return loads.build_warehouse(spark, t.flights(), t.airlines(), t.airports(), scratch_path(spark, "warehouse"))


def warehouse_from_raw_files(spark: SparkSession, files: str) -> DataFrame:
    """Build and store the warehouse from the files as delivered, and report
    delays per year, airline and departure airport from the stored tables.

    ``files`` holds flight rows as CSV files in ``flights``, the airline registry
    in ``airlines`` (CSV) and the airport codes in ``airports`` (JSON records).
    """
    out = scratch_path(spark, "warehouse")
    loads.build_warehouse(spark, read_flight_records(spark, f"{files}/flights", "csv"),
                          read_airline_registry(spark, f"{files}/airlines", "csv"),
                          read_airport_codes(spark, f"{files}/airports", "json"), out)
    tables = [loads.read_stored(spark, out, name, schema) for name, schema in (
        (loads.FACT, FCT_FLIGHTS), ("dim_date", DIM_DATE), ("dim_airlines", DIM_AIRLINES), ("dim_airports", DIM_AIRPORTS))]
    return analytics.yearly_departure_performance(*tables)


LOAD_COLUMNS = ("dt", "airline_iata_code", "flight_number", "origin_airport", "destination_airport",
                "crs_departure_time", "departure_time", "delay_time", "is_delayed", "is_cancelled",
                "main_delay_reason", "pk")


def load_daily(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "daily")
    loads.load_daily(spark, RawTables(spark, root).flights(), out)
    return loads.read_stored(spark, out, loads.FACT, FCT_FLIGHTS).select(*LOAD_COLUMNS)


def append_fact_deliveries(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "append")
    loads.append_deliveries(RawTables(spark, root).flights(), out)
    return loads.read_stored(spark, out, loads.FACT, FCT_FLIGHTS).select(*LOAD_COLUMNS)


def fact_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and files per date after every delivery was appended."""
    out = scratch_path(spark, "append")
    loads.append_deliveries(RawTables(spark, root).flights(), out)
    return upkeep.fact_partition_sizes(spark, out)


def compact_fact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Append the deliveries of each year apart, as loads over time do, then
    compact the stored fact."""
    out = scratch_path(spark, "append")
    loads.append_deliveries(RawTables(spark, root).flights(), out)
    return upkeep.compact_fact_partitions(spark, out)


def repair_and_merge_flights(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered row, repaired, into stored current flights."""
    return repairs.merge_repaired(spark, RawTables(spark, root).flights(), scratch_path(spark, "repaired"))


def refresh_airport_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Take the deliveries in three batches, the last month and the last week
    apart, and return the stored summary."""
    out = scratch_path(spark, "airport-days")
    flights = RawTables(spark, root).flights()
    day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    last = flights.agg(F.max(day)).first()[0]
    age = F.date_diff(F.lit(last), day)
    for part in (age > 30, age.between(8, 30), age < 8):
        summaries.refresh_airport_days(spark, flights.where(part), out)
    return summaries.read_airport_days(spark, out)


def restore_lost_flights(spark: SparkSession, root: str) -> DataFrame:
    """Put back what daily loads dropped, and report per date."""
    out = scratch_path(spark, "daily")
    flights = RawTables(spark, root).flights()
    loads.load_daily(spark, flights, out)
    return upkeep.restore_lost_flights(spark, facts.fact_to_store(flights), out)


def resume_fact_appends(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "resume")
    raw = RawTables(spark, root).flights()
    loads.resume_fact_appends(spark, raw, out)
    loads.resume_fact_appends(spark, raw, out)
    return loads.read_resumed_fact(spark, out).select(
        "source_file", "dt", "airline_iata_code", "flight_number", "crs_departure_time", "delay_time",
        "is_cancelled", "pk")


# Reports over current flights.

def airline_performance(spark, root):
    return analytics.airline_performance(_current(spark, root), _airlines(spark, root))


def airline_year_delay_rates(spark, root):
    return analytics.airline_year_delay_rates(_current(spark, root), _airlines(spark, root))


def origin_airport_performance(spark, root):
    return analytics.origin_airport_performance(_current(spark, root), _airports(spark, root))


def destination_airport_performance(spark, root):
    return analytics.destination_airport_performance(_current(spark, root), _airports(spark, root))


def route_performance(spark, root):
    return analytics.route_performance(_current(spark, root))


def airline_month_performance(spark, root):
    return analytics.airline_month_performance(_current(spark, root))


def country_performance(spark, root):
    return analytics.country_performance(_current(spark, root), _airports(spark, root))


def country_pair_performance(spark, root):
    return analytics.country_pair_performance(_current(spark, root), _airports(spark, root))


def calendar_rollup(spark, root):
    return analytics.calendar_rollup(_current(spark, root))


def delay_cause_breakdown(spark, root):
    return analytics.delay_cause_breakdown(_current(spark, root))


def cancellation_code_breakdown(spark, root):
    return analytics.cancellation_code_breakdown(_current(spark, root))


def worst_routes_top10(spark, root):
    return analytics.worst_routes(_current(spark, root), min_flights=10, top=10)


def busiest_airports_by_year(spark, root):
    return analytics.busiest_airports_by_year(_current(spark, root))


def hourly_delay_profile(spark, root):
    return analytics.hourly_delay_profile(_current(spark, root))


def weekday_delay_profile(spark, root):
    return analytics.weekday_delay_profile(_current(spark, root))


def delay_minutes_histogram(spark, root):
    return analytics.delay_minutes_histogram(_current(spark, root))


def airline_rank_by_year(spark, root):
    return analytics.airline_rank_by_year(_current(spark, root))


def airport_moving_average_delay(spark, root):
    return analytics.airport_moving_average_delay(_current(spark, root))


def airline_cumulative_flights(spark, root):
    return analytics.airline_cumulative_flights(_current(spark, root))


def monthly_cancellation_pivot(spark, root):
    return analytics.monthly_cancellation_pivot(_current(spark, root))


def airline_share_by_airport(spark, root):
    return analytics.airline_share_by_airport(_current(spark, root))


def exact_delay_percentiles(spark, root):
    return analytics.exact_delay_percentiles(_current(spark, root))


def hub_concentration(spark, root):
    return analytics.hub_concentration(_current(spark, root))


def storm_days(spark, root):
    return analytics.storm_days(_current(spark, root))


def airport_delay_anomalies(spark, root):
    return analytics.airport_delay_anomalies(_current(spark, root))


def on_time_streaks(spark, root):
    return analytics.on_time_streaks(_current(spark, root))


def sampled_delay_rate(spark, root):
    return analytics.sampled_delay_rate(_current(spark, root))


def airline_delays_against_peers(spark, root):
    return comparisons.airline_delays_against_peers(_current(spark, root))


def monthly_rate_revisions(spark, root):
    return comparisons.monthly_rate_revisions(
        facts.derive_fact(RawTables(spark, root).flights(), keep=("received_at",)))


def forecast_airport_departures(spark, root):
    """Daily departures per airport expected for 2024, from the flights before it."""
    return forecasts.forecast_departures(_current(spark, root), models.TRAIN_BEFORE,
                                         models.SCORE_UNTIL - datetime.timedelta(days=1))


def airline_on_time_trend(spark, root):
    return analytics.airline_on_time_trend(_current(spark, root))


def schedule_padding_by_route(spark, root):
    return analytics.schedule_padding_by_route(_current(spark, root))


# Sketches.

def approx_delay_quantiles(spark, root):
    return sketches.approx_delay_quantiles(_current(spark, root))


def approx_distinct_routes(spark, root):
    return sketches.approx_distinct_routes(_current(spark, root))


def approx_distinct_keys_by_year(spark, root):
    return sketches.approx_distinct_keys_by_year(facts.derive_fact(RawTables(spark, root).flights()))


def approx_top_routes(spark, root):
    return sketches.top_routes(_current(spark, root))


# Raw fields behind current flights.

def route_distance_bands(spark, root):
    return operations.route_distance_bands(_current(spark, root, RAW_EXTRAS))


def route_distance_check(spark, root):
    return operations.route_distance_check(_current(spark, root, RAW_EXTRAS), _airports(spark, root))


def taxi_time_by_airport(spark, root):
    return operations.taxi_time_by_airport(_current(spark, root, RAW_EXTRAS))


def delay_recovery_by_airline(spark, root):
    return operations.delay_recovery_by_airline(_current(spark, root, RAW_EXTRAS))


def diverted_flights_by_route(spark, root):
    return operations.diverted_flights_by_route(_current(spark, root, RAW_EXTRAS))


def delay_cause_minutes(spark, root):
    return operations.delay_cause_minutes(_current(spark, root, RAW_EXTRAS))


# The route network.

def route_lifespan(spark, root):
    return network.route_lifespan(_current(spark, root))


def new_routes_by_year(spark, root):
    return network.new_routes_by_year(_current(spark, root))


def airport_degree(spark, root):
    return network.airport_degree(_current(spark, root))


def same_day_connections(spark, root):
    return network.same_day_connections(_current(spark, root))


def route_components(spark, root):
    return network.route_components(_current(spark, root))


def airport_pagerank(spark, root):
    return network.airport_pagerank(_current(spark, root))


def most_reliable_trips(spark, root):
    return network.most_reliable_trips(network.route_reliability(_current(spark, root)))


def hops_from_hub(spark, root):
    return network.hops_from_hub(_current(spark, root))


def flight_number_route_reuse(spark, root):
    return network.flight_number_route_reuse(_current(spark, root))


# Feed quality.

def validate_flight_rows(spark, root):
    """Quarantine the failing rows, load the others, and return the failing ones."""
    out = scratch_path(spark, "validated")
    loads.load_valid_rows(RawTables(spark, root).flights_as_stored(), out)
    return spark.read.parquet(table_path(out, "quarantine")).select(
        "source_file", "fl_date", "op_carrier", "op_carrier_fl_num", "reasons")


def duplicate_flight_rows(spark, root):
    return quality.duplicate_flight_rows(RawTables(spark, root).flights_as_stored())


def conflicting_flight_keys(spark, root):
    return quality.conflicting_flight_keys(RawTables(spark, root).flights())


def unknown_dimension_codes(spark, root):
    t = RawTables(spark, root)
    return quality.unknown_dimension_codes(facts.derive_fact(t.flights()), _airlines(spark, root),
                                           _airports(spark, root))


def raw_column_profile(spark, root):
    return quality.raw_column_profile(RawTables(spark, root).flights_as_stored())


def late_delivery_report(spark, root):
    return quality.late_delivery_report(RawTables(spark, root).flights())


# Models.

def delay_classifier(spark, root):
    return models.delay_classifier(_current(spark, root))


def cancellation_classifier(spark, root):
    return models.cancellation_classifier(_current(spark, root))


def arrival_delay_regression(spark, root):
    return models.arrival_delay_regression(_current(spark, root, RAW_EXTRAS))


def airport_delay_clusters(spark, root):
    return models.airport_delay_clusters(_current(spark, root))


# Streams: each reads the flight table as a stream, runs until the rows
# available now are processed, and returns what it stored.

def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_fact_ingest(spark, root):
    out = scratch_path(spark, "stream-fact")
    _await(streaming.ingest_fact(RawTables(spark, root).flights_stream(), f"{out}/fct", f"{out}/_checkpoint"))
    return streaming.read_sink(spark, f"{out}/fct", _schema_of(streaming.jobs.STREAM_FACT_COLUMNS))


def stream_late_row_quarantine(spark, root):
    out = scratch_path(spark, "stream-quarantine")
    q1, q2 = streaming.quarantine_late_rows(RawTables(spark, root).flights_stream(keep_empty=True), f"{out}/quarantine",
                                            f"{out}/fct", f"{out}/_checkpoint")
    _await(q1, q2)
    return spark.read.parquet(f"{out}/quarantine").select(
        "source_file", "fl_date", "op_carrier", "op_carrier_fl_num", "received_at", "lag_days")


def stream_enrich_airlines(spark, root):
    out = scratch_path(spark, "stream-enrich")
    _await(streaming.enrich_airlines(RawTables(spark, root).flights_stream(), _airlines(spark, root),
                                     f"{out}/enriched", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/enriched").select(
        "pk", "airline_iata_code", "received_at", "airline_name", "airline_active")


def stream_current_flights(spark, root):
    out = scratch_path(spark, "stream-current")
    _await(streaming.upsert_current(RawTables(spark, root).flights_stream(), out, f"{out}/_checkpoint"))
    return loads.read_current(spark, out).select(*streaming.jobs.STREAM_FACT_COLUMNS)


def stream_daily_airline_counts(spark, root):
    out = scratch_path(spark, "stream-daily")
    _await(streaming.daily_airline_counts(RawTables(spark, root).flights_stream(), out, f"{out}/_checkpoint"))
    return read_published(spark, out, "daily_airline_counts", streaming.jobs.DAILY_COUNTS, "month").drop("month")


def stream_airport_hourly_delays(spark, root):
    """The hours that the stream published, and those still open at the last delivery."""
    out = scratch_path(spark, "stream-hourly")
    _await(streaming.airport_hourly_delays(RawTables(spark, root).flights_stream(), out, f"{out}/_checkpoint"))
    return streaming.read_closed_hours(spark, out).union(streaming.read_open_hours(spark, out))


def _schema_of(columns):
    from pyspark.sql import types as T

    fields = {f.name: f for f in FCT_FLIGHTS.fields}
    fields["received_at"] = T.StructField("received_at", T.TimestampNTZType())
    return T.StructType([fields[c] for c in columns])


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])]
