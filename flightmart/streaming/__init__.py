"""Structured Streaming jobs: fact ingest, late-row quarantine, airline
enrichment, current-flights upsert, running daily totals and hourly airport
delay windows."""

from flightmart.streaming.jobs import (
    airport_hourly_delays,
    daily_airline_counts,
    enrich_airlines,
    ingest_fact,
    quarantine_late_rows,
    read_closed_hours,
    read_open_hours,
    read_sink,
    replace_keys,
    upsert_current,
)

__all__ = [
    "airport_hourly_delays",
    "daily_airline_counts",
    "enrich_airlines",
    "ingest_fact",
    "quarantine_late_rows",
    "read_closed_hours",
    "read_open_hours",
    "read_sink",
    "replace_keys",
    "upsert_current",
]
