"""Column-level building blocks: lenient casts, clock text, flags and keys."""

from flightmart.functions.scalar import (
    AIRPORT_TYPE_RANKS,
    DELAY_CAUSES,
    cause_label,
    clock_minutes,
    clock_text,
    clock_texts,
    composite_key,
    haversine_miles,
    is_numeric_text,
    main_cause,
    numeric_flag,
    positive_flag,
    semester,
    text_flag,
    to_float,
    to_int,
    to_ints,
    to_iso_date,
    type_rank,
    whole_number,
)

__all__ = [
    "AIRPORT_TYPE_RANKS",
    "DELAY_CAUSES",
    "cause_label",
    "clock_minutes",
    "clock_text",
    "clock_texts",
    "composite_key",
    "haversine_miles",
    "is_numeric_text",
    "main_cause",
    "numeric_flag",
    "positive_flag",
    "semester",
    "text_flag",
    "to_float",
    "to_int",
    "to_ints",
    "to_iso_date",
    "type_rank",
    "whole_number",
]
