"""Column expressions shared by the operators (all JVM built-ins)."""

from skyfold.functions.columns import (
    HOT_CITY,
    HOT_CITY_SPELLINGS,
    absolute_error,
    canonical_city,
    day_start,
    first_condition,
    flexible_timestamp,
    integral_int,
    percent_error,
    text_to_decimal,
    text_to_int,
    time_form,
)

__all__ = [
    "HOT_CITY",
    "HOT_CITY_SPELLINGS",
    "absolute_error",
    "canonical_city",
    "day_start",
    "first_condition",
    "flexible_timestamp",
    "integral_int",
    "percent_error",
    "text_to_decimal",
    "text_to_int",
    "time_form",
]
