"""Scalar column rules used across staging, marts and serving.

Each function returns a ``Column`` built from Spark SQL built-ins, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

# The canonical name of the monitored home city and the lower-cased spellings
# that the staging rule folds into it (Latin and Cyrillic).
HOT_CITY = "Kaliningrad"
HOT_CITY_SPELLINGS = ("kaliningrad", "калининград")

# Greatest epoch second that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def canonical_city(c: Column) -> Column:
    """Fold the home city's spellings (any case, Latin or Cyrillic) into one name.

    Other values pass unchanged; nothing is trimmed.  ``lower`` is Unicode-aware.
    """
    return F.when(F.lower(c).isin(*HOT_CITY_SPELLINGS), F.lit(HOT_CITY)).otherwise(c)


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return text.rlike(r"\A[0-9]+\z")


def _dated_text(text: Column) -> Column:
    """A timestamp from text that starts with a year and a hyphen; other text is null."""
    return F.when(text.rlike(r"\A\s*[+-]?[0-9]{4,}-"), text.try_cast("timestamp"))


def flexible_timestamp(text: Column) -> Column:
    """Read a document time written in any of the forms the collectors produce.

    Only ASCII digits means epoch seconds (no magnitude check, so milliseconds
    land far in the future and ``20251101`` is 1970-08-23).  Any other text is
    read as a timestamp, an offset converted to UTC and none meaning UTC.
    Text without a date, which would take today's, and unreadable text give null.
    """
    seconds = text.try_cast("long")
    return F.when(
        is_digits(text),
        F.when(seconds <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds)),
    ).otherwise(_dated_text(text))


def time_form(text: Column) -> Column:
    """Name the form a document time was written in: missing, epoch, text or unreadable."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(is_digits(text), F.lit("epoch"))
        .when(_dated_text(text).isNotNull(), F.lit("text"))
        .otherwise(F.lit("unreadable"))
    )


def text_to_decimal(text: Column) -> Column:
    """A measure from numeric text, as ``decimal(18,6)``; anything else is null."""
    return text.try_cast("decimal(18,6)")


def text_to_int(text: Column) -> Column:
    """An integer from integer text only; ``'66.0'`` and other text give null."""
    return text.try_cast("int")


def integral_int(x: Column) -> Column:
    """An integer from a JSON number: integral values such as 66.0 become 66, others null."""
    d = x.cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def only_json_value(text: Column) -> Column:
    """The JSON value that is all of the text, as a ``VARIANT``; null for anything else."""
    # Read as the only item of a list: text after the value makes the list unreadable or longer.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(listed) == 1, F.get(listed, 0))


def is_json_object(value: Column) -> Column:
    """True for a ``VARIANT`` that is an object; false for null."""
    return value.isNotNull() & F.schema_of_variant(value).startswith("OBJECT")


def first_condition(weather: Column, flat: Column | None = None) -> Column:
    """Condition of the first element of a ``weather`` array, else the flat field.

    ``get`` returns null for an empty array instead of failing.
    """
    nested = F.get(weather, 0).getField("main")
    return nested if flat is None else F.coalesce(nested, flat)


def absolute_error(actual: Column, forecast: Column) -> Column:
    """``|actual - forecast|``; null when either side is null."""
    return F.abs(actual - forecast)


def percent_error(actual: Column, forecast: Column) -> Column:
    """Absolute error over the signed actual, times 100; null for a zero or null actual."""
    return F.when(actual != 0, absolute_error(actual, forecast) / actual * 100)


def day_label(day: Column) -> Column:
    """The label under which a date's rows are stored: the date as text, so that labels sort like dates.

    Misread times fall on any day of many thousand years.  Dates before 2000 and
    after 2099 share 16 labels each, so folders grow with real dates only.
    """
    pool = F.lpad(F.pmod(F.unix_date(day), F.lit(16)).cast("string"), 2, "0")
    return (F.when(F.year(day) < 2000, F.concat(F.lit("0000-"), pool))
            .when(F.year(day) > 2099, F.concat(F.lit("9999-"), pool)).otherwise(day.cast("string")))


def day_start(as_of: _dt.datetime, days_back: int) -> _dt.datetime:
    """Midnight of ``date(as_of) - days_back``: the start of a calendar lookback."""
    d = as_of.date() - _dt.timedelta(days=days_back)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=as_of.tzinfo)
