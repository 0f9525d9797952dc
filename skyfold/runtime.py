"""Run times.

Every time-dependent query takes an explicit ``as_of`` instead of reading the
wall clock, so a run can be repeated or back-filled with the same result.  The
table-driven jobs default it to the time of the newest data: the latest raw
load for warehouse jobs, the latest collection for landing jobs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F


def _latest(*frames_and_columns: tuple[DataFrame, str]) -> _dt.datetime:
    parts = [df.agg(F.max(c).alias("t")) for df, c in frames_and_columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # As a number: a timestamp would arrive in the time zone of the driver's machine.
    micros = union.agg(F.unix_micros(F.max("t"))).first()[0]
    if micros is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def warehouse_as_of(raw_current_weather: DataFrame, raw_forecasts: DataFrame) -> _dt.datetime:
    """The latest ``loaded_at`` of either raw table (now, when both are empty)."""
    return _latest((raw_current_weather, "loaded_at"), (raw_forecasts, "loaded_at"))


def landing_as_of(current_weather: DataFrame, forecasts: DataFrame) -> _dt.datetime:
    """The latest collection time of either landing table (now, when both are empty)."""
    return _latest((current_weather, "collected_ts"), (forecasts, "collection_dt"))


def payloads_as_of(api_payloads: DataFrame) -> _dt.datetime:
    """The latest request time of the API responses (now, when there are none)."""
    return _latest((api_payloads, "requested_at"))


# The same defaults in DuckDB, over tables registered under their names.
WAREHOUSE_AS_OF_SQL = (
    "(select timezone('UTC', max(t)) from (select max(loaded_at) as t from raw_current_weather"
    " union all select max(loaded_at) from raw_forecasts))"
)
LANDING_AS_OF_SQL = (
    "(select timezone('UTC', max(t)) from (select max(collected_ts) as t from current_weather"
    " union all select max(collection_dt) from forecasts))"
)
