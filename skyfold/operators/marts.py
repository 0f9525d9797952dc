"""Daily marts: temperature statistics and forecast accuracy.

All aggregates are per (city, UTC day) and run as hash aggregates with a
partial map-side step.  Both accuracy inputs are aggregated to city-days before
they are joined, so the one shuffle join handles cities x days rows however
large the histories grow.  Means are ``sum / count`` over non-null decimals,
computed as double.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from skyfold.functions.columns import absolute_error, day_label, day_start, percent_error
from skyfold.operators.history import FORECAST_HISTORY_SQL, OBSERVATION_HISTORY_SQL, read_partitions
from skyfold.runtime import WAREHOUSE_AS_OF_SQL
from skyfold.schemas import DAILY_STATS, FORECAST_ACCURACY
from skyfold.sources import tables

ACCURACY_LOOKBACK_DAYS = 30
ACCURACY_APPEND_DAYS = 7
DAILY_STATS_LOOKBACK_DAYS = 3

DAILY_STATS_COLUMNS = tuple(DAILY_STATS.names)
ACCURACY_COLUMNS = tuple(FORECAST_ACCURACY.names)


def day_of(ts: str, zone: str | None = None) -> Column:
    """The calendar day of a timestamp: UTC by default, or the local day in ``zone``."""
    c = F.col(ts)
    return F.to_date(c if zone is None else F.from_utc_timestamp(c, zone))


def mean_of(c: str) -> Column:
    """Mean of the non-null values as double: ``sum / count`` (null when none)."""
    return F.sum(c).cast("double") / F.count(c)


def daily_stats(observation_history: DataFrame, as_of: _dt.datetime,
                since: _dt.datetime | None = None, zone: str | None = None) -> DataFrame:
    """Mean, minimum, maximum temperature and row count per UTC date and city.

    ``records_count`` counts rows with a null temperature too.  ``since``
    restricts the input to ``observation_dt >= since`` (a refresh lookback).
    """
    h = observation_history
    if since is not None:
        h = h.where(F.col("observation_dt") >= F.lit(since))
    return (
        h.groupBy(day_of("observation_dt", zone).alias("stat_date"), "city")
        .agg(
            mean_of("temp").alias("avg_temp"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.count(F.lit(1)).alias("records_count"),
        )
        .withColumn("dbt_updated_at", F.lit(as_of).cast("timestamp"))
    )


def daily_actuals(observation_history: DataFrame, as_of: _dt.datetime,
                  lookback_days: int = ACCURACY_LOOKBACK_DAYS, zone: str | None = None) -> DataFrame:
    """Observed daily mean, maximum and minimum temperature per city over the lookback."""
    return (
        observation_history.where(F.col("observation_dt") >= F.lit(day_start(as_of, lookback_days)))
        .groupBy("city", day_of("observation_dt", zone).alias("weather_date"))
        .agg(
            mean_of("temp").alias("actual_avg_temp"),
            F.max("temp").alias("actual_max_temp"),
            F.min("temp").alias("actual_min_temp"),
        )
    )


def daily_forecasts(forecast_history: DataFrame, as_of: _dt.datetime,
                    lookback_days: int = ACCURACY_LOOKBACK_DAYS, zone: str | None = None) -> DataFrame:
    """Forecast daily mean, maximum, minimum and count per city and valid date.

    Every issue and lead time counts alike (the pooled forecast of the day).
    """
    return (
        forecast_history.where(F.col("forecast_timestamp") >= F.lit(day_start(as_of, lookback_days)))
        .groupBy("city", day_of("forecast_timestamp", zone).alias("forecast_date"))
        .agg(
            mean_of("temp").alias("forecast_avg_temp"),
            F.max("temp").alias("forecast_max_temp"),
            F.min("temp").alias("forecast_min_temp"),
            F.count(F.lit(1)).alias("forecast_count"),
        )
    )


def forecast_accuracy(observation_history: DataFrame, forecast_history: DataFrame,
                      as_of: _dt.datetime, lookback_days: int = ACCURACY_LOOKBACK_DAYS,
                      zone: str | None = None) -> DataFrame:
    """How far the pooled daily forecast was from the observed daily statistics.

    A full outer join of daily actuals and daily forecasts on (city, date);
    null cities never match, so they stay one-sided.  Rows whose coalesced
    date is null are dropped.  Percent error divides by the signed actual.
    Days are UTC unless ``zone`` names another time zone.
    """
    a = daily_actuals(observation_history, as_of, lookback_days, zone).alias("a")
    f = daily_forecasts(forecast_history, as_of, lookback_days, zone).alias("f")
    joined = a.join(
        f, (F.col("a.city") == F.col("f.city")) & (F.col("a.weather_date") == F.col("f.forecast_date")), "full_outer"
    )
    out = joined.select(
        F.coalesce("a.weather_date", "f.forecast_date").alias("accuracy_date"),
        F.coalesce("a.city", "f.city").alias("city"),
        absolute_error(F.col("actual_avg_temp"), F.col("forecast_avg_temp")).alias("avg_temp_error"),
        absolute_error(F.col("actual_max_temp"), F.col("forecast_max_temp")).alias("max_temp_error"),
        absolute_error(F.col("actual_min_temp"), F.col("forecast_min_temp")).alias("min_temp_error"),
        percent_error(F.col("actual_avg_temp"), F.col("forecast_avg_temp")).alias("avg_temp_error_percent"),
        "actual_avg_temp",
        "forecast_avg_temp",
        "forecast_count",
        F.lit(as_of).cast("timestamp").alias("calculated_at"),
    )
    return out.where(F.col("accuracy_date").isNotNull())


def city_daily_extremes(observation_history: DataFrame, forecast_history: DataFrame) -> DataFrame:
    """When each city's least and greatest temperature of a UTC day were observed, and when forecasts placed them.

    All issues and lead times of a day count alike.  Of equal temperatures the
    earliest time counts.  A shift is forecast time minus observed time, in
    hours.  Rows without city, time or temperature are left out; a city-day
    found on one side only keeps its row.
    """
    def extremes(rows: DataFrame, at: str, side: str) -> DataFrame:
        lowest, highest = F.min(F.struct("temp", at)), F.min(F.struct((-F.col("temp")).alias("temp"), at))
        found = rows.dropna(subset=["city", at, "temp"]).groupBy("city", day_of(at).alias("day")).agg(
            lowest.alias("lowest"), highest.alias("highest"))
        return found.select(
            "city", "day", F.col("lowest.temp").alias(f"{side}_min_temp"), F.col(f"lowest.{at}").alias(f"{side}_min_at"),
            (-F.col("highest.temp")).cast("decimal(18,6)").alias(f"{side}_max_temp"),
            F.col(f"highest.{at}").alias(f"{side}_max_at"))

    def shift(extreme: str) -> Column:
        return (F.unix_micros(f"forecast_{extreme}_at") - F.unix_micros(f"observed_{extreme}_at")) / 3.6e9

    both = extremes(observation_history, "observation_dt", "observed").join(
        extremes(forecast_history, "forecast_timestamp", "forecast"), ["city", "day"], "full_outer")
    return both.select(
        "city", "day",
        "observed_min_temp", "observed_min_at", "forecast_min_temp", "forecast_min_at", shift("min").alias("min_shift_hours"),
        "observed_max_temp", "observed_max_at", "forecast_max_temp", "forecast_max_at", shift("max").alias("max_shift_hours"))


def refresh_daily_stats(spark: SparkSession, observation_history: DataFrame, path: str,
                        as_of: _dt.datetime, lookback_days: int = DAILY_STATS_LOOKBACK_DAYS,
                        full_refresh: bool = False) -> None:
    """Recompute the last ``lookback_days`` days plus today and replace those dates.

    Whole dates are replaced for all cities (dynamic partition overwrite on
    ``stat_date``); older dates keep their values.  A missing mart is built in full.
    """
    if full_refresh or not tables.exists(spark, path):
        tables.replace_table(spark, stored_daily_stats(daily_stats(observation_history, as_of)), path, partition_by="stat_day")
        return
    replace_days(spark, daily_stats(observation_history, as_of, since=day_start(as_of, lookback_days)), path)


def stored_daily_stats(rows: DataFrame) -> DataFrame:
    """Daily statistics as their table holds them: with the partition label."""
    return rows.withColumn("stat_day", day_label(F.col("stat_date")))


def replace_days(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the dates that occur in ``rows``, for all cities, in the daily statistics table at ``path``."""
    rows = tables.materialize(spark, stored_daily_stats(rows), "daily-stats")
    days = rows.select("stat_date", "stat_day").distinct()
    # Where a partition holds several dates, those not recomputed stay in it.
    stored = tables.read_table(spark, path, rows.schema)
    pooled = [r[0] for r in days.select("stat_day").where("stat_day < '0001' or stat_day > '9999'").distinct().collect()]
    others = read_partitions(stored, "stat_day", pooled).join(days.select("stat_date"), "stat_date", "left_anti")
    everything = tables.materialize(spark, rows.unionByName(others.select(*rows.columns)), "daily-stats")
    tables.overwrite_partitions(everything, path, "stat_day")


def append_accuracy(spark: SparkSession, observation_history: DataFrame, forecast_history: DataFrame,
                    path: str, as_of: _dt.datetime, append_days: int = ACCURACY_APPEND_DAYS) -> int:
    """Append one accuracy snapshot stamped ``as_of`` to the log at ``path``.

    The first run on an absent log writes every row; later runs write dates
    from ``date(as_of) - append_days`` on.  A run time already in the log
    appends nothing, so a retried run cannot double a snapshot.  Returns the
    number of rows appended.
    """
    acc = forecast_accuracy(observation_history, forecast_history, as_of)
    if tables.exists(spark, path):
        log = tables.read_table(spark, path, FORECAST_ACCURACY)
        if log.where(F.col("calculated_at") == F.lit(as_of).cast("timestamp")).limit(1).count():
            return 0
        acc = acc.where(F.col("accuracy_date") >= F.lit(as_of.date() - _dt.timedelta(days=append_days)))
    written = Observation(f"accuracy-snapshot-{uuid.uuid4().hex[:8]}")
    acc = stored_accuracy(acc)
    tables.append(acc.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by="accuracy_day")
    return written.get["rows"]


def stored_accuracy(rows: DataFrame) -> DataFrame:
    """Accuracy rows as their table holds them: with the partition label."""
    return rows.withColumn("accuracy_day", day_label(F.col("accuracy_date")))


def latest_accuracy(log: DataFrame) -> DataFrame:
    """One current row per (accuracy_date, city): the rows of the greatest ``calculated_at``.

    Null keys group together; rows tied on that stamp are all kept.
    """
    newest = log.groupBy("accuracy_date", "city").agg(F.max("calculated_at").alias("_newest"))
    cond = (
        log["accuracy_date"].eqNullSafe(newest["accuracy_date"])
        & log["city"].eqNullSafe(newest["city"])
        & (log["calculated_at"] == newest["_newest"])
    )
    return log.join(newest, cond, "left_semi").select(*ACCURACY_COLUMNS)


# DuckDB statements of the marts, built at the default run time from the
# whole raw layer.
DAILY_STATS_SQL = f"""
select cast(observation_dt as date) as stat_date, city,
       cast(sum(temp) as double) / count(temp) as avg_temp,
       min(temp) as min_temp, max(temp) as max_temp, count(*) as records_count,
       {WAREHOUSE_AS_OF_SQL} as dbt_updated_at
from ({OBSERVATION_HISTORY_SQL}) group by all
"""

DAILY_ACTUALS_SQL = f"""
select city, cast(observation_dt as date) as weather_date,
       cast(sum(temp) as double) / count(temp) as actual_avg_temp,
       max(temp) as actual_max_temp, min(temp) as actual_min_temp
from ({OBSERVATION_HISTORY_SQL})
where observation_dt >= cast(cast({WAREHOUSE_AS_OF_SQL} as date) - interval 30 day as timestamp)
group by all
"""

DAILY_FORECASTS_SQL = f"""
select city, cast(forecast_timestamp as date) as forecast_date,
       cast(sum(temp) as double) / count(temp) as forecast_avg_temp,
       max(temp) as forecast_max_temp, min(temp) as forecast_min_temp, count(*) as forecast_count
from ({FORECAST_HISTORY_SQL})
where forecast_timestamp >= cast(cast({WAREHOUSE_AS_OF_SQL} as date) - interval 30 day as timestamp)
group by all
"""

FORECAST_ACCURACY_SQL = f"""
select coalesce(a.weather_date, f.forecast_date) as accuracy_date,
       coalesce(a.city, f.city) as city,
       abs(a.actual_avg_temp - f.forecast_avg_temp) as avg_temp_error,
       abs(a.actual_max_temp - f.forecast_max_temp) as max_temp_error,
       abs(a.actual_min_temp - f.forecast_min_temp) as min_temp_error,
       case when a.actual_avg_temp <> 0
            then abs(a.actual_avg_temp - f.forecast_avg_temp) / a.actual_avg_temp * 100 end as avg_temp_error_percent,
       a.actual_avg_temp, f.forecast_avg_temp, f.forecast_count,
       {WAREHOUSE_AS_OF_SQL} as calculated_at
from ({DAILY_ACTUALS_SQL}) a full outer join ({DAILY_FORECASTS_SQL}) f
  on a.city = f.city and a.weather_date = f.forecast_date
where coalesce(a.weather_date, f.forecast_date) is not null
"""

CITY_DAILY_EXTREMES_SQL = f"""
with o as (select city, cast(observation_dt as date) as day, min(temp) as lo, arg_min(observation_dt, (temp, observation_dt)) as lo_at,
                  max(temp) as hi, arg_min(observation_dt, (-temp, observation_dt)) as hi_at
           from ({OBSERVATION_HISTORY_SQL}) where city is not null and observation_dt is not null and temp is not null group by all),
f as (select city, cast(forecast_timestamp as date) as day, min(temp) as lo, arg_min(forecast_timestamp, (temp, forecast_timestamp)) as lo_at,
             max(temp) as hi, arg_min(forecast_timestamp, (-temp, forecast_timestamp)) as hi_at
      from ({FORECAST_HISTORY_SQL}) where city is not null and forecast_timestamp is not null and temp is not null group by all)
select city, day, o.lo as observed_min_temp, o.lo_at as observed_min_at, f.lo as forecast_min_temp, f.lo_at as forecast_min_at,
       (epoch_us(f.lo_at) - epoch_us(o.lo_at)) / 3.6e9 as min_shift_hours,
       o.hi as observed_max_temp, o.hi_at as observed_max_at, f.hi as forecast_max_temp, f.hi_at as forecast_max_at,
       (epoch_us(f.hi_at) - epoch_us(o.hi_at)) / 3.6e9 as max_shift_hours
from o full outer join f using (city, day)
"""
