"""Serving reads over the landing store: latest values, recent history and counts.

"Latest" reads are top-k or per-key maxima: ``max(struct(order..., payload...))``
aggregates partially on every executor, so a hot city never funnels its rows
through one task; global "latest" is a ``TakeOrderedAndProject``.  Rows equal
to a greatest value are found with a semi join on (key, value), which spreads
a hot city's rows over many join keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from skyfold.functions.columns import canonical_city
from skyfold.runtime import LANDING_AS_OF_SQL

MAX_HISTORY_HOURS = 168
DEFAULT_HISTORY_HOURS = 24
STATS_WINDOW_HOURS = 24


def record_counts(current_weather: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Documents stored per landing collection; both rows always present."""
    cw = current_weather.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit("current_weather").alias("collection"), "documents")
    fc = forecasts.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit("forecasts").alias("collection"), "documents")
    return cw.unionByName(fc)


def collection_stats(current_weather: DataFrame, forecasts: DataFrame, as_of: _dt.datetime,
                     hours: int = STATS_WINDOW_HOURS) -> DataFrame:
    """One summary row: both counts, the rounded mean temperature of the last ``hours``, and ``hours``.

    The mean is exact over decimals and rounded half away from zero to two
    places; no recent temperature gives null, a mean of zero gives 0.
    """
    since = as_of - _dt.timedelta(hours=hours)
    recent = F.when(F.col("collected_ts") >= F.lit(since), F.col("temp").cast("decimal(18,6)"))
    rows = current_weather.select(F.lit(1).alias("cw"), F.lit(None).cast("int").alias("fc"), recent.alias("t"))
    rows = rows.unionByName(forecasts.select(F.lit(None).cast("int").alias("cw"), F.lit(1).alias("fc"),
                                             F.lit(None).cast("decimal(18,6)").alias("t")))
    return rows.agg(
        F.count("cw").alias("current_weather_count"),
        F.count("fc").alias("forecasts_count"),
        F.round(F.avg("t"), 2).cast("double").alias("avg_temp_24h"),
        F.lit(hours).cast("int").alias("hours"),
    )


def latest_observation(current_weather: DataFrame) -> DataFrame:
    """The most recently collected document (by ``collected_ts``, then ``_id``)."""
    return current_weather.orderBy(F.col("collected_ts").desc_nulls_last(), F.col("_id").desc()).limit(1)


def unified_city(c: str = "city") -> F.Column:
    return canonical_city(F.col(c))


def latest_observation_per_city(current_weather: DataFrame) -> DataFrame:
    """Per unified city, the most recently collected document (ties by greatest ``_id``)."""
    keep = ("collected_ts", "_id", "dt", "temp", "humidity", "weather_main")
    best = (
        current_weather.where(F.col("city").isNotNull())
        .withColumn("city", unified_city())
        .groupBy("city")
        .agg(F.max(F.struct(*keep)).alias("b"))
    )
    return best.select("city", "b._id", "b.dt", "b.temp", "b.humidity", "b.weather_main", "b.collected_ts")


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Every step of the newest collection, in valid-time order."""
    newest = forecasts.agg(F.max("collection_dt").alias("collection_dt"))
    return (
        forecasts.join(newest, "collection_dt", "left_semi")
        .select(*forecasts.columns)
        .orderBy("forecast_dt", "_id")
    )


def latest_forecast_per_city(forecasts: DataFrame) -> DataFrame:
    """Per unified city, every step of its newest collection."""
    fc = forecasts.where(F.col("city").isNotNull()).withColumn("city", unified_city())
    newest = fc.groupBy("city").agg(F.max("collection_dt").alias("collection_dt"))
    return fc.join(newest, ["city", "collection_dt"], "left_semi").select(
        "city", "_id", "forecast_dt", "collection_dt", "temp", "humidity", "weather_main", "pop")


def validate_hours(hours: int) -> int:
    if isinstance(hours, bool) or not isinstance(hours, int) or not 1 <= hours <= MAX_HISTORY_HOURS:
        raise ValueError(f"hours must be an integer from 1 to {MAX_HISTORY_HOURS}, got {hours!r}")
    return hours


def recent_history(current_weather: DataFrame, as_of: _dt.datetime, hours: int = DEFAULT_HISTORY_HOURS) -> DataFrame:
    """Documents collected at or after ``as_of - hours``, oldest first."""
    validate_hours(hours)
    since = as_of - _dt.timedelta(hours=hours)
    return current_weather.where(F.col("collected_ts") >= F.lit(since)).orderBy("collected_ts", "_id")


def extract_window(landing: DataFrame, time_column: str, as_of: _dt.datetime,
                   window_hours: int | None = 3) -> DataFrame:
    """Landing documents collected at or after ``as_of - window_hours``; all when the window is None."""
    if window_hours is None:
        return landing
    return landing.where(F.col(time_column) >= F.lit(as_of - _dt.timedelta(hours=window_hours)))


def city_lookup(cities: DataFrame) -> DataFrame:
    """``spelling`` (lower-cased name or alias) -> smallest matching ``city_id``."""
    spellings = F.array_union(F.array(F.col("city")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    return (
        cities.select("city_id", F.explode(spellings).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .select("city_id", F.lower("spelling").alias("spelling"))
        .groupBy("spelling")
        .agg(F.min("city_id").alias("city_id"))
    )


def stale_cities(cities: DataFrame, current_weather: DataFrame, as_of: _dt.datetime,
                 max_age_hours: float = 3) -> DataFrame:
    """Active cities whose newest observation at or before ``as_of`` is older than the threshold, or absent."""
    lookup = city_lookup(cities)
    # One row per spelling before the join, so a hot city's rows are combined map-side.
    by_spelling = (
        current_weather.where(F.col("collected_ts") <= F.lit(as_of))
        .groupBy(F.lower("city").alias("spelling"))
        .agg(F.max("collected_ts").alias("last_collected"))
    )
    last = by_spelling.join(lookup, "spelling").groupBy("city_id").agg(
        F.max("last_collected").alias("last_collected"))
    cutoff = as_of - _dt.timedelta(hours=max_age_hours)
    age = (F.lit(as_of).cast("timestamp").cast("double") - F.col("last_collected").cast("double")) / 3600.0
    return (
        cities.where(F.col("active"))
        .select("city_id", "city")
        .join(last, "city_id", "left")
        .where(F.col("last_collected").isNull() | (F.col("last_collected") < F.lit(cutoff)))
        .select("city_id", "city", "last_collected", age.alias("age_hours"))
    )


# DuckDB statements at the default landing run time.
_CW_COLUMNS = (
    "_id, city, country, dt, temp, feels_like, pressure, humidity, wind_speed, wind_deg, weather_main, "
    "weather_description, clouds, visibility, timezone('UTC', collected_ts) as collected_ts, "
    "timezone('UTC', created_at) as created_at"
)
_FC_COLUMNS = (
    "_id, city, country, forecast_dt, timezone('UTC', collection_dt) as collection_dt, temp, feels_like, "
    "pressure, humidity, wind_speed, wind_deg, weather_main, weather_description, clouds, pop, "
    "timezone('UTC', created_at) as created_at"
)
_UNIFIED_CITY = "case when lower(city) in ('kaliningrad', 'калининград') then 'Kaliningrad' else city end"

RECORD_COUNTS_SQL = """
select 'current_weather' as collection, count(*) as documents from current_weather
union all
select 'forecasts', count(*) from forecasts
"""

COLLECTION_STATS_SQL = f"""
select (select count(*) from current_weather) as current_weather_count,
       (select count(*) from forecasts) as forecasts_count,
       (select round(avg(cast(temp as decimal(18,6))), 2) from current_weather
         where timezone('UTC', collected_ts) >= {LANDING_AS_OF_SQL} - interval 24 hour)::double as avg_temp_24h,
       24 as hours
"""

LATEST_OBSERVATION_SQL = f"""
select {_CW_COLUMNS} from current_weather order by collected_ts desc nulls last, _id desc limit 1
"""

LATEST_OBSERVATION_PER_CITY_SQL = f"""
select city, _id, dt, temp, humidity, weather_main, collected_ts from (
  select {_UNIFIED_CITY} as city, _id, dt, temp, humidity, weather_main,
         timezone('UTC', collected_ts) as collected_ts,
         row_number() over (partition by {_UNIFIED_CITY} order by collected_ts desc nulls last, _id desc) as rn
  from current_weather where city is not null
) where rn = 1
"""

LATEST_FORECAST_SQL = f"""
select {_FC_COLUMNS} from forecasts
where collection_dt = (select max(collection_dt) from forecasts)
order by forecast_dt, _id
"""

LATEST_FORECAST_PER_CITY_SQL = f"""
select city, _id, forecast_dt, collection_dt, temp, humidity, weather_main, pop from (
  select {_UNIFIED_CITY} as city, _id, forecast_dt, timezone('UTC', collection_dt) as collection_dt, temp,
         humidity, weather_main, pop,
         max(collection_dt) over (partition by {_UNIFIED_CITY}) = collection_dt as newest
  from forecasts where city is not null
) where newest
"""

RECENT_HISTORY_SQL = f"""
select {_CW_COLUMNS} from current_weather
where timezone('UTC', collected_ts) >= {LANDING_AS_OF_SQL} - interval 24 hour
order by collected_ts, _id
"""

EXTRACT_OBSERVATION_WINDOW_SQL = f"""
select {_CW_COLUMNS} from current_weather
where timezone('UTC', collected_ts) >= {LANDING_AS_OF_SQL} - interval 3 hour
"""

EXTRACT_FORECAST_WINDOW_SQL = f"""
select {_FC_COLUMNS} from forecasts
where timezone('UTC', collection_dt) >= {LANDING_AS_OF_SQL} - interval 3 hour
"""

STALE_CITIES_SQL = f"""
with lookup as (
  select lower(s) as spelling, min(city_id) as city_id
  from (select city_id, unnest(list_prepend(city, coalesce(aliases, []))) as s from cities)
  where s is not null group by all
), last as (
  select l.city_id, max(timezone('UTC', w.collected_ts)) as last_collected
  from current_weather w join lookup l on lower(w.city) = l.spelling
  where timezone('UTC', w.collected_ts) <= {LANDING_AS_OF_SQL}
  group by all
)
select c.city_id, c.city, last.last_collected,
       (epoch_us({LANDING_AS_OF_SQL}) - epoch_us(last.last_collected)) / 3600e6 as age_hours
from cities c left join last using (city_id)
where c.active and (last.last_collected is null
                    or last.last_collected < {LANDING_AS_OF_SQL} - interval 3 hour)
"""
