"""Forecast verification: pair forecast steps with what was then observed.

Each forecast step pairs with the first observation of its city whose ``dt``
lies in ``[forecast_dt, forecast_dt + 3 h)``.  The as-of join runs without a
range join or a per-group scan:

1. observations are reduced to one candidate per ``(city, dt)`` (the smallest
   ``_id``), so duplicates from several collectors never multiply pairs;
2. matches are computed once per distinct ``(city, forecast_dt)`` — a valid
   time is forecast by many issues, but probed once;
3. each probe meets candidates on ``(city, 3-hour bucket)`` for its own bucket
   and the next, keeps those in range and takes the minimum ``(dt, _id)``;
4. forecast rows take their probe's match with one equi-join.

Every join is an equi-join on fine-grained keys, so a hot city spreads over
its buckets, and the aggregates combine partially on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from skyfold.functions.columns import canonical_city
from skyfold.operators.asof import last_known
from skyfold.operators.history import latest_per_key

WINDOW_SECONDS = 3 * 3600

PAIR_COLUMNS = (
    "forecast_id", "observation_id", "city", "forecast_dt", "collection_dt", "verification_dt",
    "temp_actual", "temp_forecast", "temp_error", "temp_absolute_error",
    "humidity_actual", "humidity_forecast", "humidity_error",
    "pressure_actual", "pressure_forecast", "pressure_error", "weather_match",
)


def verify_forecast_points(forecasts: DataFrame, current_weather: DataFrame,
                           window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Forecast steps paired with the first observation of their city within the window, with point errors."""
    return pair_forecasts(forecasts, current_weather, window_seconds).select(*PAIR_COLUMNS)


def valid_times(forecasts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each city's distinct ``forecast_dt``, once for either ``bucket`` of time that its window touches."""
    first = F.floor(F.col("forecast_dt") / window_seconds)
    return (forecasts.dropna(subset=["city", "forecast_dt"]).select("city", "forecast_dt").distinct()
            .withColumn("bucket", F.explode(F.array(first, first + 1))))


def pair_forecasts(forecasts: DataFrame, current_weather: DataFrame,
                   window_seconds: int = WINDOW_SECONDS, keep_unverified: bool = False) -> DataFrame:
    """The verified pairs with more columns; with ``keep_unverified``, forecasts without an observation too.

    Added are both conditions (``forecast_condition``, ``observed_condition``),
    when the forecast was issued (``issued_at``) and when the observation was
    collected (``learned_at``).
    """
    obs = (
        current_weather.where(F.col("city").isNotNull() & F.col("dt").isNotNull())
        .select(canonical_city(F.col("city")).alias("city"), "dt", "_id", "temp", "humidity", "pressure",
                "weather_main", "collected_ts")
        .groupBy("city", "dt")
        .agg(F.min(F.struct("_id", "temp", "humidity", "pressure", "weather_main", "collected_ts")).alias("o"))
        .select("city", "dt", (F.floor(F.col("dt") / window_seconds)).alias("bucket"), "o")
    )
    fc = forecasts.withColumn("city", canonical_city(F.col("city")))
    matches = (
        valid_times(fc, window_seconds).join(obs, ["city", "bucket"])
        .where((F.col("dt") >= F.col("forecast_dt")) & (F.col("dt") < F.col("forecast_dt") + window_seconds))
        .groupBy("city", "forecast_dt")
        .agg(F.min(F.struct(F.col("dt"), F.col("o._id").alias("_id"), F.col("o.temp").alias("temp"),
                            F.col("o.humidity").alias("humidity"), F.col("o.pressure").alias("pressure"),
                            F.col("o.weather_main").alias("weather_main"),
                            F.col("o.collected_ts").alias("collected_ts"))).alias("m"))
    )
    p = fc.join(matches, ["city", "forecast_dt"], "left" if keep_unverified else "inner")
    temp_error = F.col("temp") - F.col("m.temp")
    return p.select(
        F.col("_id").alias("forecast_id"),
        F.col("m._id").alias("observation_id"),
        "city",
        "forecast_dt",
        F.unix_seconds("collection_dt").alias("collection_dt"),
        F.col("m.dt").alias("verification_dt"),
        F.col("m.temp").alias("temp_actual"),
        F.col("temp").alias("temp_forecast"),
        temp_error.alias("temp_error"),
        F.abs(temp_error).alias("temp_absolute_error"),
        F.col("m.humidity").alias("humidity_actual"),
        F.col("humidity").alias("humidity_forecast"),
        (F.col("humidity") - F.col("m.humidity")).alias("humidity_error"),
        F.col("m.pressure").alias("pressure_actual"),
        F.col("pressure").alias("pressure_forecast"),
        (F.col("pressure") - F.col("m.pressure")).alias("pressure_error"),
        (F.col("weather_main") == F.col("m.weather_main")).alias("weather_match"),
        F.col("weather_main").alias("forecast_condition"),
        F.col("m.weather_main").alias("observed_condition"),
        F.col("collection_dt").alias("issued_at"),
        F.col("m.collected_ts").alias("learned_at"),
    )


def lead_hours(pairs: DataFrame) -> F.Column:
    """Lead time in whole 3-hour steps, in hours."""
    return (F.floor((F.col("forecast_dt") - F.col("collection_dt")) / 10800) * 3).cast("int")


def accuracy_by_lead_time(pairs: DataFrame) -> DataFrame:
    """Per city and lead time: pairs, mean absolute error, bias and condition hit rate."""
    return pairs.groupBy("city", lead_hours(pairs).alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("temp_absolute_error").alias("mae"),
        F.avg("temp_error").alias("bias"),
        F.try_divide(F.count_if(F.col("weather_match")), F.count("weather_match")).cast("double").alias("match_rate"),
    )


def skill_against_persistence(pairs: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Per city and lead time: whether forecasts beat assuming that the temperature at issue time persists.

    ``pairs`` are those of ``verify_forecast_points``.  The persisted
    temperature is the city's last one observed at or before the issue, however
    old; of several documents of that time, the smallest id counts.  Pairs
    without one, without both temperatures or issued at their valid time or
    later are left out.
    """
    observed = (
        current_weather.dropna(subset=["city", "dt", "temp"])
        .groupBy(canonical_city(F.col("city")).alias("city"), F.col("dt").alias("at"))
        .agg(F.min(F.struct("_id", "temp"))["temp"].alias("value"))
    )
    judged = pairs.where("forecast_dt > collection_dt and temp_forecast is not null and temp_actual is not null")
    issues = judged.select("city", F.col("collection_dt").alias("at")).distinct()
    persisted = last_known(issues, observed, "city").select(
        "city", F.col("at").alias("collection_dt"), F.col("value").alias("persisted"))
    errors = judged.join(persisted, ["city", "collection_dt"]).groupBy("city", lead_hours(pairs).alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("temp_absolute_error").alias("forecast_mae"),
        F.avg(F.abs(F.col("persisted") - F.col("temp_actual"))).alias("persistence_mae"),
    )
    return errors.withColumn("mae_ratio", F.col("forecast_mae") / F.nullif("persistence_mae", F.lit(0.0)))


def condition_confusion(pairs: DataFrame) -> DataFrame:
    """Per lead time, how often each forecast condition met each observed condition.

    ``share`` is the fraction of the lead time's pairs with that forecast
    condition; null conditions are their own value.
    """
    lead = lead_hours(pairs).alias("lead_hours")
    counts = pairs.groupBy(lead, "forecast_condition", "observed_condition").agg(F.count(F.lit(1)).alias("pairs"))
    totals = pairs.groupBy(lead_hours(pairs).alias("lead_hours"), "forecast_condition").agg(
        F.count(F.lit(1)).alias("_total"))
    on = (counts["lead_hours"] == totals["lead_hours"]) & counts["forecast_condition"].eqNullSafe(
        totals["forecast_condition"])
    return counts.join(totals, on).select(
        counts["lead_hours"], counts["forecast_condition"], "observed_condition", "pairs",
        (F.col("pairs") / F.col("_total")).alias("share"))


def skill_by_issue_hour(pairs: DataFrame) -> DataFrame:
    """Per city and UTC hour of issue: pairs, mean absolute temperature error and bias."""
    hour = (F.floor(F.col("collection_dt") / 3600) % 24).cast("int")
    return pairs.groupBy("city", hour.alias("issue_hour")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("temp_absolute_error").alias("mae"),
        F.avg("temp_error").alias("bias"),
    )


# Relative rank error of the quantile sketch: 1/accuracy, far inside the 1% allowed.
QUANTILE_ACCURACY = 10000


def forecast_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Per lead time, approximate 50th, 90th and 99th percentile of absolute temperature error."""
    e = F.col("temp_absolute_error")
    q = F.percentile_approx(e, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        pairs.where(e.isNotNull())
        .groupBy(lead_hours(pairs).alias("lead_hours"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("lead_hours", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def forecast_revisions(forecast_history: DataFrame) -> DataFrame:
    """Per city and valid time: how many issues, the first and last issued values and the revision."""
    issued = F.col("mongo_collection_ts").isNotNull()
    ts = F.struct("mongo_collection_ts", "temp")
    return (
        forecast_history.groupBy("city", "forecast_timestamp")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.min(F.when(issued, ts)).alias("first"),
            F.max(F.when(issued, ts)).alias("last"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
        .select(
            "city", "forecast_timestamp", "issues",
            F.col("first.mongo_collection_ts").alias("first_issue"),
            F.col("last.mongo_collection_ts").alias("last_issue"),
            F.col("first.temp").alias("first_temp"),
            F.col("last.temp").alias("last_temp"),
            "min_temp", "max_temp",
            (F.col("last.temp") - F.col("first.temp")).alias("revision"),
        )
    )


def current_forecast_by_valid_time(forecast_history: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """For each city and future valid time, the value of the newest issue made by ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    known = forecast_history.where((F.col("forecast_timestamp") >= at) & (F.col("mongo_collection_ts") <= at))
    best = latest_per_key(known, ("city", "forecast_timestamp"), ("mongo_collection_ts", "raw_id"),
                          ("temp", "humidity", "forecast_weather_main"))
    return best.select("city", "forecast_timestamp", F.col("mongo_collection_ts").alias("issued"), "temp",
                       "humidity", "forecast_weather_main")


# DuckDB statements (brute force over all candidate pairs) at the default run time.
_UNIFIED = "case when lower(city) in ('kaliningrad', 'калининград') then 'Kaliningrad' else city end"

VERIFY_FORECAST_POINTS_SQL = f"""
with f as (select *, {_UNIFIED} as ucity from forecasts where city is not null),
o as (select *, {_UNIFIED} as ucity from current_weather where city is not null and dt is not null),
m as (
  select f._id as forecast_id, o._id as observation_id, f.ucity as city, f.forecast_dt,
         cast(floor(epoch_us(f.collection_dt) / 1000000) as bigint) as collection_dt, o.dt as verification_dt,
         o.temp as temp_actual, f.temp as temp_forecast, f.temp - o.temp as temp_error,
         abs(f.temp - o.temp) as temp_absolute_error,
         o.humidity as humidity_actual, f.humidity as humidity_forecast, f.humidity - o.humidity as humidity_error,
         o.pressure as pressure_actual, f.pressure as pressure_forecast, f.pressure - o.pressure as pressure_error,
         f.weather_main = o.weather_main as weather_match,
         row_number() over (partition by f._id order by o.dt, o._id) as rn
  from f join o on f.ucity = o.ucity and o.dt >= f.forecast_dt and o.dt < f.forecast_dt + 10800
)
select * exclude (rn) from m where rn = 1
"""

CONDITION_CONFUSION_SQL = f"""
with p as (select cast(floor((forecast_dt - collection_dt) / 10800) * 3 as int) as lead_hours,
                  forecast_condition, observed_condition
           from ({VERIFY_FORECAST_POINTS_SQL.replace("as weather_match,", "as weather_match, "
                                                      "f.weather_main as forecast_condition, "
                                                      "o.weather_main as observed_condition,")}))
select lead_hours, forecast_condition, observed_condition, count(*) as pairs,
       count(*) / sum(count(*)) over (partition by lead_hours, forecast_condition) as share
from p group by lead_hours, forecast_condition, observed_condition
"""

SKILL_BY_ISSUE_HOUR_SQL = f"""
select city, cast(floor(collection_dt / 3600) % 24 as int) as issue_hour, count(*) as pairs,
       avg(temp_absolute_error) as mae, avg(temp_error) as bias
from ({VERIFY_FORECAST_POINTS_SQL}) group by all
"""

ACCURACY_BY_LEAD_TIME_SQL = f"""
select city, cast(floor((forecast_dt - collection_dt) / 10800) * 3 as int) as lead_hours,
       count(*) as pairs, avg(temp_absolute_error) as mae, avg(temp_error) as bias,
       case when count(weather_match) > 0
            then count(*) filter (where weather_match) / count(weather_match) end as match_rate
from ({VERIFY_FORECAST_POINTS_SQL}) group by all
"""


def _current_forecast_sql() -> str:
    from skyfold.operators.history import FORECAST_HISTORY_SQL
    from skyfold.runtime import WAREHOUSE_AS_OF_SQL as AS_OF

    return f"""
select city, forecast_timestamp, mongo_collection_ts as issued, temp, humidity, forecast_weather_main
from ({FORECAST_HISTORY_SQL})
where forecast_timestamp >= {AS_OF} and mongo_collection_ts <= {AS_OF}
qualify row_number() over (partition by city, forecast_timestamp
                           order by mongo_collection_ts desc, raw_id desc nulls last) = 1
"""


def _revisions_sql() -> str:
    from skyfold.operators.history import FORECAST_HISTORY_SQL

    return f"""
select city, forecast_timestamp, count(*) as issues,
       min(mongo_collection_ts) as first_issue, max(mongo_collection_ts) as last_issue,
       first(temp order by mongo_collection_ts) filter (where mongo_collection_ts is not null) as first_temp,
       first(temp order by mongo_collection_ts desc) filter (where mongo_collection_ts is not null) as last_temp,
       min(temp) as min_temp, max(temp) as max_temp,
       first(temp order by mongo_collection_ts desc) filter (where mongo_collection_ts is not null)
         - first(temp order by mongo_collection_ts) filter (where mongo_collection_ts is not null) as revision
from ({FORECAST_HISTORY_SQL}) group by all
"""


CURRENT_FORECAST_BY_VALID_TIME_SQL = _current_forecast_sql()
FORECAST_REVISIONS_SQL = _revisions_sql()

SKILL_AGAINST_PERSISTENCE_SQL = f"""
with p as (select * from ({VERIFY_FORECAST_POINTS_SQL})
           where forecast_dt > collection_dt and temp_forecast is not null and temp_actual is not null),
o as (select case when lower(city) in ('kaliningrad', 'калининград') then 'Kaliningrad' else city end as city, dt,
             arg_min(temp, _id) as temp
      from current_weather where city is not null and dt is not null and temp is not null group by all)
select p.city, cast(floor((forecast_dt - collection_dt) / 10800) * 3 as int) as lead_hours, count(*) as pairs,
       avg(abs(temp_forecast - temp_actual)) as forecast_mae, avg(abs(o.temp - temp_actual)) as persistence_mae,
       avg(abs(temp_forecast - temp_actual)) / nullif(avg(abs(o.temp - temp_actual)), 0) as mae_ratio
from p asof join o on p.city = o.city and p.collection_dt >= o.dt
group by all
"""
