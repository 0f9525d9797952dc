"""Learn from past forecasts: correct their mean error, and compare stated chances of rain with what came.

The errors known when a forecast was issued are a sum over a window of time.  It
is a running total, to which errors are added and from which old ones are taken
off again.  The total is kept within days and carried from day to day, so no task
sorts all forecasts of a city.  Errors are summed as decimals: adding and taking
off is exact, and past errors of zero leave a forecast as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyfold.functions.columns import canonical_city
from skyfold.operators.verification import VERIFY_FORECAST_POINTS_SQL, WINDOW_SECONDS, lead_hours, valid_times

PAST_DAYS = 30
#: Temperatures beyond this many degrees from zero are faults and teach nothing.
GREATEST_TEMP = 60
WET_CONDITIONS = ("Rain", "Snow", "Drizzle", "Thunderstorm")

_DAY = 86400 * 1_000_000
_EXACT = "decimal(30,15)"


def _total(c: str | Column) -> Column:
    return F.sum(c).cast(_EXACT)


def _known_errors(errors: DataFrame, issues: DataFrame, past_days: int) -> DataFrame:
    """``issues`` with the number (``known``) and sum (``known_total``) of the errors learned in the days up to each.

    ``errors`` has ``at`` and ``error``, ``issues`` has ``issued``, all times in
    microseconds; both have ``city`` and ``lead_hours``.  An error is added when
    it is learned and taken off when it is too old, so what is known is a
    running total of these changes.  Each day starts with the total of the days
    before it.
    """
    group = ["city", "lead_hours"]
    day = F.floor(F.col("moment") / _DAY).alias("day")
    learned = errors.groupBy(*group, "at").agg(F.count("error").alias("n"), _total("error").alias("total"))
    too_old = F.col("at") + past_days * _DAY + 1
    changes = learned.select(*group, F.stack(F.lit(2), "at", "n", "total", too_old, -F.col("n"), -F.col("total")).alias(
        "moment", "n", "total")).select("*", day)
    issues = issues.withColumn("moment", F.col("issued")).select("*", day)

    earlier_days = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        changes.select(*group, "day", "n", "total")
        .unionByName(issues.select(*group, "day", F.lit(0).alias("n"), F.lit(0).cast(_EXACT).alias("total")))
        .groupBy(*group, "day").agg(F.sum("n").alias("n"), _total("total").alias("total"))
    )
    # Without a moment, these come first in their day.
    starts = days.select(*group, "day", F.sum("n").over(earlier_days).alias("n"),
                         F.sum("total").over(earlier_days).cast(_EXACT).alias("total"))
    until = Window.partitionBy(*group, "day").orderBy(F.col("moment").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        issues.unionByName(changes, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
        .withColumns({"known": F.coalesce(F.sum("n").over(until), F.lit(0)), "known_total": F.sum("total").over(until).cast(_EXACT)})
        .where("issued is not null").drop("moment", "day", "n", "total")
    )


def bias_corrected_forecasts(judged: DataFrame, past_days: int = PAST_DAYS) -> DataFrame:
    """Every temperature forecast less the mean error of earlier ones for its city and lead time.

    ``judged`` comes from ``pair_forecasts`` with ``keep_unverified``.  An error
    counts if its observation was collected in the ``past_days`` up to the issue
    of the forecast.  A forecast's own error doesn't count.  Forecasts issued at
    their valid time or later are left out; those without a city or known
    errors stay as they are.
    """
    usual = F.col("temp_forecast").between(-GREATEST_TEMP, GREATEST_TEMP) & F.col("temp_actual").between(
        -GREATEST_TEMP, GREATEST_TEMP)
    rows = judged.select(
        "forecast_id", "city", "forecast_dt", "issued_at", lead_hours(judged).alias("lead_hours"), "temp_forecast",
        F.unix_micros("issued_at").alias("issued"), F.unix_micros("learned_at").alias("at"),
        F.when(usual, F.col("temp_error")).cast(_EXACT).alias("error"),
        (F.col("forecast_dt") > F.col("collection_dt")).alias("ahead"))
    own = F.when(F.col("city").isNotNull() & F.col("at").between(F.col("issued") - past_days * _DAY, F.col("issued")), F.col("error"))
    issued = rows.where("ahead").withColumn("own_error", own).drop("at", "error", "ahead")
    known = _known_errors(rows.dropna(subset=["city", "at", "error"]), issued, past_days)
    total = F.col("known_total") - F.coalesce("own_error", F.lit(0).cast(_EXACT))
    out = known.withColumn("pairs", F.col("known") - F.col("own_error").isNotNull().cast("long")).withColumn(
        "bias", F.when(F.col("pairs") > 0, total.cast("double") / F.col("pairs")))
    return out.select(
        "forecast_id", "city", "forecast_dt", F.col("issued_at").alias("collection_dt"), "lead_hours", "temp_forecast",
        "pairs", "bias", (F.col("temp_forecast") - F.coalesce("bias", F.lit(0.0))).alias("temp_corrected"))


def precipitation_reliability(forecasts: DataFrame, current_weather: DataFrame,
                              window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per lead time and tenth of the stated probability: how often it was wet, and the Brier score.

    It was wet if any observation of the city in the window from the valid time
    on says so.  Forecasts without an observed condition, or with a probability
    outside 0 to 1, are left out.
    """
    stated = forecasts.where(F.col("pop").between(0, 1)).dropna(subset=["city", "forecast_dt"]).select(
        canonical_city(F.col("city")).alias("city"), "forecast_dt", F.unix_seconds("collection_dt").alias("collection_dt"), "pop")
    weather = (
        current_weather.dropna(subset=["city", "dt", "weather_main"])
        .groupBy(canonical_city(F.col("city")).alias("city"), "dt")
        .agg(F.max(F.col("weather_main").isin(*WET_CONDITIONS)).alias("wet"))
        .withColumn("bucket", F.floor(F.col("dt") / window_seconds))
    )
    outcome = (
        valid_times(stated, window_seconds).join(weather, ["city", "bucket"])
        .where((F.col("dt") >= F.col("forecast_dt")) & (F.col("dt") < F.col("forecast_dt") + window_seconds))
        .groupBy("city", "forecast_dt").agg(F.max("wet").cast("double").alias("wet"))
    )
    judged = stated.join(outcome, ["city", "forecast_dt"])
    return judged.groupBy(lead_hours(judged).alias("lead_hours"), F.floor(F.col("pop") * 10).cast("int").alias("pop_tenth")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("pop").alias("mean_pop"), F.avg("wet").alias("wet_share"),
        F.avg(F.pow(F.col("pop") - F.col("wet"), F.lit(2))).alias("brier_score"))


# DuckDB statements that compare every forecast with all past errors, or with all observations.
_CITY = "case when lower(city) in ('kaliningrad', 'калининград') then 'Kaliningrad' else city end"
_LEAD = "cast(floor((forecast_dt - cast(floor(epoch_us(collection_dt) / 1000000) as bigint)) / 10800) * 3 as int)"

BIAS_CORRECTED_FORECASTS_SQL = f"""
with e as (select p.city, cast(floor((p.forecast_dt - p.collection_dt) / 10800) * 3 as int) as lead_hours,
                  p.forecast_id, p.temp_error, o.collected_ts
           from ({VERIFY_FORECAST_POINTS_SQL}) p join current_weather o on o._id = p.observation_id
           where p.temp_forecast between -60 and 60 and p.temp_actual between -60 and 60),
f as (select _id, {_CITY} as city, forecast_dt, collection_dt, {_LEAD} as lead_hours, temp from forecasts
      where forecast_dt > epoch_us(collection_dt) / 1000000)
select f._id as forecast_id, f.city, f.forecast_dt, timezone('UTC', f.collection_dt) as collection_dt, f.lead_hours,
       f.temp as temp_forecast, count(e.temp_error) as pairs, avg(e.temp_error) as bias,
       f.temp - coalesce(avg(e.temp_error), 0) as temp_corrected
from f left join e on e.city = f.city and e.lead_hours = f.lead_hours and e.forecast_id <> f._id
     and e.collected_ts >= f.collection_dt - interval 30 day and e.collected_ts <= f.collection_dt
group by f._id, f.city, f.forecast_dt, f.collection_dt, f.lead_hours, f.temp
"""

PRECIPITATION_RELIABILITY_SQL = f"""
with o as (select {_CITY} as city, dt, weather_main from current_weather where weather_main is not null),
f as (select _id, {_CITY} as city, forecast_dt, {_LEAD} as lead_hours, pop from forecasts where pop between 0 and 1),
j as (select f._id, f.lead_hours, f.pop,
             max(case when o.weather_main in ('Rain', 'Snow', 'Drizzle', 'Thunderstorm') then 1 else 0 end) as wet
      from f join o on o.city = f.city and o.dt >= f.forecast_dt and o.dt < f.forecast_dt + 10800 group by all)
select lead_hours, cast(floor(pop * 10) as int) as pop_tenth, count(*) as forecasts, avg(pop) as mean_pop,
       avg(wet) as wet_share, avg((pop - wet) * (pop - wet)) as brier_score
from j group by all
"""
