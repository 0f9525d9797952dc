"""Bring in landing documents that the hourly load missed, however old they are."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from skyfold.operators import history, marts, staging
from skyfold.operators.history import FORECAST_HISTORY_SQL, OBSERVATION_HISTORY_SQL
from skyfold.plans.inputs import Inputs
from skyfold.plans.runs import ACCURACY, DAILY_STATS, FC_HISTORY, OBS_HISTORY, refresh_marts, seed_warehouse
from skyfold.runtime import LANDING_AS_OF_SQL, WAREHOUSE_AS_OF_SQL
from skyfold.schemas import RAW
from skyfold.session import new_run_dir
from skyfold.sources import tables
from skyfold.sources.landing import raw_envelope

PLANS = "_backfills"
_STATE = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("city", T.StringType()), T.StructField("observations", T.LongType()),
    T.StructField("avg_temp", T.DoubleType()), T.StructField("forecasts", T.LongType())])


def _missed(spark: SparkSession, docs: DataFrame, at: str, target: str, as_of: _dt.datetime, first_day: _dt.date | None,
            last_day: _dt.date | None) -> DataFrame:
    """Envelopes of the documents collected on these days whose id the raw table doesn't hold."""
    if first_day is not None:
        docs = docs.where(F.to_date(at) >= F.lit(first_day))
    if last_day is not None:
        docs = docs.where(F.to_date(at) <= F.lit(last_day))
    # The few missed ones are found first; only they are written as JSON.
    held = tables.read_table(spark, target, RAW).select("id")
    missed = docs.join(held, F.col("_id").cast("string") == F.col("id"), "left_anti")
    return raw_envelope(missed.dropDuplicates(["_id"]), as_of)


def _labels(days: DataFrame, day: str) -> list:
    """Partition labels of the dates, one for each date at most."""
    return [r[0] for r in days.select(history.day_label(F.col(day))).distinct().collect()]


def _state(spark: SparkSession, wh: str, affected: DataFrame, labels: list) -> DataFrame:
    """What both histories hold for each affected day and city; only partitions with these labels are opened."""
    obs = history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}", labels=labels).groupBy(
        marts.day_of("observation_dt").alias("day"), "city").agg(
        F.count(F.lit(1)).alias("observations"), marts.mean_of("temp").alias("avg_temp"), F.lit(0).alias("forecasts"))
    fc = history.read_forecast_history(spark, f"{wh}/{FC_HISTORY}", labels=labels).groupBy(
        marts.day_of("forecast_timestamp").alias("day"), "city").agg(
        F.lit(0).alias("observations"), F.lit(None).cast("double").alias("avg_temp"), F.count(F.lit(1)).alias("forecasts"))
    nothing = affected.select("day", "city", F.lit(0).alias("observations"), F.lit(None).cast("double").alias("avg_temp"), F.lit(0).alias("forecasts"))
    both = obs.unionByName(fc).alias("s").join(affected.alias("a"), F.col("s.day").eqNullSafe(F.col("a.day")) & F.col("s.city").eqNullSafe(F.col("a.city")), "left_semi")
    return both.unionByName(nothing).groupBy("day", "city").agg(
        F.sum("observations").alias("observations"), F.max("avg_temp").alias("avg_temp"), F.sum("forecasts").alias("forecasts"))


def backfill_late_documents(spark: SparkSession, wh: str, current_weather: DataFrame, forecasts: DataFrame, as_of: _dt.datetime,
                            first_day: _dt.date | None = None, last_day: _dt.date | None = None) -> DataFrame:
    """Load missed landing documents into the warehouse ``wh`` and report what changed per day and city.

    Takes documents collected from ``first_day`` to ``last_day`` (all by
    default) that the raw tables don't hold.  ``as_of`` is their load time and
    must be later than every earlier load.  Histories and daily statistics are
    brought up to date for exactly the dates on which these documents fall, and
    an accuracy snapshot is appended.

    The documents and the state before are written down first, and the raw
    tables take the documents last.  A run that stopped is continued by the next
    one with the same ``as_of``; after a finished one there is nothing to do,
    and the report has no rows.
    """
    plan = f"{wh}/{PLANS}/{int(as_of.timestamp() * 1_000_000)}"
    targets = {"raw_current_weather": (current_weather, "collected_ts"), "raw_forecasts": (forecasts, "collection_dt")}
    begun = tables.complete(spark, f"{plan}/before")
    if not begun:  # nothing was changed yet
        for name, (docs, at) in targets.items():
            _missed(spark, docs, at, f"{wh}/{name}", as_of, first_day, last_day).write.mode("overwrite").parquet(f"{plan}/{name}")
    missed = {name: spark.read.schema(RAW).parquet(f"{plan}/{name}") for name in targets}
    waiting = missed
    if begun:  # the raw tables may hold some of them by now
        waiting = {name: tables.materialize(spark, rows.join(tables.read_table(spark, f"{wh}/{name}", RAW).select("id"), "id", "left_anti").select(
            *RAW.names), "backfill-envelopes") for name, rows in missed.items()}
    report = ["day", "city", *[f"{c}_{when}" for c in ("observations", "avg_temp", "forecasts") for when in ("before", "after")]]
    if all(rows.isEmpty() for rows in waiting.values()):
        return spark.createDataFrame([], "day date, city string, observations_before long, observations_after long, "
                                         "avg_temp_before double, avg_temp_after double, forecasts_before long, forecasts_after long")

    obs = tables.materialize(spark, staging.stage_observations(missed["raw_current_weather"]), "backfill-observations")
    fc = tables.materialize(spark, staging.stage_forecasts(missed["raw_forecasts"]), "backfill-forecasts")
    observed = obs.select(marts.day_of("observation_dt").alias("day"), "city").distinct()
    affected = tables.materialize(
        spark, observed.union(fc.select(marts.day_of("forecast_timestamp").alias("day"), "city")).distinct(), "backfill-days")
    labels = _labels(affected, "day")
    if not begun:
        _state(spark, wh, affected, labels).write.mode("overwrite").parquet(f"{plan}/before")

    history.upsert_observations(spark, obs, f"{wh}/{OBS_HISTORY}", ordered_loads=False)
    history.upsert_forecasts(spark, fc, f"{wh}/{FC_HISTORY}", ordered_loads=False)
    changed = history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}", labels=_labels(observed, "day"))
    stats = marts.daily_stats(changed, as_of)
    marts.replace_days(spark, stats.join(observed.select(F.col("day").alias("changed")).distinct(),
                                         F.col("stat_date").eqNullSafe(F.col("changed")), "left_semi"), f"{wh}/{DAILY_STATS}")
    since = marts.day_start(as_of, marts.ACCURACY_LOOKBACK_DAYS).date()
    marts.append_accuracy(spark, history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}", since),
                          history.read_forecast_history(spark, f"{wh}/{FC_HISTORY}", since), f"{wh}/{ACCURACY}", as_of)

    before = spark.read.schema(_STATE).parquet(f"{plan}/before").alias("b")
    after = _state(spark, wh, affected, labels).alias("n")
    same = F.col("b.day").eqNullSafe(F.col("n.day")) & F.col("b.city").eqNullSafe(F.col("n.city"))
    changes = tables.materialize(spark, before.join(after, same).select(
        "n.day", "n.city", *[F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in ("observations", "avg_temp", "forecasts")
                             for side, when in (("b", "before"), ("n", "after"))]).select(*report), "backfill-report")
    for name, rows in waiting.items():
        tables.append(rows, f"{wh}/{name}")
    return changes


def run_backfill_late_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a warehouse from the raw tables, then load every landing document that they miss, a second after the latest data."""
    i = Inputs(spark, base_dir)
    wh = new_run_dir(spark, "warehouse")
    seed_warehouse(i, wh)
    history.upsert_observations(spark, i.stg_observations, f"{wh}/{OBS_HISTORY}")
    history.upsert_forecasts(spark, i.stg_forecasts, f"{wh}/{FC_HISTORY}")
    refresh_marts(spark, wh, i.warehouse_as_of)
    as_of = max(i.warehouse_as_of, i.landing_as_of) + _dt.timedelta(seconds=1)
    return backfill_late_documents(spark, wh, i.current_weather, i.forecasts, as_of)


def _statement() -> str:
    as_of = f"(greatest({WAREHOUSE_AS_OF_SQL}, {LANDING_AS_OF_SQL}) + interval 1 second)"

    def late(landing: str, raw: str, fields: str) -> str:
        return f"""(select _id as id, cast(to_json({{{fields}}}) as varchar) as doc, {as_of} at time zone 'UTC' as loaded_at
                    from {landing} where _id not in (select id from {raw}))"""

    late_obs = late("current_weather", "raw_current_weather", "'city': city, 'dt': dt, 'temp': temp, 'humidity': humidity, 'weather_main': weather_main, "
                    "'collected_ts': strftime(timezone('UTC', collected_ts), '%Y-%m-%d %H:%M:%S.%f')")
    late_fc = late("forecasts", "raw_forecasts", "'city': city, 'forecast_dt': forecast_dt, 'temp': temp, "
                   "'collection_dt': strftime(timezone('UTC', collection_dt), '%Y-%m-%d %H:%M:%S.%f')")

    def staged(statement: str, raw: str, rows: str) -> str:
        return statement.replace(f"from {raw}", f"from {rows} as {raw}")

    def states(obs: str, fc: str) -> str:
        return f"""select day, city, sum(o)::bigint as observations, max(t) as avg_temp, sum(f)::bigint as forecasts from (
            select cast(observation_dt as date) as day, city, count(*) as o, cast(sum(temp) as double) / count(temp) as t, 0 as f from ({obs}) group by all
            union all select cast(forecast_timestamp as date), city, 0, null, count(*) from ({fc}) group by all) group by all"""

    obs_after = staged(OBSERVATION_HISTORY_SQL, "raw_current_weather", f"(select * from raw_current_weather union all {late_obs})")
    fc_after = staged(FORECAST_HISTORY_SQL, "raw_forecasts", f"(select * from raw_forecasts union all {late_fc})")
    new_obs, new_fc = staged(OBSERVATION_HISTORY_SQL, "raw_current_weather", late_obs), staged(FORECAST_HISTORY_SQL, "raw_forecasts", late_fc)
    return f"""
with before as ({states(OBSERVATION_HISTORY_SQL, FORECAST_HISTORY_SQL)}),
after as ({states(obs_after, fc_after)}),
affected as (select cast(observation_dt as date) as day, city from ({new_obs}) union select cast(forecast_timestamp as date), city from ({new_fc}))
select a.day, a.city, coalesce(b.observations, 0) as observations_before, n.observations as observations_after,
       b.avg_temp as avg_temp_before, n.avg_temp as avg_temp_after,
       coalesce(b.forecasts, 0) as forecasts_before, n.forecasts as forecasts_after
from affected a join after n on n.day is not distinct from a.day and n.city is not distinct from a.city
left join before b on b.day is not distinct from a.day and b.city is not distinct from a.city
"""


#: DuckDB statement of the report over the given tables.
BACKFILL_LATE_DOCUMENTS_SQL = _statement()
