"""Warehouse runs that write tables: incremental refreshes, full rebuilds and hourly runs.

Every run takes an explicit ``as_of``.  Steps run strictly in order, each one
a set of Spark jobs that finish before the next step reads their tables.
Runs record finished steps in a small run log inside the warehouse folder, so
a rerun of the same hour skips what is done and a stopped run resumes at the
first unfinished step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from skyfold.operators import history, marts, quality, staging
from skyfold.plans.inputs import Inputs
from skyfold.functions.columns import day_start
from skyfold.schemas import (
    CURRENT_WEATHER, DAILY_STATS as DAILY_STATS_SCHEMA, FORECAST_ACCURACY, FORECASTS, RAW, STG_FORECASTS, STG_OBSERVATIONS)
from skyfold.runtime import payloads_as_of
from skyfold.session import new_run_dir
from skyfold.sources import tables

OBS_HISTORY = "ods_weather_history"
FC_HISTORY = "ods_forecast_history"
DAILY_STATS = "dm_daily_stats"
ACCURACY = "dm_forecast_accuracy"
REPORT = "quality_report"
RUN_LOG = "_run_log"

_RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("as_of", T.TimestampType()),
    T.StructField("step", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])


def _finished(spark: SparkSession, wh: str, job: str, as_of: _dt.datetime) -> dict[str, int]:
    rows = (tables.read_table(spark, f"{wh}/{RUN_LOG}", _RUN_LOG_SCHEMA)
            .where((F.col("job") == job) & (F.col("as_of") == F.lit(as_of).cast("timestamp"))).collect())
    return {r.step: r.rows_written for r in rows}


def _mark_finished(spark: SparkSession, wh: str, job: str, as_of: _dt.datetime, step: str, n: int) -> None:
    now = _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame([(job, as_of, step, int(n), now)], _RUN_LOG_SCHEMA).write.mode("append").parquet(
        f"{wh}/{RUN_LOG}")


def _raw(spark: SparkSession, wh: str, name: str) -> DataFrame:
    return tables.read_table(spark, f"{wh}/{name}", RAW)


def _staged(spark: SparkSession, raw: DataFrame, path: str, stage, schema: T.StructType, full_refresh: bool) -> DataFrame:
    """The staged table at ``path``, after parsing the raw rows loaded since it was last brought up to date."""
    if not full_refresh and tables.exists(spark, path):
        mark = tables.read_table(spark, path, schema).agg(F.max(F.unix_micros("pg_loaded_at"))).first()[0]
        tables.append(stage(raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))), path)
    else:
        tables.replace_table(spark, stage(raw), path)
    return tables.read_table(spark, path, schema)


def stage_warehouse(spark: SparkSession, wh: str, full_refresh: bool = False, raw_current_weather: DataFrame | None = None,
                    raw_forecasts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both staged tables of a warehouse, brought up to date with its raw tables or with the given ones."""
    obs = _raw(spark, wh, "raw_current_weather") if raw_current_weather is None else raw_current_weather
    fc = _raw(spark, wh, "raw_forecasts") if raw_forecasts is None else raw_forecasts
    return (_staged(spark, obs, f"{wh}/stg_current_weather", staging.stage_observations, STG_OBSERVATIONS, full_refresh),
            _staged(spark, fc, f"{wh}/stg_forecasts", staging.stage_forecasts, STG_FORECASTS, full_refresh))


def transform(spark: SparkSession, wh: str, as_of: _dt.datetime, full_refresh: bool = False,
              raw_current_weather: DataFrame | None = None, raw_forecasts: DataFrame | None = None) -> DataFrame:
    """Stage, upsert both histories, refresh both marts, run the checks and write the report.

    Reads ``raw_current_weather`` and ``raw_forecasts`` from the warehouse folder
    ``wh``, unless they are given.  Only rows loaded since the last run are
    parsed, and the marts open only the dates that they look back on.  A failing
    check never undoes written tables.  Returns the report.
    """
    stg_obs, stg_fc = stage_warehouse(spark, wh, full_refresh, raw_current_weather, raw_forecasts)
    history.upsert_observations(spark, stg_obs, f"{wh}/{OBS_HISTORY}", full_refresh)
    history.upsert_forecasts(spark, stg_fc, f"{wh}/{FC_HISTORY}", full_refresh)
    refresh_marts(spark, wh, as_of, full_refresh)
    models = quality.Models(
        stg_current_weather=stg_obs, stg_forecasts=stg_fc,
        ods_weather_history=history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}"),
        ods_forecast_history=history.read_forecast_history(spark, f"{wh}/{FC_HISTORY}"),
        dm_daily_stats=tables.read_table(spark, f"{wh}/{DAILY_STATS}", DAILY_STATS_SCHEMA),
        dm_forecast_accuracy=tables.read_table(spark, f"{wh}/{ACCURACY}", FORECAST_ACCURACY).where(
            F.col("calculated_at") == F.lit(as_of).cast("timestamp")),
    )
    # A repeated run replaces its own report.
    report = quality.quality_report(models).withColumn("run_micros", F.unix_micros(F.lit(as_of).cast("timestamp")).cast("string"))
    report = tables.materialize(spark, report, "quality-report")
    tables.overwrite_partitions(report, f"{wh}/{REPORT}", "run_micros")
    return report.drop("run_micros")


def refresh_marts(spark: SparkSession, wh: str, as_of: _dt.datetime, full_refresh: bool = False) -> None:
    """Refresh the daily statistics and append an accuracy snapshot, from the histories of the warehouse."""
    def since(days: int) -> _dt.date:
        return day_start(as_of, days).date()

    whole = full_refresh or not tables.exists(spark, f"{wh}/{DAILY_STATS}")
    obs = history.read_observation_history(
        spark, f"{wh}/{OBS_HISTORY}", None if whole else since(marts.DAILY_STATS_LOOKBACK_DAYS))
    marts.refresh_daily_stats(spark, obs, f"{wh}/{DAILY_STATS}", as_of, full_refresh=full_refresh)
    lookback = since(marts.ACCURACY_LOOKBACK_DAYS)
    marts.append_accuracy(spark, history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}", lookback),
                          history.read_forecast_history(spark, f"{wh}/{FC_HISTORY}", lookback), f"{wh}/{ACCURACY}", as_of)


def seed_warehouse(i: Inputs, wh: str, names=("raw_current_weather", "raw_forecasts")) -> None:
    """Copy given tables into a writable warehouse folder."""
    for name in names:
        i.table(name).write.mode("overwrite").parquet(f"{wh}/{name}")


def run_transform_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly transformation at the latest load time, starting from an empty warehouse."""
    i = Inputs(spark, base_dir)
    return transform(spark, new_run_dir(spark, "warehouse"), i.warehouse_as_of,
                     raw_current_weather=i.raw_current_weather, raw_forecasts=i.raw_forecasts)


def full_refresh(spark: SparkSession, wh: str, as_of: _dt.datetime, raw_current_weather: DataFrame | None = None,
                 raw_forecasts: DataFrame | None = None) -> DataFrame:
    """Rebuild both histories and both marts from the whole raw layer.

    All four tables are built beside the old ones and published in one step, so
    readers see either the old set or the new one, wherever a run stops.
    Returns row counts.
    """
    stg_obs, stg_fc = stage_warehouse(spark, wh, True, raw_current_weather, raw_forecasts)
    built = {}

    def build(rows: DataFrame, name: str, partition_by: str) -> DataFrame:
        built[name] = tables.build_table(rows, f"{wh}/{name}", partition_by)
        return spark.read.schema(rows.schema).parquet(f"{wh}/{built[name]}")

    obs = build(history.stored_observations(stg_obs), OBS_HISTORY, history.OBS_PARTITION)
    fc = build(history.stored_forecasts(stg_fc), FC_HISTORY, history.FC_PARTITION)
    made = [obs, fc, build(marts.stored_daily_stats(marts.daily_stats(obs, as_of)), DAILY_STATS, "stat_day"),
            build(marts.stored_accuracy(marts.forecast_accuracy(obs, fc, as_of)), ACCURACY, "accuracy_day")]
    tables.publish(spark, wh, built)
    return spark.createDataFrame([(name, rows.count()) for name, rows in zip(built, made)], "table_name string, row_count long")


def run_full_refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild of histories and marts at the latest load time."""
    i = Inputs(spark, base_dir)
    return full_refresh(spark, new_run_dir(spark, "warehouse"), i.warehouse_as_of, i.raw_current_weather, i.raw_forecasts)


def _default_cut(as_of: _dt.datetime) -> _dt.datetime:
    return as_of - _dt.timedelta(days=1)


def refresh_history_with_cut(spark: SparkSession, i: Inputs, cut: _dt.datetime, forecasts: bool) -> DataFrame:
    """Build a history from raw rows loaded at or before ``cut``, then upsert every later load."""
    wh = new_run_dir(spark, "warehouse")
    if forecasts:
        stg = staging.stage_forecasts(i.raw_forecasts)
        path, upsert, read = f"{wh}/{FC_HISTORY}", history.upsert_forecasts, history.read_forecast_history
        staged_first = staging.stage_forecasts(i.raw_forecasts.where(F.col("loaded_at") <= F.lit(cut)))
    else:
        stg = staging.stage_observations(i.raw_current_weather)
        path, upsert, read = f"{wh}/{OBS_HISTORY}", history.upsert_observations, history.read_observation_history
        staged_first = staging.stage_observations(i.raw_current_weather.where(F.col("loaded_at") <= F.lit(cut)))
    upsert(spark, staged_first, path)
    upsert(spark, stg, path)
    return read(spark, path)


def run_refresh_observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation history after a build up to one day before the latest load and an incremental upsert."""
    i = Inputs(spark, base_dir)
    return refresh_history_with_cut(spark, i, _default_cut(i.warehouse_as_of), forecasts=False)


def run_refresh_forecast_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast history after a build up to one day before the latest load and an incremental upsert."""
    i = Inputs(spark, base_dir)
    return refresh_history_with_cut(spark, i, _default_cut(i.warehouse_as_of), forecasts=True)


def run_refresh_daily_stats_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart built from loads up to a day before the latest load, then refreshed at the latest load."""
    i = Inputs(spark, base_dir)
    as_of = i.warehouse_as_of
    cut = _default_cut(as_of)
    wh = new_run_dir(spark, "warehouse")
    path = f"{wh}/{DAILY_STATS}"
    old_history = history.observation_history(
        staging.stage_observations(i.raw_current_weather.where(F.col("loaded_at") <= F.lit(cut))))
    marts.refresh_daily_stats(spark, old_history, path, cut)
    marts.refresh_daily_stats(spark, i.observation_history, path, as_of)
    return tables.read_table(spark, path, DAILY_STATS_SCHEMA)


def default_snapshot_runs(as_of: _dt.datetime) -> list[_dt.datetime]:
    """Run times of the snapshot example: two days apart, then a repeat of the last."""
    return [as_of - _dt.timedelta(days=2), as_of, as_of]


def accuracy_log(spark: SparkSession, i: Inputs, runs: list[_dt.datetime]) -> str:
    wh = new_run_dir(spark, "warehouse")
    path = f"{wh}/{ACCURACY}"
    for as_of in runs:
        marts.append_accuracy(spark, i.observation_history, i.forecast_history, path, as_of)
    return path


def run_append_accuracy_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accuracy log after runs two days before the latest load, at it, and at it again."""
    i = Inputs(spark, base_dir)
    path = accuracy_log(spark, i, default_snapshot_runs(i.warehouse_as_of))
    return tables.read_table(spark, path, FORECAST_ACCURACY)


def run_latest_accuracy_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest row per city and day of that accuracy log."""
    i = Inputs(spark, base_dir)
    path = accuracy_log(spark, i, default_snapshot_runs(i.warehouse_as_of))
    return marts.latest_accuracy(tables.read_table(spark, path, FORECAST_ACCURACY))


def run_replay_history_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the raw observation loads hour by hour into a new history; returns the log of its batches."""
    i = Inputs(spark, base_dir)
    run = new_run_dir(spark, "replay")
    return history.replay_batches(spark, i.raw_current_weather, f"{run}/{OBS_HISTORY}", f"{run}/replay_log")


HOURLY_STEPS = ("ingest", "load", "transform")


def hourly_collection_run(spark: SparkSession, wh: str, api_payloads: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Ingest the hour's responses, load the extract window into raw, then transform and check.

    ``wh`` holds the landing tables (``current_weather``, ``forecasts``) and the
    raw tables.  Steps run strictly in order and each is recorded when it
    finishes; a rerun for the same ``as_of`` skips finished steps, so it writes
    nothing new, and a stopped run resumes at the first unfinished step.
    Returns ``(step, rows_written)`` for the three steps.
    """
    from skyfold.plans.collection import ingest, load_raw_documents

    job = "hourly_collection_run"
    done = _finished(spark, wh, job, as_of)
    if "ingest" not in done:
        hour = api_payloads.where((F.col("requested_at") > F.lit(as_of - _dt.timedelta(hours=1)))
                                  & (F.col("requested_at") <= F.lit(as_of)))
        _, landed = ingest(spark, hour, wh, f"{wh}/quarantine")
        _mark_finished(spark, wh, job, as_of, "ingest", landed)
    if "load" not in done:
        cw = tables.read_table(spark, f"{wh}/current_weather", CURRENT_WEATHER)
        fc = tables.read_table(spark, f"{wh}/forecasts", FORECASTS)
        loaded = load_raw_documents(spark, cw, fc, wh, as_of).agg(F.sum("inserted")).first()[0]
        _mark_finished(spark, wh, job, as_of, "load", loaded or 0)
    if "transform" not in done:
        report = transform(spark, wh, as_of)
        _mark_finished(spark, wh, job, as_of, "transform", report.where(F.col("status") == "fail").count())
    log = spark.read.schema(_RUN_LOG_SCHEMA).parquet(f"{wh}/{RUN_LOG}")
    return (log.where((F.col("job") == job) & (F.col("as_of") == F.lit(as_of).cast("timestamp")))
            .select("step", "rows_written"))


def run_hourly_collection_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One hourly run at the latest request time over copies of the landing and raw tables."""
    i = Inputs(spark, base_dir)
    as_of = payloads_as_of(i.api_payloads)
    wh = new_run_dir(spark, "warehouse")
    seed_warehouse(i, wh, ("current_weather", "forecasts", "raw_current_weather", "raw_forecasts"))
    return tables.materialize(spark, hourly_collection_run(spark, wh, i.api_payloads, as_of), "hourly-run")


# DuckDB statements of the runs' results at the default run time.
def _statements() -> dict[str, str]:
    from skyfold.operators.history import FORECAST_HISTORY_SQL, OBSERVATION_HISTORY_SQL
    from skyfold.operators.marts import DAILY_STATS_SQL, FORECAST_ACCURACY_SQL
    from skyfold.operators.quality import QUALITY_REPORT_SQL
    from skyfold.operators.staging import STAGE_OBSERVATIONS_SQL
    from skyfold.runtime import WAREHOUSE_AS_OF_SQL as AS_OF

    cut = f"({AS_OF} - interval 1 day)"
    assert OBSERVATION_HISTORY_SQL.count("from raw_current_weather") == 1
    old_history = OBSERVATION_HISTORY_SQL.replace(
        "from raw_current_weather",
        f"from (select * from raw_current_weather where timezone('UTC', loaded_at) <= {cut}) as raw_current_weather")
    stats = """
      select cast(observation_dt as date) as stat_date, city,
             cast(sum(temp) as double) / count(temp) as avg_temp, min(temp) as min_temp, max(temp) as max_temp,
             count(*) as records_count, {stamp} as dbt_updated_at
      from ({history}) {where} group by all"""
    new = stats.format(stamp=AS_OF, history=OBSERVATION_HISTORY_SQL,
                       where=f"where observation_dt >= cast(cast({AS_OF} as date) - interval 3 day as timestamp)")
    old = stats.format(stamp=cut, history=old_history, where="")
    refresh_mart = f"""
      with new as ({new}), old as ({old})
      select * from new
      union all
      select * from old o where not exists (select 1 from new n where n.stat_date is not distinct from o.stat_date)"""
    first_run = FORECAST_ACCURACY_SQL.replace(AS_OF, f"({AS_OF} - interval 2 day)")
    snapshot = f"""
      select * from ({first_run})
      union all
      select * from ({FORECAST_ACCURACY_SQL}) where accuracy_date >= cast({AS_OF} as date) - interval 7 day"""
    latest = f"""
      select * from ({snapshot})
      qualify calculated_at = max(calculated_at) over (partition by accuracy_date, city)"""
    counts = f"""
      select 'ods_weather_history' as table_name, count(*) as row_count from ({OBSERVATION_HISTORY_SQL})
      union all select 'ods_forecast_history', count(*) from ({FORECAST_HISTORY_SQL})
      union all select 'dm_daily_stats', count(*) from ({DAILY_STATS_SQL})
      union all select 'dm_forecast_accuracy', count(*) from ({FORECAST_ACCURACY_SQL})"""
    replay = f"""
      with s as ({STAGE_OBSERVATIONS_SQL}),
      per as (select date_trunc('hour', pg_loaded_at) as h, count(*) as n from s group by all),
      firsts as (select min(date_trunc('hour', pg_loaded_at)) as h from s group by city, observation_dt),
      added as (select h, count(*) as a from firsts group by all)
      select per.h as batch_hour, per.n as new_rows,
             cast(sum(coalesce(added.a, 0)) over (order by per.h) as bigint) as history_rows
      from per left join added using (h)"""
    return {
        "refresh_observation_history": OBSERVATION_HISTORY_SQL,
        "refresh_forecast_history": FORECAST_HISTORY_SQL,
        "refresh_daily_stats_mart": refresh_mart,
        "append_accuracy_snapshot": snapshot,
        "latest_accuracy_view": latest,
        "full_refresh_warehouse": counts,
        "transform_run": QUALITY_REPORT_SQL,
        "replay_history_by_batch": replay,
    }


_S = _statements()
REFRESH_OBSERVATION_HISTORY_SQL = _S["refresh_observation_history"]
REFRESH_FORECAST_HISTORY_SQL = _S["refresh_forecast_history"]
REFRESH_DAILY_STATS_MART_SQL = _S["refresh_daily_stats_mart"]
APPEND_ACCURACY_SNAPSHOT_SQL = _S["append_accuracy_snapshot"]
LATEST_ACCURACY_VIEW_SQL = _S["latest_accuracy_view"]
FULL_REFRESH_WAREHOUSE_SQL = _S["full_refresh_warehouse"]
TRANSFORM_RUN_SQL = _S["transform_run"]
REPLAY_HISTORY_BY_BATCH_SQL = _S["replay_history_by_batch"]
