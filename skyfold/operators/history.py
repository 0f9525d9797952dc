"""Deduplicated histories and their incremental upserts.

The observation history holds one row per ``(city, observation_dt)`` and the
forecast history one per ``(city, forecast_timestamp, mongo_collection_ts)``;
keys match null-safely.  Among rows of one key the last load wins, compared as
``(pg_loaded_at, mongo_collection_ts, raw_id)`` for observations and
``(pg_loaded_at, raw_id)`` for forecasts, nulls lowest.

Deduplication is ``groupBy(key).agg(max(struct(order..., payload...)))``: a
hash aggregate with a map-side partial step, so a hot city does not land in
one task, and no sort or window is needed.

Tables are partitioned by the UTC date of the event time; far-off dates share a few partitions.  An incremental run
reads the target's high-water mark (``max(loaded_at)``), keeps staged rows
strictly above it, reads only the target partitions those rows touch, replaces
matching keys and overwrites just those partitions.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from skyfold.functions.columns import day_label
from skyfold.operators.staging import STAGE_FORECASTS_SQL, STAGE_OBSERVATIONS_SQL, stage_observations
from skyfold.schemas import FORECAST_HISTORY, OBSERVATION_HISTORY
from skyfold.sources import tables

OBS_KEY = ("city", "observation_dt")
FC_KEY = ("city", "forecast_timestamp", "mongo_collection_ts")
OBS_PARTITION = "observation_date"
FC_PARTITION = "forecast_date"
#: Columns that decide between copies loaded at the same time; stored, but not part of the history's rows.
OBS_TIES = ("mongo_collection_ts", "raw_id")
OBS_COLUMNS = ("city", "observation_dt", "temp", "humidity", "weather_main", "loaded_at")
FC_COLUMNS = (
    "raw_id", "city", "country", "forecast_timestamp", "mongo_collection_ts", "temp",
    "humidity", "forecast_weather_main", "loaded_at",
)


def latest_per_key(df: DataFrame, key: tuple[str, ...], order: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """One row per key (nulls equal): the row greatest by ``order`` (nulls lowest).

    Carries ``key + keep`` columns.  Implemented as a max over a struct whose
    leading fields are the ordering columns.
    """
    payload = [c for c in order + keep if c not in key]
    seen = []
    for c in payload:
        if c not in seen:
            seen.append(c)
    best = F.max(F.struct(*[F.col(c) for c in seen])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col("_best")[c].alias(c) for c in seen])


def observation_history(stg_observations: DataFrame, dedupe: bool = True, ties: bool = False) -> DataFrame:
    """The observation history from staged rows: last load wins per (city, observation_dt).

    With ``ties``, rows also carry the columns that decided between copies of one load.
    """
    if dedupe:
        best = latest_per_key(
            stg_observations, OBS_KEY, ("pg_loaded_at", "mongo_collection_ts", "raw_id"),
            ("temp", "humidity", "weather_main"),
        )
    else:
        best = stg_observations
    return best.select(
        "city", "observation_dt", "temp", "humidity", "weather_main",
        F.col("pg_loaded_at").alias("loaded_at"), *(OBS_TIES if ties else ()),
    )


def forecast_history(stg_forecasts: DataFrame, dedupe: bool = True) -> DataFrame:
    """The forecast history: every issue kept, last load wins per (city, valid time, issue time)."""
    if dedupe:
        best = latest_per_key(
            stg_forecasts, FC_KEY, ("pg_loaded_at", "raw_id"),
            ("country", "temp", "humidity", "forecast_weather_main"),
        )
    else:
        best = stg_forecasts
    return best.select(
        "raw_id", "city", "country", "forecast_timestamp", "mongo_collection_ts", "temp",
        "humidity", "forecast_weather_main", F.col("pg_loaded_at").alias("loaded_at"),
    )


def partition_value(ts_col: str) -> Column:
    """The partition label of a row's UTC date (null stays null)."""
    return day_label(F.to_date(F.col(ts_col)))


def after_high_water_mark(staged: DataFrame, mark) -> DataFrame:
    """Staged rows loaded strictly after ``mark``; everything when the mark is null."""
    if mark is None:
        return staged
    return staged.where(F.col("pg_loaded_at") > F.lit(mark))


def read_partitions(table: DataFrame, part_col: str, labels: list) -> DataFrame:
    """Rows of the given partition labels only; the filter prunes the scan to those folders."""
    keep = F.col(part_col).isin([v for v in labels if v is not None])
    if None in labels:
        keep = keep | F.col(part_col).isNull()
    return table.where(keep)


OBS_STORED = T.StructType(OBSERVATION_HISTORY.fields + [
    T.StructField("mongo_collection_ts", T.TimestampType()), T.StructField("raw_id", T.StringType())])


def stored_observations(staged: DataFrame) -> DataFrame:
    """The observation history as its table holds it: with what decides ties, and the partition label."""
    return observation_history(staged, ties=True).withColumn(OBS_PARTITION, partition_value("observation_dt"))


def stored_forecasts(staged: DataFrame) -> DataFrame:
    """The forecast history as its table holds it: with the partition label."""
    return forecast_history(staged).withColumn(FC_PARTITION, partition_value("forecast_timestamp"))


def _upsert(spark: SparkSession, staged: DataFrame, path: str, build, key, order, schema: T.StructType, part_col,
            full_refresh: bool, ordered_loads: bool) -> dict:
    """Shared incremental step; returns counts of what it did.

    Each key keeps its greatest row by ``order``, stored or new, so it doesn't
    matter how often or in which order rows arrive.  With ``ordered_loads``,
    every load is complete when it comes, and rows up to the stored mark are
    skipped unread.
    """
    if full_refresh or not tables.exists(spark, path):
        tables.replace_table(spark, build(staged), path, partition_by=part_col)
        return {"mode": "full", "new_rows": None}
    target = tables.read_table(spark, path, T.StructType(schema.fields + [T.StructField(part_col, T.StringType())]))
    mark = target.agg(F.max("loaded_at")).first()[0] if ordered_loads else None
    new = tables.materialize(spark, build(after_high_water_mark(staged, mark)), "upsert-batch")
    touched = [r[0] for r in new.select(part_col).distinct().collect()]
    if not touched:
        return {"mode": "incremental", "new_rows": 0}
    _merge(spark, read_partitions(target, part_col, touched), new, path, key, order, part_col)
    return {"mode": "incremental", "new_rows": new.count()}


def _merge(spark: SparkSession, target: DataFrame, new: DataFrame, path: str, key, order, part_col: str) -> None:
    """Replace the partitions in ``target`` by their rows merged with the new ones.

    Only whole partitions are replaced, and only after all rows were read and written anew.
    """
    both = target.unionByName(new)
    rest = tuple(c for c in both.columns if c not in key + order)
    tables.overwrite_partitions(latest_per_key(both, key, order, rest).select(*both.columns), path, part_col)


def upsert_observations(spark: SparkSession, stg_observations: DataFrame, path: str,
                        full_refresh: bool = False, ordered_loads: bool = True) -> dict:
    """Bring the observation history table at ``path`` up to date with staged rows."""
    return _upsert(spark, stg_observations, path, stored_observations, OBS_KEY, ("loaded_at", *OBS_TIES), OBS_STORED,
                   OBS_PARTITION, full_refresh, ordered_loads)


def upsert_forecasts(spark: SparkSession, stg_forecasts: DataFrame, path: str,
                     full_refresh: bool = False, ordered_loads: bool = True) -> dict:
    """Bring the forecast history table at ``path`` up to date with staged rows."""
    return _upsert(spark, stg_forecasts, path, stored_forecasts, FC_KEY, ("loaded_at", "raw_id"), FORECAST_HISTORY,
                   FC_PARTITION, full_refresh, ordered_loads)


def _read(spark: SparkSession, path: str, schema: T.StructType, part_col: str, since: _dt.date | None,
          labels: list | None) -> DataFrame:
    rows = tables.read_table(spark, path, T.StructType(schema.fields + [T.StructField(part_col, T.StringType())]))
    if since is not None:
        rows = rows.where(F.col(part_col) >= since.isoformat())
    if labels is not None:
        rows = read_partitions(rows, part_col, labels)
    return rows.select(*schema.names)


def read_observation_history(spark: SparkSession, path: str, since: _dt.date | None = None,
                             labels: list | None = None) -> DataFrame:
    """The observation history at ``path``; no rows when nothing was written yet.

    With ``since`` or ``labels``, only the partitions of dates from then on, or
    with these labels, are opened.
    """
    return _read(spark, path, OBSERVATION_HISTORY, OBS_PARTITION, since, labels)


def read_forecast_history(spark: SparkSession, path: str, since: _dt.date | None = None,
                          labels: list | None = None) -> DataFrame:
    """The forecast history at ``path``; the rest as for the observation history."""
    return _read(spark, path, FORECAST_HISTORY, FC_PARTITION, since, labels)


# DuckDB statements of the histories built from the whole raw layer.
OBSERVATION_HISTORY_SQL = f"""
select city, observation_dt, temp, humidity, weather_main, pg_loaded_at as loaded_at
from (
  select *, row_number() over (
    partition by city, observation_dt
    order by pg_loaded_at desc nulls last, mongo_collection_ts desc nulls last, raw_id desc nulls last) as rn
  from ({STAGE_OBSERVATIONS_SQL})
) where rn = 1
"""

FORECAST_HISTORY_SQL = f"""
select raw_id, city, country, forecast_timestamp, mongo_collection_ts, temp, humidity,
       forecast_weather_main, pg_loaded_at as loaded_at
from (
  select *, row_number() over (
    partition by city, forecast_timestamp, mongo_collection_ts
    order by pg_loaded_at desc nulls last, raw_id desc nulls last) as rn
  from ({STAGE_FORECASTS_SQL})
) where rn = 1
"""


def batch_hour(ts_col: str = "pg_loaded_at") -> Column:
    return F.date_trunc("hour", F.col(ts_col))


def replay_report(stg_observations: DataFrame) -> DataFrame:
    """What an hour-by-hour replay of the loads does to the observation history.

    Per load hour: ``new_rows`` staged rows arrive, and the history then holds
    one row per distinct key seen so far, so ``history_rows`` is the running
    count of keys by the hour of their first load.  Computed in aggregates;
    only the per-hour series (one row per load hour) is ordered.
    """
    per_hour = stg_observations.groupBy(batch_hour().alias("batch_hour")).agg(F.count(F.lit(1)).alias("new_rows"))
    first_seen = (
        stg_observations.groupBy(*OBS_KEY).agg(F.min(batch_hour()).alias("batch_hour"))
        .groupBy("batch_hour").agg(F.count(F.lit(1)).alias("added"))
    )
    running = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_hour.join(first_seen, "batch_hour", "left")
        .select("batch_hour", "new_rows",
                F.sum(F.coalesce("added", F.lit(0))).over(running).cast("bigint").alias("history_rows"))
    )


REPLAY_LOG = T.StructType([T.StructField("batch_hour", T.TimestampType()), T.StructField("new_rows", T.LongType()),
                           T.StructField("history_rows", T.LongType())])


def replay_batches(spark: SparkSession, raw_current_weather: DataFrame, history_path: str, log_path: str,
                   max_commits: int | None = None, hours_per_commit: int = 24) -> DataFrame:
    """Replay the raw loads hour by hour into the history table; returns the log, a row for each hour.

    The loads are staged once, by the day on which they came.  ``hours_per_commit``
    hours are merged into the dates that they touch and then appended to the log
    together, since a commit takes far longer than the rows of an hour; 1 commits
    each hour on its own.  A commit opens its own loads and dates only, however
    long the history is.  A restart reads the log and resumes at the first hour
    not in it, and hours that were merged but not logged change nothing the
    second time.  ``max_commits`` stops after that many (a planned pause).
    """
    log = tables.read_table(spark, log_path, REPLAY_LOG)
    waiting = raw_current_weather.join(
        log.select(F.col("batch_hour").alias("done")), F.date_trunc("hour", "loaded_at") == F.col("done"), "left_anti")
    staged = tables.materialize(spark, stage_observations(waiting).withColumn("batch", F.unix_micros(batch_hour())).withColumn(
        OBS_PARTITION, partition_value("observation_dt")).withColumn("load_day", partition_value("pg_loaded_at")), "replay-staged", "load_day")
    # One row for each load hour.
    batches = sorted(staged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set(F.coalesce(OBS_PARTITION, F.lit(""))).alias("labels"),
        F.first("load_day").alias("load_day")).collect())

    stored = T.StructType([*OBS_STORED.fields, T.StructField(OBS_PARTITION, T.StringType())])
    # Keys that each hour adds to the history: those that it is the first to load.
    before = tables.read_table(spark, history_path, stored)
    size = before.count()
    known = before.select(*[F.col(k).alias(f"known_{k}") for k in OBS_KEY])
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in OBS_KEY])
    gained = dict(staged.groupBy(*OBS_KEY).agg(F.min("batch").alias("batch")).join(known, same_key, "left_anti").groupBy("batch").count().collect())
    for start in range(0, len(batches), hours_per_commit)[:max_commits]:
        hours = batches[start:start + hours_per_commit]
        rows = staged.where(F.col("load_day").isin(list({hour.load_day for hour in hours}))
                            & F.col("batch").between(hours[0].batch, hours[-1].batch))
        target = tables.read_partitions(spark, history_path, stored, OBS_PARTITION, {label or None for hour in hours for label in hour.labels})
        new = observation_history(rows.drop(OBS_PARTITION), dedupe=False, ties=True).withColumn(OBS_PARTITION, partition_value("observation_dt"))
        _merge(spark, target, new, history_path, OBS_KEY, ("loaded_at", *OBS_TIES), OBS_PARTITION)
        done = []
        for hour in hours:
            size += gained.get(hour.batch, 0)
            done.append({"batch": hour.batch, "new_rows": hour.rows, "history_rows": size})
        tables.append(spark.createDataFrame(pa.Table.from_pylist(done)).select(
            F.timestamp_micros("batch").alias("batch_hour"), "new_rows", "history_rows").coalesce(1), log_path)
    return tables.read_table(spark, log_path, REPLAY_LOG)
