"""Daily statistics per city from a stream of staged observations, in windows that close.

Observations come in loads, one per hour of ``pg_loaded_at``.  The watermark
before a load is the greatest observation time of the earlier loads minus the
allowed lateness (3 days).  Times later than their own load are misread and don't
move it.  A day closes when the midnight that ends it is at or before the
watermark; rows of closed days are dropped, and all others count.

Whether a row is late depends only on its day and its load.  So a micro-batch is
first summed by load, day and city in one pass, and everything after that works on
these sums, however many loads the micro-batch holds.  They are added to the open
windows of the micro-batch before.  A window that closes is written once and never
read again by the stream, so its state is as large as the days still open.

A micro-batch reads only what earlier ones left and writes under its own number.
When it is repeated after a failure, it writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from skyfold.operators.staging import STAGE_OBSERVATIONS_SQL
from skyfold.sources import tables
from skyfold.streaming.files import run_available

LATENESS_DAYS = 3
_WINDOWS = ("stat_date date, city string, temp_sum decimal(38,6), temp_count bigint, min_temp decimal(18,6), "
            "max_temp decimal(18,6), records_count bigint")
_CLOCK = "load_hour timestamp, newest timestamp"


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Partial statistics added up by ``keys``."""
    return rows.groupBy(*keys).agg(
        F.sum("temp_sum").cast("decimal(38,6)").alias("temp_sum"), F.sum("temp_count").alias("temp_count"),
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        F.sum("records_count").alias("records_count"))


def _closed(watermark: Column) -> Column:
    """Whether the midnight that ends the window's day is at or before the watermark."""
    return F.coalesce(F.date_add("stat_date", 1).cast("timestamp") <= watermark, F.lit(False))


def _sums_by_load(staged: DataFrame) -> DataFrame:
    """One pass over the rows: statistics, and the greatest time that isn't misread, per load, day and city."""
    read_in_time = F.when(F.col("observation_dt") <= F.col("pg_loaded_at"), F.col("observation_dt"))
    return staged.where(F.col("observation_dt").isNotNull()).groupBy(
        F.date_trunc("hour", F.coalesce("pg_loaded_at", F.timestamp_seconds(F.lit(0)))).alias("load_hour"),
        F.to_date("observation_dt").alias("stat_date"), "city",
    ).agg(
        F.sum("temp").cast("decimal(38,6)").alias("temp_sum"), F.count("temp").alias("temp_count"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"), F.count(F.lit(1)).alias("records_count"),
        F.max(read_in_time).alias("newest"))


def _watermarks(clock: DataFrame, lateness_days: int) -> DataFrame:
    """The watermark before each load; one row per load hour, in order."""
    earlier = Window.orderBy(F.asc_nulls_first("load_hour")).rowsBetween(Window.unboundedPreceding, -1)
    return clock.select("load_hour", (F.max("newest").over(earlier) - F.make_dt_interval(F.lit(lateness_days))).alias("watermark"))


def add_batch(spark: SparkSession, staged: DataFrame, batch_id: int, state: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Add one micro-batch of staged observations to the windows; close those that the watermark has passed.

    A load may be split over micro-batches that follow each other.  A load that
    comes after later ones can't open a closed day again.
    """
    before = max((n for n in tables.folders(spark, f"{state}/clock") if int(n) < batch_id), default=None, key=int)
    clock, held = spark.createDataFrame([], _CLOCK), spark.createDataFrame([], _WINDOWS)
    if before is not None:
        clock = spark.read.schema(_CLOCK).parquet(f"{state}/clock/{before}")
        held = spark.read.schema(_WINDOWS).parquet(f"{state}/windows/{before}/open")
    arrived = tables.materialize(spark, _sums_by_load(staged), "daily-stats-arrived")
    clock = arrived.select("load_hour", "newest").unionByName(clock).groupBy("load_hour").agg(F.max("newest").alias("newest"))
    marks = _watermarks(clock, lateness_days)
    last = marks.orderBy(F.desc_nulls_last("load_hour")).select(
        F.unix_micros("load_hour").alias("load_hour"), F.unix_micros("watermark").alias("watermark")).first()
    if last is None:
        return

    # One row for each load hour: small enough for every executor.
    kept = arrived.join(F.broadcast(marks), "load_hour").where(~_closed(F.col("watermark")))
    windows = tables.materialize(spark, _sums(kept.select(*held.columns).unionByName(held), "stat_date", "city"), "daily-stats-windows")
    # The last load may go on in the next micro-batch, so the watermark before it decides.
    closed = _closed(F.timestamp_micros(F.lit(last.watermark).cast("long")))
    windows.where(closed).write.mode("overwrite").parquet(f"{state}/windows/{batch_id}/closed")
    windows.where(~closed).write.mode("overwrite").parquet(f"{state}/windows/{batch_id}/open")
    # The last load's own times, and those of all before it under no hour.
    own_hour = F.when(F.unix_micros("load_hour") == last.load_hour, F.col("load_hour"))
    clock.groupBy(own_hour.alias("load_hour")).agg(F.max("newest").alias("newest")).coalesce(1).write.mode(
        "overwrite").parquet(f"{state}/clock/{batch_id}")


def published(spark: SparkSession, state: str) -> DataFrame:
    """The statistics per (stat_date, city): all closed windows, and the open ones as they stand."""
    batches = sorted(tables.folders(spark, f"{state}/clock"), key=int)
    parts = [f"{state}/windows/{n}/closed" for n in batches] + [f"{state}/windows/{n}/open" for n in batches[-1:]]
    windows = spark.read.schema(_WINDOWS).parquet(*parts) if parts else spark.createDataFrame([], _WINDOWS)
    return windows.select("stat_date", "city", (F.col("temp_sum").cast("double") / F.nullif("temp_count", F.lit(0))).alias("avg_temp"),
                          "min_temp", "max_temp", "records_count")


def stream_daily_stats(spark: SparkSession, staged_stream: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Run the aggregation over every micro-batch available now; returns the published statistics.

    ``state`` belongs to the query of ``checkpoint``: batch ids count within
    one checkpoint, so a restart passes both again.
    """
    writer = staged_stream.writeStream.foreachBatch(lambda df, batch_id: add_batch(spark, df, batch_id, state)) \
        .option("checkpointLocation", checkpoint)
    run_available(writer)
    return published(spark, state)


# DuckDB statement of the final windows.
STREAM_DAILY_STATS_SQL = f"""
with s as (select *, date_trunc('hour', pg_loaded_at) as load from ({STAGE_OBSERVATIONS_SQL}) where observation_dt is not null),
per as (select load, max(observation_dt) filter (where observation_dt <= pg_loaded_at) as newest from s group by all),
marks as (select load, max(newest) over (order by load rows between unbounded preceding and 1 preceding) - interval 3 day as mark
          from per)
select cast(observation_dt as date) as stat_date, city,
       cast(sum(temp) as double) / count(temp) as avg_temp, min(temp) as min_temp, max(temp) as max_temp,
       count(*) as records_count
from s join marks using (load)
where mark is null or cast(cast(observation_dt as date) + interval 1 day as timestamp) > mark
group by all
"""
