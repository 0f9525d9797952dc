"""Keep the histories and the daily mart current from streams of raw loads.

Both raw tables stream into one query (tagged by source); each micro-batch is
staged and upserted into both histories, then the daily mart is refreshed.
A load can be split over several micro-batches, and files can arrive in any
order, so every row is compared with the stored one of its key and the greater
one stays.  A micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.functions.columns import day_start
from skyfold.operators import history, marts, staging
from skyfold.schemas import RAW
from skyfold.sources import tables
from skyfold.streaming.files import read_stream, run_available

OBS_HISTORY = "ods_weather_history"
FC_HISTORY = "ods_forecast_history"
DAILY_STATS = "dm_daily_stats"


def refresh_batch(spark: SparkSession, batch: DataFrame, wh: str) -> None:
    """Stage one micro-batch, upsert both histories, then refresh the daily mart."""
    # Not cached: a file's documents take many times its size in memory, and each step reads them once.
    obs_raw = batch.where(F.col("source") == "observation").drop("source")
    fc_raw = batch.where(F.col("source") == "forecast").drop("source")
    as_of = batch.agg(F.max("loaded_at")).first()[0]
    if as_of is None:
        return
    history.upsert_observations(spark, staging.stage_observations(obs_raw), f"{wh}/{OBS_HISTORY}",
                                ordered_loads=False)
    history.upsert_forecasts(spark, staging.stage_forecasts(fc_raw), f"{wh}/{FC_HISTORY}", ordered_loads=False)
    # The mart opens only the dates that it looks back on, unless it is built for the first time.
    since = day_start(as_of, marts.DAILY_STATS_LOOKBACK_DAYS).date() if tables.exists(spark, f"{wh}/{DAILY_STATS}") else None
    obs = history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}", since)
    marts.refresh_daily_stats(spark, obs, f"{wh}/{DAILY_STATS}", as_of)


def stream_refresh(spark: SparkSession, raw_current_weather: str, raw_forecasts: str, wh: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all raw loads available now; returns the observation history."""
    obs = read_stream(spark, raw_current_weather, RAW, max_files_per_trigger).withColumn(
        "source", F.lit("observation"))
    fc = read_stream(spark, raw_forecasts, RAW, max_files_per_trigger).withColumn("source", F.lit("forecast"))
    writer = obs.unionByName(fc).writeStream.foreachBatch(lambda df, _: refresh_batch(spark, df, wh)) \
        .option("checkpointLocation", checkpoint)
    run_available(writer)
    return history.read_observation_history(spark, f"{wh}/{OBS_HISTORY}")
