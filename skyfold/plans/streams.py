"""Streaming jobs over the given tables, each into a fresh output and checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.staging import stage_observations
from skyfold.schemas import RAW
from skyfold.session import configure, new_run_dir
from skyfold.streaming import daily_stats, ingest, latest, refresh
from skyfold.streaming.files import read_stream


def run_stream_ingest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered response files into a landing store; returns the landed documents."""
    configure(spark)
    run = new_run_dir(spark, "stream-ingest")
    return ingest.stream_ingest(spark, f"{base_dir}/api_payloads.parquet", f"{run}/out", f"{run}/checkpoint")


def run_stream_refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both raw tables into the histories and marts; returns the observation history."""
    configure(spark)
    run = new_run_dir(spark, "stream-refresh")
    return refresh.stream_refresh(spark, f"{base_dir}/raw_current_weather.parquet",
                                  f"{base_dir}/raw_forecasts.parquet", f"{run}/warehouse", f"{run}/checkpoint")


def run_stream_latest_observation_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the observation landing store into the served latest-per-city table."""
    configure(spark)
    run = new_run_dir(spark, "stream-latest")
    return latest.stream_latest_per_city(spark, f"{base_dir}/current_weather.parquet", f"{run}/served",
                                         f"{run}/checkpoint")


def run_stream_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw observations into daily windows that close; returns the statistics."""
    configure(spark)
    run = new_run_dir(spark, "stream-daily-stats")
    raw = read_stream(spark, f"{base_dir}/raw_current_weather.parquet", RAW)
    return daily_stats.stream_daily_stats(spark, stage_observations(raw), f"{run}/state", f"{run}/checkpoint")
