"""Serving jobs over the landing store, at the latest collection time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import serving
from skyfold.plans.inputs import Inputs


def run_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per landing collection."""
    i = Inputs(spark, base_dir)
    return serving.record_counts(i.current_weather, i.forecasts)


def run_collection_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row service summary at the latest collection time."""
    i = Inputs(spark, base_dir)
    return serving.collection_stats(i.current_weather, i.forecasts, i.landing_as_of)


def run_latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently collected observation document."""
    return serving.latest_observation(Inputs(spark, base_dir).current_weather)


def run_latest_observation_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently collected observation per unified city."""
    return serving.latest_observation_per_city(Inputs(spark, base_dir).current_weather)


def run_latest_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """All steps of the newest forecast collection."""
    return serving.latest_forecast(Inputs(spark, base_dir).forecasts)


def run_latest_forecast_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """All steps of each city's newest forecast collection."""
    return serving.latest_forecast_per_city(Inputs(spark, base_dir).forecasts)


def run_recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations of the 24 hours before the latest collection time."""
    i = Inputs(spark, base_dir)
    return serving.recent_history(i.current_weather, i.landing_as_of)


def run_extract_observation_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation documents of the 3-hour extract window at the latest collection time."""
    i = Inputs(spark, base_dir)
    return serving.extract_window(i.current_weather, "collected_ts", i.landing_as_of)


def run_extract_forecast_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast documents of the 3-hour extract window at the latest collection time."""
    i = Inputs(spark, base_dir)
    return serving.extract_window(i.forecasts, "collection_dt", i.landing_as_of)


def run_stale_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active cities with no observation in the 3 hours before the latest collection time."""
    i = Inputs(spark, base_dir)
    return serving.stale_cities(i.cities, i.current_weather, i.landing_as_of)
