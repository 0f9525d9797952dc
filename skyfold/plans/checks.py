"""Check jobs: build the six models from the whole raw layer, then run the checks.

The two staged models are written once under the work folder and read back,
so the JSON parse runs once however many checks read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import history, marts, quality
from skyfold.plans.inputs import Inputs
from skyfold.sources.tables import materialize


def build_models(i: Inputs) -> quality.Models:
    stg_obs = materialize(i.spark, i.stg_observations, "stg-observations")
    stg_fc = materialize(i.spark, i.stg_forecasts, "stg-forecasts")
    obs = history.observation_history(stg_obs)
    fc = history.forecast_history(stg_fc)
    as_of = i.warehouse_as_of
    return quality.Models(
        stg_current_weather=stg_obs,
        stg_forecasts=stg_fc,
        ods_weather_history=obs,
        ods_forecast_history=fc,
        dm_daily_stats=marts.daily_stats(obs, as_of),
        dm_forecast_accuracy=marts.forecast_accuracy(obs, fc, as_of),
    )


def run_check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the 18 declared not-null rules."""
    return quality.check_not_null(build_models(Inputs(spark, base_dir)))


def run_check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys of the daily statistics mart."""
    return quality.check_unique(build_models(Inputs(spark, base_dir)))


def run_check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the accepted condition list and the expected city."""
    return quality.check_accepted_values(build_models(Inputs(spark, base_dir)))


def run_check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child values without a parent model row."""
    return quality.check_relationships(build_models(Inputs(spark, base_dir)))


def run_check_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrealistic temperatures in staging and histories."""
    return quality.check_temperature(build_models(Inputs(spark, base_dir)))


def run_check_humidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrealistic humidities in staging and histories."""
    return quality.check_humidity(build_models(Inputs(spark, base_dir)))


def run_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 31 checks with failures, severity and status, written as a table and returned."""
    return materialize(spark, quality.quality_report(build_models(Inputs(spark, base_dir))), "quality-report")
