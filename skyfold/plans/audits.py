"""Verification, audit and coverage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import audit, calibration, marts, spells, verification
from skyfold.plans.inputs import Inputs
from skyfold.sources import tables


def run_verify_forecast_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast steps paired with the observation that verifies them."""
    i = Inputs(spark, base_dir)
    return verification.verify_forecast_points(i.forecasts, i.current_weather)


def run_accuracy_by_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast skill per city and lead time."""
    i = Inputs(spark, base_dir)
    return verification.accuracy_by_lead_time(verification.verify_forecast_points(i.forecasts, i.current_weather))


def run_forecast_error_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of absolute forecast error per lead time."""
    i = Inputs(spark, base_dir)
    return verification.forecast_error_quantiles(
        verification.verify_forecast_points(i.forecasts, i.current_weather))


def run_forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How forecasts of each valid time changed across issues."""
    return verification.forecast_revisions(Inputs(spark, base_dir).forecast_history)


def run_current_forecast_by_valid_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest forecast of each future valid time at the latest load time."""
    i = Inputs(spark, base_dir)
    return verification.current_forecast_by_valid_time(i.forecast_history, i.warehouse_as_of)


def run_late_document_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing documents loaded on time, late or never, per source and day."""
    i = Inputs(spark, base_dir)
    return audit.late_document_audit(i.current_weather, i.forecasts, i.raw_current_weather, i.raw_forecasts)


def run_reconcile_landing_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing versus raw: rows on each side and temperature disagreements."""
    i = Inputs(spark, base_dir)
    return audit.reconcile_landing_raw(i.current_weather, i.forecasts, i.stg_observations, i.stg_forecasts)


def run_duplicate_observation_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation keys staged more than once."""
    return audit.duplicate_observation_keys(Inputs(spark, base_dir).stg_observations)


def run_city_hour_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with and without observations per city and day."""
    return audit.city_hour_coverage(Inputs(spark, base_dir).observation_history)


def run_approx_distinct_documents_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows and estimated distinct observation keys per load day."""
    return audit.approx_distinct_documents_per_day(Inputs(spark, base_dir).stg_observations)


def run_daily_temperature_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily temperature percentiles per city."""
    return audit.daily_temperature_percentiles(Inputs(spark, base_dir).observation_history)


def run_condition_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast versus observed condition counts per lead time."""
    i = Inputs(spark, base_dir)
    return verification.condition_confusion(verification.pair_forecasts(i.forecasts, i.current_weather))


def run_skill_by_issue_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast skill per city and UTC hour of issue."""
    i = Inputs(spark, base_dir)
    return verification.skill_by_issue_hour(verification.verify_forecast_points(i.forecasts, i.current_weather))


def run_collection_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from observation to collection per city and day, from accepted responses."""
    from skyfold.sources import payloads

    return audit.collection_latency(payloads.flatten_observations(Inputs(spark, base_dir).api_payloads))


def run_load_lag_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from collection to raw load per source and hour of loading."""
    i = Inputs(spark, base_dir)
    return audit.load_lag_by_hour(i.stg_observations, i.stg_forecasts)


def run_skill_against_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast errors next to those of assuming that the last observed temperature persists."""
    i = Inputs(spark, base_dir)
    pairs = verification.verify_forecast_points(i.forecasts, i.current_weather)
    return verification.skill_against_persistence(pairs, i.current_weather)


def run_condition_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's unbroken spells of one condition."""
    return spells.condition_spells(Inputs(spark, base_dir).observation_history)


def run_city_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When daily temperature extremes were observed, and when forecasts placed them."""
    i = Inputs(spark, base_dir)
    return marts.city_daily_extremes(i.observation_history, i.forecast_history)


def run_bias_corrected_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature forecasts corrected by the mean error known when they were issued."""
    i = Inputs(spark, base_dir)
    judged = verification.pair_forecasts(i.forecasts, i.current_weather, keep_unverified=True)
    needed = judged.select("forecast_id", "city", "forecast_dt", "collection_dt", "issued_at", "learned_at",
                           "temp_forecast", "temp_actual", "temp_error")
    return calibration.bias_corrected_forecasts(tables.materialize(spark, needed, "judged-forecasts"))


def run_precipitation_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often it was wet after each stated probability of precipitation."""
    i = Inputs(spark, base_dir)
    return calibration.precipitation_reliability(i.forecasts, i.current_weather)
