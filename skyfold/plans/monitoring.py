"""Monitoring jobs over the models built from the whole raw layer, at the latest load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import monitors
from skyfold.plans.inputs import Inputs
from skyfold.sources.tables import materialize


def _history(i: Inputs) -> DataFrame:
    return materialize(i.spark, i.observation_history, "observation-history")


def run_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual daily observation counts of the home city."""
    i = Inputs(spark, base_dir)
    return monitors.volume_anomalies(i.observation_history, i.warehouse_as_of)


def run_freshness_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual longest gaps between loads of both histories."""
    i = Inputs(spark, base_dir)
    return monitors.freshness_anomalies(i.observation_history, i.forecast_history, i.warehouse_as_of)


def run_event_freshness_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual delays from observation to load."""
    i = Inputs(spark, base_dir)
    return monitors.event_freshness_anomalies(i.observation_history, i.warehouse_as_of)


def run_dimension_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual daily counts per city and condition."""
    i = Inputs(spark, base_dir)
    return monitors.dimension_anomalies(_history(i), i.warehouse_as_of)


def run_column_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift in the daily temperature profile."""
    i = Inputs(spark, base_dir)
    return monitors.column_anomalies(_history(i), i.warehouse_as_of)


def run_all_columns_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift in the daily profiles of every history column."""
    i = Inputs(spark, base_dir)
    return monitors.all_columns_anomalies(_history(i), i.warehouse_as_of)


def run_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw document keys against the declared document schemas."""
    i = Inputs(spark, base_dir)
    return monitors.schema_drift(i.raw_current_weather, i.raw_forecasts)


def run_anomaly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All flagged anomalies with severities, written once and returned.

    The observation history feeds five monitors, so it is written once and
    read back; the forecast history feeds one and stays a plan.
    """
    i = Inputs(spark, base_dir)
    obs = _history(i)
    fc = i.forecast_history
    as_of = i.warehouse_as_of
    report = monitors.anomaly_report(
        monitors.volume_anomalies(obs, as_of),
        monitors.freshness_anomalies(obs, fc, as_of),
        monitors.event_freshness_anomalies(obs, as_of),
        monitors.dimension_anomalies(obs, as_of),
        monitors.column_anomalies(obs, as_of),
        monitors.schema_drift(i.raw_current_weather, i.raw_forecasts),
    )
    return materialize(spark, report, "anomaly-report")
