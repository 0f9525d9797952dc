"""Collection jobs: payload validation, landing ingest and the landing-to-raw load."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.operators import serving
from skyfold.plans.inputs import Inputs
from skyfold.session import new_run_dir
from skyfold.sources import landing, payloads, tables


def run_quarantine_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected API responses with their reason, written as a quarantine table and returned."""
    return tables.materialize(spark, payloads.quarantine_payloads(Inputs(spark, base_dir).api_payloads), "quarantine")


def run_flatten_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted current-weather responses as observation documents."""
    return payloads.flatten_observations(Inputs(spark, base_dir).api_payloads)


def run_explode_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted forecast responses as one document per step."""
    return payloads.explode_forecasts(Inputs(spark, base_dir).api_payloads)


def run_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the ingest writes per hour of collection."""
    return payloads.ingest_summary(Inputs(spark, base_dir).api_payloads)


def run_payload_rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rejected responses by endpoint and reason."""
    return payloads.payload_rejection_summary(Inputs(spark, base_dir).api_payloads)


def ingest(spark: SparkSession, api_payloads: DataFrame, landing_dir: str,
           quarantine_dir: str) -> tuple[DataFrame, int]:
    """Validate payloads, quarantine rejects and append new landing documents.

    The payloads are validated once and the result written under the work
    folder, so the flatten, explode and quarantine writes read that copy.
    Returns one row per distinct payload (status and documents it carries) and
    the number of documents newly appended to the landing tables.
    """
    checked = tables.materialize(spark, payloads.with_rejection(api_payloads).drop("v"), "checked-payloads")
    checked = checked.withColumn("v", F.try_parse_json("body"))
    span = landing.span_of(checked, "requested_at")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "payload_id", "endpoint", "city_id", "requested_at", "reason")
    if tables.exists(spark, quarantine_dir):
        stored = landing.stored_near(spark.read.schema(rejected.schema).parquet(quarantine_dir), "requested_at", span)
        rejected = rejected.join(stored.select("payload_id"), "payload_id", "left_anti")
    tables.append(tables.materialize(spark, rejected, "quarantine-batch"), quarantine_dir)
    steps = payloads.explode_forecast_rows(checked)
    landed = landing.append_new_documents(
        spark, landing.observation_documents(payloads.flatten_observation_rows(checked)),
        f"{landing_dir}/current_weather", span)
    landed += landing.append_new_documents(spark, landing.forecast_documents(steps), f"{landing_dir}/forecasts", span)
    return payloads.ingest_outcome(checked, steps), landed


def run_ingest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every delivered response file into a fresh landing store."""
    i = Inputs(spark, base_dir)
    run = new_run_dir(spark, "ingest")
    outcome, _ = ingest(spark, i.api_payloads, f"{run}/landing", f"{run}/quarantine")
    return tables.materialize(spark, outcome, "ingest-outcome")


def seed_raw_tables(spark: SparkSession, i: Inputs, warehouse_dir: str) -> None:
    """Copy the given raw tables into a writable warehouse folder."""
    i.raw_current_weather.write.mode("overwrite").parquet(f"{warehouse_dir}/raw_current_weather")
    i.raw_forecasts.write.mode("overwrite").parquet(f"{warehouse_dir}/raw_forecasts")


def load_raw_documents(spark: SparkSession, current_weather: DataFrame, forecasts: DataFrame,
                       warehouse_dir: str, as_of: _dt.datetime, window_hours: int | None = 3) -> DataFrame:
    """Load the extract windows of both landing tables into the raw tables of ``warehouse_dir``."""
    rows = []
    for target, docs, col in (
        ("raw_current_weather", current_weather, "collected_ts"),
        ("raw_forecasts", forecasts, "collection_dt"),
    ):
        batch = serving.extract_window(docs, col, as_of, window_hours)
        r = landing.load_raw(spark, batch, f"{warehouse_dir}/{target}", as_of)
        rows.append((target, r["existing"], r["inserted"], r["skipped"]))
    return spark.createDataFrame(rows, "target string, existing bigint, inserted bigint, skipped bigint")


def run_load_raw_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the 3-hour extract window at the latest collection time into copies of the raw tables."""
    i = Inputs(spark, base_dir)
    wh = new_run_dir(spark, "warehouse")
    seed_raw_tables(spark, i, wh)
    return load_raw_documents(spark, i.current_weather, i.forecasts, wh, i.landing_as_of)


# DuckDB statement of the load at the default landing run time (3-hour window).
def _load_raw_sql() -> str:
    from skyfold.runtime import LANDING_AS_OF_SQL as AS_OF

    parts = []
    for target, landing, col in (("raw_current_weather", "current_weather", "collected_ts"),
                                 ("raw_forecasts", "forecasts", "collection_dt")):
        parts.append(f"""
select '{target}' as target, (select count(*) from {target}) as existing,
       count(*) filter (where r.id is null) as inserted, count(*) filter (where r.id is not null) as skipped
from {landing} l left join {target} r on r.id = l._id
where timezone('UTC', l.{col}) >= {AS_OF} - interval 3 hour""")
    return "\nunion all\n".join(parts)


LOAD_RAW_DOCUMENTS_SQL = _load_raw_sql()
