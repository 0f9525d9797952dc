"""The declared tests of all warehouse models: data checks, anomaly monitors and the schema check."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.operators import monitors, quality
from skyfold.plans.checks import build_models
from skyfold.plans.inputs import Inputs
from skyfold.schemas import OBSERVATION_HISTORY
from skyfold.session import new_run_dir
from skyfold.sources.tables import materialize

MODEL_TAGS = {
    "stg_current_weather": ("stg", "bronze"),
    "stg_forecasts": ("stg", "bronze"),
    "ods_weather_history": ("ods", "critical"),
    "ods_forecast_history": ("ods", "forecast"),
    "dm_daily_stats": ("dm", "aggregated"),
    "dm_forecast_accuracy": ("dm", "accuracy"),
}
RESULT = "model string, column_name string, check_name string, failures bigint, severity string, status string"


@dataclass(frozen=True)
class Monitor:
    """A monitor declared for one model: its rows with ``is_anomaly`` are failures."""

    model: str
    name: str
    severity: str
    run: Callable[[quality.Models, _dt.datetime], DataFrame]
    column: str = ""


def _freshness(model: str) -> Callable[[quality.Models, _dt.datetime], DataFrame]:
    def run(m: quality.Models, as_of: _dt.datetime) -> DataFrame:
        kept = {name: m.get(name).where(F.lit(name == model)) for name in ("ods_weather_history", "ods_forecast_history")}
        return monitors.freshness_anomalies(*kept.values(), as_of)
    return run


MONITORS = (
    Monitor("ods_weather_history", "freshness_anomalies", "warn", _freshness("ods_weather_history")),
    Monitor("ods_forecast_history", "freshness_anomalies", "warn", _freshness("ods_forecast_history")),
    Monitor("ods_weather_history", "volume_anomalies", "warn", lambda m, t: monitors.volume_anomalies(m.ods_weather_history, t)),
    Monitor("ods_weather_history", "event_freshness_anomalies", "warn",
            lambda m, t: monitors.event_freshness_anomalies(m.ods_weather_history, t)),
    Monitor("ods_weather_history", "dimension_anomalies", "error", lambda m, t: monitors.dimension_anomalies(m.ods_weather_history, t)),
    Monitor("ods_weather_history", "column_anomalies", "error", lambda m, t: monitors.column_anomalies(m.ods_weather_history, t), "temp"),
)


def wanted_models(tags: Iterable[str] | None) -> list[str]:
    """Models that have any of the tags; all without tags."""
    wanted = None if tags is None else set(tags)
    return [model for model, own in MODEL_TAGS.items() if wanted is None or wanted & set(own)]


def declared_tests(models: quality.Models, as_of: _dt.datetime, tags: Iterable[str] | None = None) -> DataFrame:
    """One row per declared test of each model that has any wanted tag: failures, severity and status.

    A test with failures gets ``warn`` or ``fail`` by its severity.  Tags choose
    which models are tested and never change a row.
    """
    chosen = wanted_models(tags)
    found = quality.quality_report(models).where(F.col("model").isin(chosen)).select(
        "model", "column_name", "check_name", "failures", "severity")
    for monitor in MONITORS:
        if monitor.model in chosen:
            found = found.unionByName(monitor.run(models, as_of).where("is_anomaly").agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(monitor.model).alias("model"), F.lit(monitor.column).alias("column_name"),
                F.lit(monitor.name).alias("check_name"), "failures", F.lit(monitor.severity).alias("severity")))
    if "ods_weather_history" in chosen:
        found = found.unionByName(monitors.schema_changes(models.ods_weather_history, OBSERVATION_HISTORY).agg(
            F.count(F.lit(1)).alias("failures")).select(
            F.lit("ods_weather_history").alias("model"), F.lit("").alias("column_name"),
            F.lit("schema_changes_from_baseline").alias("check_name"), "failures", F.lit("error").alias("severity")))
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return found.withColumn("status", status)


def run_declared_tests(spark: SparkSession, base_dir: str, tags: Iterable[str] | None = None) -> DataFrame:
    """Test all models, or those with chosen tags, at the latest load time.

    The results are written as a table and returned; neither warnings nor
    failures stop the run.  Days on which any column of the observation history
    drifted are written beside them.
    """
    i = Inputs(spark, base_dir)
    run, chosen = new_run_dir(spark, "declared-tests"), wanted_models(tags)
    models = build_models(i)
    # Seven tests read the history, so it is written once.
    models = replace(models, ods_weather_history=materialize(spark, models.ods_weather_history, "observation-history"))
    if "ods_weather_history" in chosen:
        monitors.all_columns_anomalies(models.ods_weather_history, i.warehouse_as_of).where("is_anomaly").write.parquet(f"{run}/column_drift")
    declared_tests(models, i.warehouse_as_of, tags).write.parquet(f"{run}/results")
    return spark.read.schema(RESULT).parquet(f"{run}/results")


def _statement() -> str:
    def monitor(model: str, column: str, name: str, severity: str, statement: str, where: str = "true") -> str:
        return f"""select '{model}' as model, '{column}' as column_name, '{name}' as check_name,
                          count(*) filter (where is_anomaly and {where}) as failures, '{severity}' as severity from ({statement})"""

    parts = [
        f"select model, column_name, check_name, failures, severity from ({quality.QUALITY_REPORT_SQL})",
        *[monitor(m, "", "freshness_anomalies", "warn", monitors.FRESHNESS_ANOMALIES_SQL, f"model = '{m}'")
          for m in ("ods_weather_history", "ods_forecast_history")],
        monitor("ods_weather_history", "", "volume_anomalies", "warn", monitors.VOLUME_ANOMALIES_SQL),
        monitor("ods_weather_history", "", "event_freshness_anomalies", "warn", monitors.EVENT_FRESHNESS_ANOMALIES_SQL),
        monitor("ods_weather_history", "", "dimension_anomalies", "error", monitors.DIMENSION_ANOMALIES_SQL),
        monitor("ods_weather_history", "temp", "column_anomalies", "error", monitors.COLUMN_ANOMALIES_SQL),
        "select 'ods_weather_history', '', 'schema_changes_from_baseline', 0, 'error'",
    ]
    return ("select *, case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status from ("
            + "\nunion all\n".join(f"({p})" for p in parts) + ")")


#: DuckDB statement of all declared tests over the given tables.
RUN_DECLARED_TESTS_SQL = _statement()
