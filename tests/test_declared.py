"""Declared tests: the statement, tags, and how failures turn into warnings or failures."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from skyfold.plans import declared
from skyfold.plans.checks import build_models
from skyfold.plans.inputs import Inputs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def test_results_match_their_statement(spark):
    base = data_dir("sf0.01")
    assert assert_same(declared.run_declared_tests(spark, base), duck(base), declared.RUN_DECLARED_TESTS_SQL) == 38


def test_tags_choose_rows_and_a_changed_column_fails(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    models = build_models(i)
    models = replace(models, ods_weather_history=models.ods_weather_history.withColumn("humidity", F.col("humidity").cast("string")))

    def rows(tags):
        return {tuple(r) for r in declared.declared_tests(models, i.warehouse_as_of, tags).collect()}

    critical, forecasts = rows(["critical"]), rows(["forecast", "accuracy"])
    assert {r[0] for r in critical} == {"ods_weather_history"} and {r[0] for r in forecasts} == {"ods_forecast_history", "dm_forecast_accuracy"}
    assert rows(["ods"]) == critical | {r for r in forecasts if r[0] == "ods_forecast_history"}
    assert ("ods_weather_history", "", "schema_changes_from_baseline", 1, "error", "fail") in critical
    assert all(r[5] == ("pass" if r[3] == 0 else "warn" if r[4] == "warn" else "fail") for r in critical | forecasts)
    assert rows(["none"]) == set()
