"""Quality checks against their DuckDB statements, plus planted faults."""

from __future__ import annotations

import pytest

from skyfold.operators import quality
from skyfold.plans import checks
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("check_not_null", checks.run_check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_unique", checks.run_check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_accepted_values", checks.run_check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", checks.run_check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    ("check_temperature", checks.run_check_temperature, quality.CHECK_TEMPERATURE_SQL),
    ("check_humidity", checks.run_check_humidity, quality.CHECK_HUMIDITY_SQL),
    ("quality_report", checks.run_quality_report, quality.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, run, sql):
    base = data_dir(scale)
    assert_same(run(spark, base), duck(base), sql)


def test_report_has_31_checks_and_tags(spark):
    models = checks.build_models(__import__("skyfold.plans.inputs", fromlist=["Inputs"]).Inputs(
        spark, data_dir("sf0.001")))
    report = quality.quality_report(models)
    assert report.count() == 31
    ranges = quality.quality_report(models, tags=["ranges"]).collect()
    assert {r.check_name for r in ranges} == {"realistic_temperature", "valid_humidity"} and len(ranges) == 8


def test_range_bounds_pass(spark):
    df = spark.createDataFrame([(-60.1,), (-60.0,), (60.0,), (60.1,), (None,)], "temp double")
    bad = sorted(r.temp for r in df.where(quality.outside(df.temp, quality.TEMPERATURE_BOUNDS)).collect())
    assert bad == [-60.1, 60.1]
    h = spark.createDataFrame([(-1,), (0,), (100,), (101,), (None,)], "humidity int")
    assert sorted(r.humidity for r in h.where(quality.outside(h.humidity, quality.HUMIDITY_BOUNDS)).collect()) == [-1, 101]
