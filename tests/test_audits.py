"""Verification and audit queries against DuckDB statements and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyfold.operators import verification
from skyfold.plans import audits
from skyfold.plans.inputs import Inputs
from skyfold.schemas import CURRENT_WEATHER, FORECASTS
from tests.conftest import data_dir


def _within_rank(values, got, p):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(r - exact) <= tol for r in ranks)


def test_error_quantiles_within_rank(spark):
    i = Inputs(spark, data_dir("sf0.01"))
    pairs = verification.verify_forecast_points(i.forecasts, i.current_weather)
    got = {r.lead_hours: r for r in verification.forecast_error_quantiles(pairs).collect()}
    groups = defaultdict(list)
    for r in pairs.select(verification.lead_hours(pairs).alias("l"), "temp_absolute_error").collect():
        if r.temp_absolute_error is not None:
            groups[r.l].append(r.temp_absolute_error)
    assert set(got) == set(groups)
    for lead, vals in groups.items():
        assert got[lead].n == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(vals, getattr(got[lead], col), p), (lead, p)


def test_temperature_percentiles_within_rank(spark):
    i = Inputs(spark, data_dir("odd"))
    got = {(r.city, r.day): r for r in audits.run_daily_temperature_percentiles(spark, data_dir("odd"))
           .where(F.year("day") < 3000).collect()}
    groups = defaultdict(list)
    for r in i.observation_history.where(F.col("temp").isNotNull() & (F.year("observation_dt") < 3000)).select(
            "city", F.to_date("observation_dt").alias("d"), F.col("temp").cast("double").alias("t")).collect():
        groups[(r.city, r.d)].append(r.t)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].n == len(vals)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _within_rank(vals, getattr(got[k], col), p)


def _docs(spark, schema, rows):
    return spark.createDataFrame([dict({f.name: None for f in schema.fields}, **r) for r in rows], schema)


def test_as_of_pairing_cases(spark):
    base = 1762000000
    fc = _docs(spark, FORECASTS, [
        {"_id": "f1", "city": "kaliningrad", "forecast_dt": base, "collection_dt": dt.datetime(2025, 1, 1),
         "temp": 5.0, "weather_main": "Rain"},
        {"_id": "f2", "city": "Oslo", "forecast_dt": base, "collection_dt": dt.datetime(2025, 1, 1), "temp": 1.0},
    ])
    cw = _docs(spark, CURRENT_WEATHER, [
        {"_id": "o1", "city": "Kaliningrad", "dt": base - 60, "temp": 0.0},
        {"_id": "o3", "city": "КАЛИНИНГРАД", "dt": base + 1800, "temp": 4.0, "weather_main": "Rain"},
        {"_id": "o2", "city": "Kaliningrad", "dt": base + 1800, "temp": 3.0},
        {"_id": "o4", "city": "Kaliningrad", "dt": base + 3600, "temp": 9.0},
        {"_id": "o5", "city": "Oslo", "dt": base + 10800, "temp": 9.0},
    ])
    got = verification.verify_forecast_points(fc, cw).collect()
    assert [(r.forecast_id, r.observation_id, r.temp_error, r.weather_match) for r in got] == [("f1", "o2", 2.0, None)]
