"""Staging, histories and marts against their DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from skyfold.operators import history, marts
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def test_histories_match_statements(spark):
    from skyfold.plans.inputs import Inputs

    base = data_dir("sf0.01")
    i = Inputs(spark, base)
    assert_same(i.observation_history, duck(base), history.OBSERVATION_HISTORY_SQL)
    assert_same(i.forecast_history, duck(base), history.FORECAST_HISTORY_SQL)


def test_accuracy_hand_cases(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    as_of = dt.datetime(2025, 1, 31)
    obs_rows, fc_rows = [], []
    cases = {  # day: (observed temps, forecast temps)
        1: ([8, 12], [9, 12, 15]),
        2: ([-6, -2], [-3]),
        3: ([-1, 1], [2]),
        4: ([4, None], [5, None]),
        5: ([5], []),
        6: ([], [7, 9]),
    }
    for day, (o, f) in cases.items():
        t = dt.datetime(2025, 1, day, 12)
        obs_rows += [("X", t + dt.timedelta(minutes=k), None if v is None else float(v)) for k, v in enumerate(o)]
        fc_rows += [("X", t, t - dt.timedelta(hours=k + 1), None if v is None else float(v)) for k, v in enumerate(f)]
    obs = spark.createDataFrame(obs_rows, "city string, observation_dt timestamp, temp double").withColumn(
        "temp", F.col("temp").cast("decimal(18,6)"))
    fc = spark.createDataFrame(fc_rows, "city string, forecast_timestamp timestamp, mongo_collection_ts timestamp, "
                                        "temp double").withColumn("temp", F.col("temp").cast("decimal(18,6)"))
    got = {r.accuracy_date.day: r for r in marts.forecast_accuracy(obs, fc, as_of).collect()}

    def num(x):
        return None if x is None else float(x)

    want = {  # mean error, max error, min error, percent, forecast count
        1: (2, 3, 1, 20, 3), 2: (1, 1, 3, -25, 1), 3: (2, 1, 3, None, 1), 4: (1, 1, 1, 25, 2),
        5: (None, None, None, None, None), 6: (None, None, None, None, 2),
    }
    for day, w in want.items():
        r = got[day]
        assert (num(r.avg_temp_error), num(r.max_temp_error), num(r.min_temp_error),
                num(r.avg_temp_error_percent), r.forecast_count) == w, day
