"""Serving reads against their DuckDB statements, plus boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from skyfold.operators import serving
from skyfold.plans import serving as jobs
from skyfold.schemas import CURRENT_WEATHER
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("record_counts", jobs.run_record_counts, serving.RECORD_COUNTS_SQL),
    ("collection_stats", jobs.run_collection_stats, serving.COLLECTION_STATS_SQL),
    ("latest_observation", jobs.run_latest_observation, serving.LATEST_OBSERVATION_SQL),
    ("latest_observation_per_city", jobs.run_latest_observation_per_city, serving.LATEST_OBSERVATION_PER_CITY_SQL),
    ("latest_forecast", jobs.run_latest_forecast, serving.LATEST_FORECAST_SQL),
    ("latest_forecast_per_city", jobs.run_latest_forecast_per_city, serving.LATEST_FORECAST_PER_CITY_SQL),
    ("recent_history", jobs.run_recent_history, serving.RECENT_HISTORY_SQL),
    ("extract_observation_window", jobs.run_extract_observation_window, serving.EXTRACT_OBSERVATION_WINDOW_SQL),
    ("extract_forecast_window", jobs.run_extract_forecast_window, serving.EXTRACT_FORECAST_WINDOW_SQL),
    ("stale_cities", jobs.run_stale_cities, serving.STALE_CITIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, run, sql):
    base = data_dir(scale)
    assert_same(run(spark, base), duck(base), sql)


def _docs(spark, rows):
    full = [dict({f.name: None for f in CURRENT_WEATHER.fields}, **r) for r in rows]
    return spark.createDataFrame(full, CURRENT_WEATHER)


def test_recent_history_bounds(spark):
    as_of = dt.datetime(2025, 1, 31, 12)
    docs = _docs(spark, [
        {"_id": "a", "collected_ts": as_of - dt.timedelta(hours=24)},
        {"_id": "b", "collected_ts": as_of - dt.timedelta(hours=24, microseconds=1)},
        {"_id": "c", "collected_ts": as_of + dt.timedelta(hours=1)},
    ])
    got = [r._id for r in serving.recent_history(docs, as_of).collect()]
    assert got == ["a", "c"]
    for bad in (0, 169, 2.5):
        with pytest.raises(ValueError):
            serving.recent_history(docs, as_of, bad)


def test_collection_stats_zero_mean_and_empty_window(spark):
    as_of = dt.datetime(2025, 1, 31, 12)
    docs = _docs(spark, [
        {"_id": "a", "temp": -1.0, "collected_ts": as_of},
        {"_id": "b", "temp": 1.0, "collected_ts": as_of},
        {"_id": "c", "temp": None, "collected_ts": as_of},
    ])
    fc = spark.createDataFrame([], "collection_dt timestamp")
    row = serving.collection_stats(docs, fc, as_of).first()
    assert (row.current_weather_count, row.forecasts_count, row.avg_temp_24h, row.hours) == (3, 0, 0.0, 24)
    row = serving.collection_stats(docs, fc, as_of + dt.timedelta(days=2)).first()
    assert row.avg_temp_24h is None


def test_latest_observation_ties_and_empty(spark):
    t = dt.datetime(2025, 1, 1)
    docs = _docs(spark, [{"_id": "a", "collected_ts": t}, {"_id": "b", "collected_ts": t}])
    assert serving.latest_observation(docs).first()._id == "b"
    assert serving.latest_observation(docs.limit(0)).count() == 0
