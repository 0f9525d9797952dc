"""Anomaly monitors against DuckDB statements and planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.operators import monitors
from skyfold.plans import monitoring
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("volume_anomalies", monitoring.run_volume_anomalies, monitors.VOLUME_ANOMALIES_SQL),
    ("freshness_anomalies", monitoring.run_freshness_anomalies, monitors.FRESHNESS_ANOMALIES_SQL),
    ("event_freshness_anomalies", monitoring.run_event_freshness_anomalies, monitors.EVENT_FRESHNESS_ANOMALIES_SQL),
    ("dimension_anomalies", monitoring.run_dimension_anomalies, monitors.DIMENSION_ANOMALIES_SQL),
    ("column_anomalies", monitoring.run_column_anomalies, monitors.COLUMN_ANOMALIES_SQL),
    ("schema_drift", monitoring.run_schema_drift, monitors.SCHEMA_DRIFT_SQL),
    ("anomaly_report", monitoring.run_anomaly_report, monitors.ANOMALY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, run, sql):
    base = data_dir(scale)
    assert_same(run(spark, base), duck(base), sql)


def _history(spark, days):
    rows = []
    start = dt.datetime(2025, 1, 1)
    for d, n in enumerate(days):
        for k in range(n):
            t = start + dt.timedelta(days=d, hours=k % 24, minutes=k // 24)
            rows.append(("Kaliningrad", t, 1.0, 50, "Clear", t + dt.timedelta(minutes=5)))
    return spark.createDataFrame(
        rows, "city string, observation_dt timestamp, temp double, humidity int, weather_main string, "
              "loaded_at timestamp").withColumn("temp", F.col("temp").cast("decimal(18,6)"))


def test_volume_flags_only_the_empty_day(spark):
    h = _history(spark, [24] * 14 + [0, 24])
    as_of = dt.datetime(2025, 1, 17, 6)
    got = {r.day.day: r.is_anomaly for r in monitors.volume_anomalies(h, as_of).collect()}
    assert len(got) == 16
    assert [d for d, a in got.items() if a] == [15]


def test_steady_data_is_not_flagged(spark):
    h = _history(spark, [24] * 20)
    as_of = dt.datetime(2025, 1, 21)
    assert monitors.volume_anomalies(h, as_of).where("is_anomaly").count() == 0
    assert monitors.dimension_anomalies(h, as_of).where("is_anomaly").count() == 0


def test_dimension_flags_a_combination_that_stops(spark):
    h = _history(spark, [24] * 10)
    other = h.where(F.col("observation_dt") < F.lit(dt.datetime(2025, 1, 9))).withColumn("weather_main", F.lit("Rain"))
    as_of = dt.datetime(2025, 1, 11)
    got = monitors.dimension_anomalies(h.unionByName(other), as_of).where("is_anomaly").collect()
    assert [(r.weather_main, r.day.day) for r in got] == [("Rain", 9)]


def test_dimension_scores_equal_those_of_a_whole_calendar(spark):
    h = _history(spark, [3, 0, 5] + [0] * 40 + [7] * 9 + [0] * 3 + [1] + [0] * 15 + [2] + [0] * 30)
    as_of = dt.datetime(2025, 4, 20)
    daily = h.groupBy("city", F.to_date("observation_dt").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    calendar = h.select("city").distinct().select("city", F.explode(F.sequence(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 4, 19)))).alias("day"))
    dense = calendar.join(daily, ["city", "day"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    want, got = monitors.score(dense, ["city"]), monitors.dimension_anomalies(h, as_of, ("city",))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dimension_anomalies_alone_need_no_calendar(spark):
    h = _history(spark, [24] * 20)
    flagged = monitors.dimension_anomalies(h, dt.datetime(2025, 3, 1)).where("is_anomaly")
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "Repartition" not in plan


def test_freshness_sees_a_load_gap(spark):
    h = _history(spark, [24] * 12)
    gap = h.where(~((F.col("loaded_at") >= F.lit(dt.datetime(2025, 1, 10, 3)))
                    & (F.col("loaded_at") < F.lit(dt.datetime(2025, 1, 10, 15)))))
    got = monitors.freshness_anomalies(gap, gap.limit(0), dt.datetime(2025, 1, 12, 12)).where("is_anomaly").collect()
    assert [(r.model, r.day.day) for r in got] == [("ods_weather_history", 10)]


def test_schema_changes_against_declared_schema(spark):
    from skyfold.schemas import OBSERVATION_HISTORY

    h = _history(spark, [1]).drop("weather_main").withColumn("humidity", F.col("humidity").cast("string")) \
        .withColumn("source", F.lit("x"))
    got = {(r.column_name, r.status) for r in monitors.schema_changes(h, OBSERVATION_HISTORY).collect()}
    assert got == {("weather_main", "removed"), ("humidity", "retyped"), ("source", "added")}
    assert monitors.schema_changes(_history(spark, [1]), OBSERVATION_HISTORY).count() == 0


@pytest.mark.parametrize("value", [0.1, 2.7, 12.4])
def test_constant_series_raises_no_alarm(spark, value):
    series = spark.range(25).select(F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("day"),
                                    F.lit(1).alias("s"), F.lit(value).alias("value"))
    assert monitors.score(series, ["s"]).where("is_anomaly").count() == 0


def test_first_load_at_midnight_opens_a_gap_of_a_day(spark):
    h = _history(spark, [1]).withColumn("loaded_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    got = monitors.freshness_anomalies(h, h.limit(0), dt.datetime(2025, 1, 3)).orderBy("day").collect()
    assert [r.value for r in got] == [86_400.0, 172_800.0]


def test_all_columns_monitor_finds_a_planted_fault(spark):
    h = _history(spark, [24] * 16)
    broken = F.when(F.to_date("observation_dt") == F.lit(dt.date(2025, 1, 16)), F.lit(None)).otherwise(F.col("humidity"))
    got = monitors.all_columns_anomalies(h.withColumn("humidity", broken), dt.datetime(2025, 1, 17)).where("is_anomaly")
    assert {r.column_name for r in got.collect()} == {"humidity"}
