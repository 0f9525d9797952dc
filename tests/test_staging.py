"""Staging extras and the scalar rules, against DuckDB statements and hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.functions import columns as C
from skyfold.operators import staging


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("КАЛИНИНГРАД", "1764872170", "66.0"), ("kaliningrad", "2025-12-04T20:16:10+02:00", "66"),
         ("OSLO", "20240101", None), (None, "-5", "x"), ("Kaliningrad ", "1764872170.5", "7")],
        "c string, t string, h string")
    got = df.select(C.canonical_city(F.col("c")).alias("c"), F.unix_seconds(C.flexible_timestamp(F.col("t"))).alias("t"),
                    C.text_to_int(F.col("h")).alias("h"), C.time_form(F.col("t")).alias("f")).collect()
    assert [r.c for r in got] == ["Kaliningrad", "Kaliningrad", "OSLO", None, "Kaliningrad "]
    assert [r.t for r in got][:3] == [1764872170, 1764872170, 20240101]
    assert dt.datetime(1970, 1, 1) + dt.timedelta(seconds=20240101) == dt.datetime(1970, 8, 23, 6, 15, 1)
    assert [r.t for r in got][3:] == [None, None]
    assert [r.h for r in got] == [None, 66, None, None, 7]
    assert [r.f for r in got] == ["epoch", "text", "epoch", "unreadable", "unreadable"]


def test_condition_prefers_nested_then_flat(spark):
    # Made-up raw envelopes for the test.
    raw = spark.createDataFrame(
        [("a", '{"weather_main": "Rain"}', dt.datetime(2025, 1, 1)),
         ("b", '{"weather": [{"main": "Snow"}], "weather_main": "Rain"}', dt.datetime(2025, 1, 1)),
         ("c", '{"weather": [], "weather_main": "Fog"}', dt.datetime(2025, 1, 1)),
         ("d", '{"weather": []}', dt.datetime(2025, 1, 1))], "id string, doc string, loaded_at timestamp")
    got = {r.raw_id: r.weather_main for r in staging.stage_observations(raw).collect()}
    assert got == {"a": "Rain", "b": "Snow", "c": "Fog", "d": None}


def test_condition_nested_only(spark):
    raw = spark.createDataFrame([("a", '{"weather_main": "Rain"}', dt.datetime(2025, 1, 1))],
                                "id string, doc string, loaded_at timestamp")
    assert staging.stage_observations(raw, flat_fallback=False).first().weather_main is None


def test_strict_staging_fails_on_lost_fields(spark):
    # Made-up raw envelopes for the test.
    good = spark.createDataFrame([("a", '{"dt": 1762000000, "humidity": 66}', dt.datetime(2025, 1, 1))],
                                 "id string, doc string, loaded_at timestamp")
    assert staging.stage_observations(good, strict=True).count() == 1
    bad = spark.createDataFrame([("b", '{"dt": 1762000000, "humidity": 66.0}', dt.datetime(2025, 1, 1))],
                                "id string, doc string, loaded_at timestamp")
    assert staging.stage_observations(bad).first().humidity is None
    with pytest.raises(Exception, match="cannot convert"):
        staging.stage_observations(bad, strict=True).collect()


def test_local_day_buckets(spark):
    from pyspark.sql import functions as F

    from skyfold.operators import marts

    h = spark.createDataFrame([("X", dt.datetime(2025, 1, 1, 23, 30), 1.0)],
                              "city string, observation_dt timestamp, temp double").withColumn(
        "temp", F.col("temp").cast("decimal(18,6)"))
    as_of = dt.datetime(2025, 1, 3)
    assert marts.daily_stats(h, as_of).first().stat_date == dt.date(2025, 1, 1)
    assert marts.daily_stats(h, as_of, zone="Europe/Kaliningrad").first().stat_date == dt.date(2025, 1, 2)


def test_time_without_a_date_is_unreadable(spark):
    from skyfold.functions.columns import flexible_timestamp, time_form

    t = F.lit("12:30:00")
    assert spark.range(1).select(flexible_timestamp(t), time_form(t)).first()[:] == (None, "unreadable")


def test_days_do_not_follow_the_zone_of_the_machine(spark):
    """The run time and its days are those of UTC, wherever Spark's driver runs."""
    import os
    import time

    from skyfold.functions.columns import day_start
    from skyfold.runtime import warehouse_as_of

    raw = spark.sql("select timestamp '2025-01-10 20:00:00' as loaded_at")
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        as_of = warehouse_as_of(raw, raw)
        got = spark.range(1).select(F.lit(day_start(as_of, 3)).cast("timestamp").cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert (as_of.day, as_of.hour, got) == (10, 20, "2025-01-07 00:00:00")
