"""Streaming daily statistics: which rows count, restarts, repeated micro-batches, and the statement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfold.operators.staging import stage_observations
from skyfold.plans import streams
from skyfold.schemas import RAW
from skyfold.session import new_run_dir
from skyfold.sources.tables import read_input
from skyfold.streaming import daily_stats
from skyfold.streaming.files import read_stream
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of


def staged(spark, rows):
    """(load time, observation time, temperature) as staged observations of one city."""
    utc = [(a.replace(tzinfo=dt.timezone.utc), b and b.replace(tzinfo=dt.timezone.utc), t and Decimal(t)) for a, b, t in rows]
    return spark.createDataFrame(utc, "pg_loaded_at timestamp, observation_dt timestamp, temp decimal(18,6)").withColumn("city", F.lit("a"))


def day(d, h=0):
    return dt.datetime(2025, 11, d, h)


LOADS = [
    (day(1, 1), day(1), 1),
    (day(1, 1), dt.datetime(2999, 1, 1), 7),   # misread: doesn't move the watermark
    (day(2, 1), day(1, 5), 2),
    (day(5, 13), day(5, 12), 3),               # the watermark is then noon of day 2
    (day(6, 1), day(2, 1), 4),                 # below it, but its day is still open
    (day(6, 1), day(1, 23), 100),              # its day has closed
    (day(6, 2), None, 5),
    (day(6, 2), day(2, 23), None),
]
WANT = {("2025-11-01", 1.5, 2), ("2025-11-02", 4.0, 2), ("2025-11-05", 3.0, 1), ("2999-01-01", 7.0, 1)}


@pytest.mark.parametrize("cuts", [(8,), (1, 2, 3, 4, 5, 6, 7, 8), (5, 8)])
def test_rows_count_until_their_day_closes(spark, cuts):
    state = new_run_dir(spark, "test-daily-windows")
    start = 0
    for batch, end in enumerate(cuts):
        for _ in range(2):  # a micro-batch repeated after a failure changes nothing
            daily_stats.add_batch(spark, staged(spark, LOADS[start:end]), batch, state)
        start = end
    got = daily_stats.published(spark, state)
    assert {(str(r.stat_date), r.avg_temp, r.records_count) for r in got.collect()} == WANT
    assert got.count() == len(WANT)


def test_a_closed_window_leaves_the_state(spark):
    state = new_run_dir(spark, "test-daily-state")
    for batch, row in enumerate(LOADS):
        daily_stats.add_batch(spark, staged(spark, [row]), batch, state)
    still_open = spark.read.parquet(f"{state}/windows/{len(LOADS) - 1}/open")
    assert {str(r.stat_date) for r in still_open.collect()} == {"2025-11-02", "2025-11-05", "2999-01-01"}


def test_nothing_arrived(spark):
    state = new_run_dir(spark, "test-daily-nothing")
    daily_stats.add_batch(spark, staged(spark, LOADS[:0]), 0, state)
    assert daily_stats.published(spark, state).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_the_statement(spark, scale):
    base = data_dir(scale)
    assert_same(streams.run_stream_daily_stats(spark, base), duck(base), daily_stats.STREAM_DAILY_STATS_SQL)


def test_restart_continues_the_same_windows(spark):
    base = data_dir("sf0.001")
    raw = read_input(spark, base, "raw_current_weather")
    middle = F.lit(raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0])
    run = new_run_dir(spark, "test-stream-daily")
    for later in (False, True):
        raw.where((F.unix_micros("loaded_at") > middle) == later).coalesce(1).write.mode("append").parquet(f"{run}/inbox")
        got = daily_stats.stream_daily_stats(
            spark, stage_observations(read_stream(spark, f"{run}/inbox", RAW)), f"{run}/state", f"{run}/checkpoint")
    assert rows_of(got) == rows_of(streams.run_stream_daily_stats(spark, base))
