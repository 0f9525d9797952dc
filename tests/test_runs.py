"""Written runs: incremental refreshes, snapshots, full refresh, transform and hourly runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.operators import history, marts, staging
from skyfold.plans import runs
from skyfold.plans.inputs import Inputs
from skyfold.schemas import DAILY_STATS, RAW
from skyfold.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("refresh_observation_history", runs.run_refresh_observation_history, runs.REFRESH_OBSERVATION_HISTORY_SQL),
    ("refresh_forecast_history", runs.run_refresh_forecast_history, runs.REFRESH_FORECAST_HISTORY_SQL),
    ("refresh_daily_stats_mart", runs.run_refresh_daily_stats_mart, runs.REFRESH_DAILY_STATS_MART_SQL),
    ("append_accuracy_snapshot", runs.run_append_accuracy_snapshot, runs.APPEND_ACCURACY_SNAPSHOT_SQL),
    ("latest_accuracy_view", runs.run_latest_accuracy_view, runs.LATEST_ACCURACY_VIEW_SQL),
    ("full_refresh_warehouse", runs.run_full_refresh_warehouse, runs.FULL_REFRESH_WAREHOUSE_SQL),
    ("transform_run", runs.run_transform_run, runs.TRANSFORM_RUN_SQL),
    ("replay_report", lambda spark, base: history.replay_report(Inputs(spark, base).stg_observations), runs.REPLAY_HISTORY_BY_BATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, run, sql):
    base = data_dir(scale)
    assert_same(run(spark, base), duck(base), sql)


def test_replay_job_matches_its_statement(spark):
    base = data_dir("sf0.001")
    assert_same(runs.run_replay_history_by_batch(spark, base), duck(base), runs.REPLAY_HISTORY_BY_BATCH_SQL)


def _raw(spark, rows):
    # Made-up raw envelopes for the test.
    return spark.createDataFrame(rows, RAW)


def test_upsert_last_load_wins_and_mark(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2)
    first = _raw(spark, [("a", '{"city": "Oslo", "dt": 1735689600, "temp": 1}', t1),
                         ("b", '{"city": "Oslo", "dt": 1735693200, "temp": 5}', t1)])
    path = str(tmp_path / "h")
    history.upsert_observations(spark, staging.stage_observations(first), path)
    second = first.unionByName(_raw(spark, [("c", '{"city": "OSLO", "dt": 1735689600, "temp": 2}', t2),
                                            ("d", '{"city": "Oslo", "dt": 1735689600, "temp": 3}', t2),
                                            ("e", '{"city": "Oslo", "dt": 1735689600, "temp": 9}', t1)]))
    history.upsert_observations(spark, staging.stage_observations(second), path)
    got = {(r.city, float(r.temp)) for r in history.read_observation_history(spark, path).collect()}
    # c and d share a key and a load time; d wins on raw_id.  e sits at the mark and is skipped.
    assert got == {("Oslo", 3.0), ("Oslo", 5.0), ("OSLO", 2.0)}
    before = rows_of(history.read_observation_history(spark, path))
    history.upsert_observations(spark, staging.stage_observations(second), path)
    assert rows_of(history.read_observation_history(spark, path)) == before


def test_incremental_equals_full_rebuild(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    for cut_days in (3, 7):
        cut = i.warehouse_as_of - dt.timedelta(days=cut_days)
        got = runs.refresh_history_with_cut(spark, i, cut, forecasts=False)
        assert rows_of(got) == rows_of(i.observation_history)


def test_daily_stats_refresh_keeps_older_dates(spark, tmp_path):
    as_of = dt.datetime(2025, 1, 31, 12)
    hist = spark.createDataFrame(
        [("X", dt.datetime(2025, 1, 28, 0, 0, 0), 1.0), ("X", dt.datetime(2025, 1, 27, 23, 59, 59), 1.0)],
        "city string, observation_dt timestamp, temp double").withColumn("temp", F.col("temp").cast("decimal(18,6)"))
    path = str(tmp_path / "mart")
    marts.refresh_daily_stats(spark, hist.limit(0), path, as_of - dt.timedelta(days=1))
    marts.refresh_daily_stats(spark, hist, path, as_of - dt.timedelta(days=1), full_refresh=True)
    late = hist.unionByName(spark.createDataFrame(
        [("X", dt.datetime(2025, 1, 28, 5), 3.0), ("X", dt.datetime(2025, 1, 27, 5), 3.0)],
        "city string, observation_dt timestamp, temp double").withColumn("temp", F.col("temp").cast("decimal(18,6)")))
    marts.refresh_daily_stats(spark, late, path, as_of)
    rows = {r.stat_date.day: r.records_count for r in tables.read_table(spark, path, DAILY_STATS).collect()}
    assert rows == {28: 2, 27: 1}


def test_snapshot_skips_repeated_run_time(spark, tmp_path):
    i = Inputs(spark, data_dir("sf0.001"))
    path = str(tmp_path / "acc")
    as_of = i.warehouse_as_of
    n1 = marts.append_accuracy(spark, i.observation_history, i.forecast_history, path, as_of)
    assert n1 > 0
    assert marts.append_accuracy(spark, i.observation_history, i.forecast_history, path, as_of) == 0
    assert spark.read.parquet(path).count() == n1


def test_replay_commits_and_resumes(spark, tmp_path):
    i = Inputs(spark, data_dir("sf0.001"))
    hours = sorted(r[0] for r in i.stg_observations.select(history.batch_hour().alias("h")).distinct().collect())
    raw = i.raw_current_weather.where(F.date_trunc("hour", "loaded_at") <= F.lit(hours[5]))
    stg = staging.stage_observations(raw)
    hpath, lpath = str(tmp_path / "h"), str(tmp_path / "log")
    history.replay_batches(spark, raw, hpath, lpath, max_commits=3, hours_per_commit=1)
    log = history.replay_batches(spark, raw, hpath, lpath, hours_per_commit=2)
    got = sorted((r.batch_hour, r.new_rows, r.history_rows) for r in log.collect())
    want = sorted((r.batch_hour, r.new_rows, r.history_rows) for r in history.replay_report(stg).collect())
    assert got == want and len(got) == 6
    assert rows_of(history.read_observation_history(spark, hpath)) == rows_of(history.observation_history(stg))


def test_a_commit_of_the_replay_takes_few_jobs(spark, tmp_path):
    raw, n = Inputs(spark, data_dir("sf0.001")).raw_current_weather, []
    for commits in (1, 5):
        spark.sparkContext.setJobGroup(f"replay-{commits}", "counts jobs")
        history.replay_batches(spark, raw, str(tmp_path / f"h{commits}"), str(tmp_path / f"log{commits}"), max_commits=commits)
        n.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay-{commits}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 4 <= n[1] - n[0] <= 4 * 5


def test_hourly_run_rerun_writes_nothing(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    from skyfold.session import new_run_dir

    wh = new_run_dir(spark, "test-warehouse")
    runs.seed_warehouse(i, wh, ("current_weather", "forecasts", "raw_current_weather", "raw_forecasts"))
    as_of = i.api_payloads.agg(F.max("requested_at")).first()[0]
    first = {r.step: r.rows_written for r in runs.hourly_collection_run(spark, wh, i.api_payloads, as_of).collect()}
    assert set(first) == {"ingest", "load", "transform"} and first["ingest"] > 0
    raw_before = spark.read.parquet(f"{wh}/raw_current_weather").count()
    again = {r.step: r.rows_written for r in runs.hourly_collection_run(spark, wh, i.api_payloads, as_of).collect()}
    assert again == first
    assert spark.read.parquet(f"{wh}/raw_current_weather").count() == raw_before


def test_hourly_run_resumes_at_the_unfinished_step(spark, monkeypatch):
    i = Inputs(spark, data_dir("sf0.001"))
    from skyfold.session import new_run_dir

    wh = new_run_dir(spark, "test-warehouse")
    runs.seed_warehouse(i, wh, ("current_weather", "forecasts", "raw_current_weather", "raw_forecasts"))
    as_of = i.api_payloads.agg(F.max("requested_at")).first()[0]

    def stop(*args, **kwargs):
        raise RuntimeError("stopped during transform")

    real_transform = runs.transform
    monkeypatch.setattr(runs, "transform", stop)
    with pytest.raises(RuntimeError):
        runs.hourly_collection_run(spark, wh, i.api_payloads, as_of)
    landed = spark.read.parquet(f"{wh}/current_weather").count()
    raw = spark.read.parquet(f"{wh}/raw_current_weather").count()
    monkeypatch.setattr(runs, "transform", real_transform)
    steps = {r.step: r.rows_written for r in runs.hourly_collection_run(spark, wh, i.api_payloads, as_of).collect()}
    assert set(steps) == {"ingest", "load", "transform"}
    assert spark.read.parquet(f"{wh}/current_weather").count() == landed
    assert spark.read.parquet(f"{wh}/raw_current_weather").count() == raw
