"""The backfill of missed documents: its statement, planted documents, reruns, and runs that stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.operators import history, marts, staging
from skyfold.plans import backfill, runs
from skyfold.schemas import CURRENT_WEATHER, DAILY_STATS, FORECASTS, RAW
from skyfold.session import new_run_dir
from skyfold.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_its_statement(spark, scale):
    base = data_dir(scale)
    assert assert_same(backfill.run_backfill_late_documents(spark, base), duck(base), backfill.BACKFILL_LATE_DOCUMENTS_SQL) > 0


DAY = 1_760_054_400  # a midnight in UTC
LOADED = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)


def doc(spark, schema, **fields):
    """One made-up landing document."""
    return spark.createDataFrame([tuple(fields.get(name) for name in schema.names)], schema)


@pytest.fixture
def warehouse(spark):
    """Two days of one city, one observation each."""
    wh = new_run_dir(spark, "test-backfill")
    raw = spark.createDataFrame([(str(d), f'{{"city": "Oslo", "dt": {DAY + d * 86400}, "temp": 4}}', LOADED) for d in (0, 1)], RAW)
    raw.write.parquet(f"{wh}/raw_current_weather")
    raw.limit(0).write.parquet(f"{wh}/raw_forecasts")
    history.upsert_observations(spark, staging.stage_observations(raw), f"{wh}/{runs.OBS_HISTORY}")
    history.upsert_forecasts(spark, staging.stage_forecasts(raw.limit(0)), f"{wh}/{runs.FC_HISTORY}")
    runs.refresh_marts(spark, wh, LOADED)
    return wh


def missed(spark):
    collected = dt.datetime(2025, 10, 10, 5, tzinfo=dt.timezone.utc)
    return (doc(spark, CURRENT_WEATHER, _id="late", city="Oslo", dt=DAY + 60, temp=8.0, collected_ts=collected),
            doc(spark, FORECASTS, _id="late", city="Oslo", forecast_dt=DAY + 3600, temp=1.0, collection_dt=collected))


WANT = (dt.date(2025, 10, 10), "Oslo", 1, 2, 4.0, 6.0, 0, 1)


def days_of(spark, wh):
    return {r.stat_date.day: (r.avg_temp, r.dbt_updated_at) for r in tables.read_table(spark, f"{wh}/{runs.DAILY_STATS}", DAILY_STATS).collect()}


def test_a_late_document_changes_exactly_its_own_dates(spark, warehouse):
    before, as_of = days_of(spark, warehouse), LOADED + dt.timedelta(hours=1)
    got = backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of)
    assert [tuple(r) for r in got.collect()] == [WANT]
    after = days_of(spark, warehouse)
    assert after[11] == before[11] and after[10][0] == 6.0
    state = rows_of(history.read_observation_history(spark, f"{warehouse}/{runs.OBS_HISTORY}"))
    for later in (0, 1):
        assert backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of + dt.timedelta(hours=later)).count() == 0
    assert days_of(spark, warehouse) == after
    assert rows_of(history.read_observation_history(spark, f"{warehouse}/{runs.OBS_HISTORY}")) == state
    raw = tables.read_table(spark, f"{warehouse}/raw_current_weather", RAW)
    assert rows_of(history.observation_history(staging.stage_observations(raw))) == state


def test_days_outside_the_range_are_left(spark, warehouse):
    got = backfill.backfill_late_documents(spark, warehouse, *missed(spark), LOADED + dt.timedelta(hours=1), first_day=dt.date(2025, 10, 11))
    assert got.count() == 0 and tables.read_table(spark, f"{warehouse}/raw_forecasts", RAW).count() == 0


@pytest.mark.parametrize("module, step", [(history, "upsert_forecasts"), (marts, "replace_days"), (marts, "append_accuracy"), (tables, "append")])
def test_a_stopped_backfill_is_continued(spark, warehouse, monkeypatch, module, step):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    as_of = LOADED + dt.timedelta(hours=1)
    with monkeypatch.context() as patch:
        patch.setattr(module, step, stop)
        with pytest.raises(RuntimeError):
            backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of)
    got = backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of)
    assert [tuple(r) for r in got.collect()] == [WANT]
    assert tables.read_table(spark, f"{warehouse}/raw_current_weather", RAW).where(F.col("id") == "late").count() == 1


def test_a_backfill_stopped_between_the_raw_tables_is_continued(spark, warehouse, monkeypatch):
    as_of, append = LOADED + dt.timedelta(hours=1), tables.append

    def stop(rows, path, *args, **kwargs):
        if path.endswith("raw_forecasts"):
            raise RuntimeError("stopped for the test")
        append(rows, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "append", stop)
        with pytest.raises(RuntimeError):
            backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of)
    assert [tuple(r) for r in backfill.backfill_late_documents(spark, warehouse, *missed(spark), as_of).collect()] == [WANT]
    for name in ("raw_current_weather", "raw_forecasts"):
        assert tables.read_table(spark, f"{warehouse}/{name}", RAW).where(F.col("id") == "late").count() == 1


def test_raw_tables_are_searched_once(spark, warehouse, monkeypatch):
    """Only a continued run has to ask again which documents the raw tables hold."""
    read, opened = tables.read_table, []
    monkeypatch.setattr(tables, "read_table", lambda spark, path, schema: opened.append(path.rsplit("/", 1)[1]) or read(spark, path, schema))
    assert backfill.backfill_late_documents(spark, warehouse, *missed(spark), LOADED + dt.timedelta(hours=1)).count() == 1
    assert sorted(name for name in opened if name.startswith("raw_")) == ["raw_current_weather", "raw_forecasts"]
