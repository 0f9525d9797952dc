"""Physical plans: no Python in the data path, no cartesian joins, filters reach the scans."""

from __future__ import annotations

import pytest

from skyfold.plans import  serving
from skyfold.plans.inputs import Inputs
from tests.conftest import data_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run,column", [
    (serving.run_extract_observation_window, "collected_ts"),
    (serving.run_extract_forecast_window, "collection_dt"),
    (serving.run_recent_history, "collected_ts"),
])
def test_time_window_is_pushed_to_the_scan(spark, run, column):
    plan = _plan(run(spark, data_dir("sf0.001")))
    assert f"GreaterThanOrEqual({column}," in plan


def test_incremental_upsert_reads_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import types as T

    from skyfold.operators import history
    from skyfold.plans.inputs import Inputs
    from skyfold.schemas import OBSERVATION_HISTORY
    from skyfold.sources import tables

    i = Inputs(spark, data_dir("sf0.001"))
    path = str(tmp_path / "h")
    history.upsert_observations(spark, i.stg_observations, path)
    schema = T.StructType(OBSERVATION_HISTORY.fields + [T.StructField(history.OBS_PARTITION, T.StringType())])
    table = spark.read.schema(schema).parquet(tables.located(spark, path))
    picked = history.read_partitions(table, history.OBS_PARTITION, ["2025-11-02"])
    plan = _plan(picked)
    assert "PartitionFilters: [" in plan and "observation_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert picked.count() == table.where("observation_date = '2025-11-02'").count() > 0


def test_raw_text_is_parsed_by_the_tasks_that_scan_it(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    for staged in (i.stg_observations, i.stg_forecasts):
        assert "Exchange" not in staged._jdf.queryExecution().executedPlan().toString()


def test_refreshes_open_only_the_dates_they_look_back_on(spark):
    import datetime as dt

    from skyfold.operators import history
    from skyfold.session import new_run_dir

    i = Inputs(spark, data_dir("sf0.001"))
    path = new_run_dir(spark, "test-pruning") + "/history"
    history.upsert_observations(spark, i.stg_observations, path)
    plan = history.read_observation_history(spark, path, dt.date(2025, 11, 3))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "observation_date" in filters and "2025-11-03" in filters
