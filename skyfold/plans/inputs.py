"""Input tables of one folder and the models every warehouse job derives from them."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import history, staging
from skyfold.runtime import landing_as_of, warehouse_as_of
from skyfold.session import configure
from skyfold.sources.tables import read_input


class Inputs:
    """Lazily read input tables and the models built from the whole raw layer.

    JSON text is parsed by the tasks that scan it.  Where a table is a few large
    files with one row group each, ``parse_tasks`` deals its rows out to that
    many tasks first, which sends all text over the network once.
    """

    def __init__(self, spark: SparkSession, base_dir: str, parse_tasks: int | None = None):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.parse_tasks = parse_tasks

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.base_dir, name)

    def _text_table(self, name: str) -> DataFrame:
        rows = self.table(name)
        return rows if self.parse_tasks is None else rows.repartition(self.parse_tasks)

    @cached_property
    def raw_current_weather(self) -> DataFrame:
        return self._text_table("raw_current_weather")

    @cached_property
    def raw_forecasts(self) -> DataFrame:
        return self._text_table("raw_forecasts")

    @cached_property
    def current_weather(self) -> DataFrame:
        return self.table("current_weather")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self.table("forecasts")

    @cached_property
    def api_payloads(self) -> DataFrame:
        return self._text_table("api_payloads")

    @cached_property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @cached_property
    def stg_observations(self) -> DataFrame:
        return staging.stage_observations(self.raw_current_weather)

    @cached_property
    def stg_forecasts(self) -> DataFrame:
        return staging.stage_forecasts(self.raw_forecasts)

    @cached_property
    def observation_history(self) -> DataFrame:
        return history.observation_history(self.stg_observations)

    @cached_property
    def forecast_history(self) -> DataFrame:
        return history.forecast_history(self.stg_forecasts)

    @cached_property
    def warehouse_as_of(self) -> _dt.datetime:
        return warehouse_as_of(self.raw_current_weather, self.raw_forecasts)

    @cached_property
    def landing_as_of(self) -> _dt.datetime:
        return landing_as_of(self.current_weather, self.forecasts)
