"""Unbroken spells of one weather condition.

Spells are found within chunks of time, so no task sorts all observations of a
city.  A spell that reaches over a chunk's end is put together from one row per
chunk: where the next chunk begins with the same condition, its first spell takes
over the start of the last one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skyfold.operators.history import OBSERVATION_HISTORY_SQL

CHUNK_DAYS = 30


def condition_spells(observation_history: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """One row per longest run of successive observations of a city with the same condition.

    ``started_at`` and ``ended_at`` are its first and last observation time,
    ``next_weather_main`` is the condition that followed.  Neither midnight nor
    time without observations ends a spell.  Rows without city, time or
    condition count as not observed.
    """
    seconds = F.unix_seconds("observation_dt")
    rows = observation_history.dropna(subset=["city", "observation_dt", "weather_main"]).select(
        "city", F.floor(seconds / (chunk_days * 86400)).alias("chunk"), "observation_dt", "weather_main")
    in_time = Window.partitionBy("city", "chunk").orderBy("observation_dt")
    changed = F.coalesce((F.lag("weather_main").over(in_time) != F.col("weather_main")).cast("int"), F.lit(1))
    numbered = rows.withColumn("changed", changed).withColumn("part", F.sum("changed").over(in_time))
    parts = numbered.groupBy("city", "chunk", "part").agg(
        F.min("observation_dt").alias("started_at"), F.max("observation_dt").alias("ended_at"),
        F.first("weather_main").alias("weather_main"), F.count(F.lit(1)).alias("observations"))

    # One row per chunk from here on.
    by_chunk = Window.partitionBy("city").orderBy("chunk")
    ends = parts.groupBy("city", "chunk").agg(
        F.min(F.struct("part", "weather_main")).alias("first"), F.max(F.struct("part", "weather_main", "started_at")).alias("last"))
    goes_on = F.coalesce(F.lag("last.weather_main").over(by_chunk) == F.col("first.weather_main"), F.lit(False))
    joined = ends.withColumn("goes_on", goes_on).withColumn("following", F.lead("first.weather_main").over(by_chunk))
    begun_here = F.when((F.col("last.part") > 1) | ~F.col("goes_on"), F.col("last.started_at"))
    open_since = F.last(begun_here, ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    borders = joined.select("city", "chunk", F.when(F.col("goes_on"), open_since).alias("open_since"), "following")

    next_part = F.lead("weather_main").over(Window.partitionBy("city", "chunk").orderBy("part"))
    pieces = parts.withColumn("next_part", next_part).join(borders, ["city", "chunk"]).select(
        "city", F.coalesce(F.when(F.col("part") == 1, F.col("open_since")), "started_at").alias("started_at"),
        "ended_at", "weather_main", "observations", F.coalesce("next_part", "following").alias("next"))
    return pieces.groupBy("city", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.first("weather_main").alias("weather_main"),
        F.sum("observations").alias("observations"), F.max_by("next", "ended_at").alias("next_weather_main"))


# DuckDB statement of the spells in the whole observation history.
CONDITION_SPELLS_SQL = f"""
with h as (select * from ({OBSERVATION_HISTORY_SQL})
           where city is not null and observation_dt is not null and weather_main is not null),
marked as (select *, weather_main is distinct from lag(weather_main) over (partition by city order by observation_dt) as changed
           from h),
numbered as (select *, sum(changed::int) over (partition by city order by observation_dt) as spell from marked),
spells as (select city, spell, min(observation_dt) as started_at, max(observation_dt) as ended_at,
                  any_value(weather_main) as weather_main, count(*) as observations from numbered group by all)
select city, started_at, ended_at, weather_main, observations,
       lead(weather_main) over (partition by city order by spell) as next_weather_main
from spells
"""
