"""Repair the landing store: find documents with invented values, and type lost ones from their raw copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skyfold.functions.columns import flexible_timestamp, integral_int, is_json_object, only_json_value
from skyfold.schemas import CURRENT_WEATHER, FORECASTS
from skyfold.operators.staging import parse_forecast_docs, parse_observation_docs

# The descriptions that the random generator of the old collector chose from.
INVENTED_DESCRIPTIONS = ("ясно", "облачно", "легкий дождь", "снег")
INVENTED_STEP_SECONDS = 3 * 3600
INVENTED_LAST_STEP = 16

#: For either landing table, its name among the sources, and its columns for the time described and the time of collection.
SOURCES = {"current_weather": ("observation", "dt", "collected_ts"), "forecasts": ("forecast", "forecast_dt", "collection_dt")}


def mark_invented(docs: DataFrame, table: str) -> DataFrame:
    """Landing documents with ``invented``: true for those with made-up values, else false.

    Their description is one of four, and their time follows from the time of
    collection: it is the same second, or for forecasts a whole number of steps
    later.
    """
    _, event, collected = SOURCES[table]
    later = F.col(event) - F.unix_seconds(collected)
    last = INVENTED_LAST_STEP * INVENTED_STEP_SECONDS if table == "forecasts" else 0
    derived = later.between(0, last) & (later % INVENTED_STEP_SECONDS == 0)
    return docs.withColumn("invented", F.coalesce(
        F.col("weather_description").isin(*INVENTED_DESCRIPTIONS) & derived, F.lit(False)))


def invented_by_day(marked: dict[str, DataFrame]) -> DataFrame:
    """Per source and UTC day of collection: documents, invented ones, and the mean temperature with and without them."""
    parts = [docs.select(F.lit(SOURCES[table][0]).alias("source"), F.to_date(SOURCES[table][2]).alias("day"), "temp", "invented")
             for table, docs in marked.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("invented").alias("invented"), F.avg("temp").alias("avg_temp"),
        F.avg(F.when(~F.col("invented"), F.col("temp"))).alias("avg_temp_kept"))


def _number(text: Column) -> Column:
    """A number from text written as a JSON number; anything else is null."""
    return F.when(text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def _event_seconds(text: Column) -> Column:
    """Epoch seconds: whole numbers as they are, other times read as in staging and rounded down."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long")).otherwise(F.unix_seconds(flexible_timestamp(text)))


def type_lost_documents(raw: DataFrame, table: str) -> DataFrame:
    """Raw copies typed as landing documents, with the ``reason`` why one can't be restored, else null.

    The reason is ``no_object`` for text that isn't one JSON object, or
    ``no_collection_time``.  Of copies with one id, the first loaded counts.
    ``event_dt`` and ``collected_at`` hold the times that the landing tables
    name differently; fields that are missing or don't fit are null.
    """
    source, event, collected = SOURCES[table]
    first = raw.groupBy("id").agg(F.min(F.struct("loaded_at", "doc")).alias("first")).select("id", "first.*")
    parse = parse_observation_docs if table == "current_weather" else parse_forecast_docs
    parsed = parse(first.withColumn("is_object", is_json_object(only_json_value(F.col("doc")))), "is_object")
    d, kind = F.col("d"), {f.name: f.dataType.typeName() for f in (*CURRENT_WEATHER.fields, *FORECASTS.fields)}
    own = {f.name for f in (CURRENT_WEATHER if table == "current_weather" else FORECASTS).fields}
    weather = F.get(d["weather"], 0)

    def measure(name: str) -> Column:
        as_type = integral_int if kind[name] == "integer" else lambda c: c
        value = as_type(_number(d[name])) if name in own else F.lit(None).cast(kind[name])
        return value.alias(name)

    collected_at = flexible_timestamp(d[collected])
    return parsed.select(
        F.lit(source).alias("source"), F.col("id").alias("_id"), d["city"].alias("city"), d["country"].alias("country"),
        _event_seconds(d[event]).alias("event_dt"), collected_at.alias("collected_at"),
        *map(measure, ("temp", "feels_like", "pressure", "humidity", "wind_speed", "wind_deg")),
        F.coalesce(weather["main"], d["weather_main"]).alias("weather_main"),
        F.coalesce(weather["description"], d["weather_description"]).alias("weather_description"),
        *map(measure, ("clouds", "visibility", "pop")),
        flexible_timestamp(d["created_at"]).alias("created_at"),
        F.when(~F.col("is_object"), F.lit("no_object")).when(collected_at.isNull(), F.lit("no_collection_time")).alias("reason"))


def as_landing(restored: DataFrame, table: str) -> DataFrame:
    """Restored documents of one source in the layout of their landing table."""
    source, event, collected = SOURCES[table]
    rows = restored.where(F.col("source") == source).withColumnsRenamed({"event_dt": event, "collected_at": collected})
    return rows.select(*(CURRENT_WEATHER if table == "current_weather" else FORECASTS).names)


# DuckDB statements over whole tables.
QUARANTINE_INVENTED_DOCUMENTS_SQL = """
with d as (
  select 'observation' as source, collected_ts as collected, temp, weather_description,
         dt = floor(epoch_us(collected_ts) / 1000000) as derived from current_weather
  union all
  select 'forecast', collection_dt, temp, weather_description,
         list_contains(range(0, 49, 3), (forecast_dt - floor(epoch_us(collection_dt) / 1000000)) / 3600) from forecasts),
m as (select source, cast(timezone('UTC', collected) as date) as day, temp,
             coalesce(derived and weather_description in ('ясно', 'облачно', 'легкий дождь', 'снег'), false) as invented from d)
select source, day, count(*) as documents, count(*) filter (where invented) as invented, avg(temp) as avg_temp,
       avg(temp) filter (where not invented) as avg_temp_kept
from m group by all
"""


def _restore_sql() -> str:
    def time(name: str) -> str:
        return (f"case when regexp_full_match(doc->>'$.{name}', '[0-9]+') then to_timestamp(cast(doc->>'$.{name}' as bigint)) "
                f"else try_cast(doc->>'$.{name}' as timestamptz) end")

    def number(name: str, integral: bool) -> str:
        value = f"try_cast(doc->>'$.{name}' as double)"
        return f"case when {value} = floor({value}) then try_cast({value} as int) end" if integral else value

    parts = []
    for table, (source, event, collected) in SOURCES.items():
        visibility = number("visibility", True) if source == "observation" else "cast(null as int)"
        pop = number("pop", False) if source == "forecast" else "cast(null as double)"
        parts.append(f"""
select '{source}' as source, id as _id, doc->>'$.city' as city, doc->>'$.country' as country,
       case when regexp_full_match(doc->>'$.{event}', '-?[0-9]+') then cast(doc->>'$.{event}' as bigint)
            else cast(floor(epoch_us({time(event)}) / 1000000) as bigint) end as event_dt,
       timezone('UTC', {time(collected)}) as collected_at, {number('temp', False)} as temp,
       {number('feels_like', False)} as feels_like, {number('pressure', True)} as pressure,
       {number('humidity', True)} as humidity, {number('wind_speed', False)} as wind_speed, {number('wind_deg', True)} as wind_deg,
       coalesce(doc->>'$.weather[0].main', doc->>'$.weather_main') as weather_main,
       coalesce(doc->>'$.weather[0].description', doc->>'$.weather_description') as weather_description,
       {number('clouds', True)} as clouds, {visibility} as visibility, {pop} as pop,
       timezone('UTC', {time('created_at')}) as created_at
from raw_{table} where id not in (select _id from {table}) and json_type(doc) = 'OBJECT' and {time(collected)} is not null""")
    return "\nunion all\n".join(parts)


RESTORE_LANDING_DOCUMENTS_SQL = _restore_sql()
