"""Staging: type the raw JSON envelopes.

Each raw row is parsed once with ``from_json`` into text leaves (a JSON number
arrives as its literal text, a missing key or JSON null as null) and then
typed: the home city's spellings are folded, document times are read in
whichever form they were written, measures are cast leniently.  Nothing is
dropped, so staging is a narrow projection that Catalyst fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyfold.functions.columns import (
    canonical_city,
    first_condition,
    flexible_timestamp,
    text_to_decimal,
    text_to_int,
)
from skyfold.schemas import RAW_FORECAST_DOC, RAW_OBSERVATION_DOC


def parse_observation_docs(raw: DataFrame, *more: str) -> DataFrame:
    """``id, d (parsed document), loaded_at`` and columns named in ``more`` for raw observation envelopes."""
    return raw.select("id", F.from_json("doc", RAW_OBSERVATION_DOC).alias("d"), "loaded_at", *more)


def parse_forecast_docs(raw: DataFrame, *more: str) -> DataFrame:
    """``id, d (parsed document), loaded_at`` and columns named in ``more`` for raw forecast envelopes."""
    return raw.select("id", F.from_json("doc", RAW_FORECAST_DOC).alias("d"), "loaded_at", *more)


def _fail_on_lost_fields(parsed: DataFrame, typed: list, fields: dict[str, str]) -> DataFrame:
    """Project ``typed`` and fail the query on the first present field its conversion turned into null."""
    d = F.col("d")
    out = parsed.select(*typed, *[d[src].alias(f"_src_{src}") for src in fields.values()])
    lost = None
    for name, src in fields.items():
        c = F.col(f"_src_{src}").isNotNull() & F.col(name).isNull()
        lost = c if lost is None else lost | c
    message = F.concat(F.lit("staging cannot convert a field of raw document "), F.col("raw_id"))
    out = out.where(F.coalesce(F.when(lost, F.raise_error(message)).cast("boolean"), F.lit(True)))
    return out.drop(*[f"_src_{src}" for src in fields.values()])


OBSERVATION_TYPED_FIELDS = {"observation_dt": "dt", "mongo_collection_ts": "collected_ts", "temp": "temp",
                            "feels_like": "feels_like", "pressure": "pressure", "humidity": "humidity"}
FORECAST_TYPED_FIELDS = {"forecast_timestamp": "forecast_dt", "mongo_collection_ts": "collection_dt",
                         "temp": "temp", "humidity": "humidity"}


def stage_observations(raw_current_weather: DataFrame, flat_fallback: bool = True, strict: bool = False
                       ) -> DataFrame:
    """Typed observations, one row per raw envelope (11 columns).

    The condition is the first element of the nested ``weather`` array, else
    the flat ``weather_main`` field; ``flat_fallback=False`` reads the nested
    array only.  Unconvertible fields become null; with ``strict=True`` the
    query fails on the first one instead.
    """
    d = F.col("d")
    typed = [
        F.col("id").alias("raw_id"),
        canonical_city(d["city"]).alias("city"),
        d["country"].alias("country"),
        flexible_timestamp(d["dt"]).alias("observation_dt"),
        text_to_decimal(d["temp"]).alias("temp"),
        text_to_decimal(d["feels_like"]).alias("feels_like"),
        text_to_int(d["pressure"]).alias("pressure"),
        text_to_int(d["humidity"]).alias("humidity"),
        first_condition(d["weather"], d["weather_main"] if flat_fallback else None).alias("weather_main"),
        flexible_timestamp(d["collected_ts"]).alias("mongo_collection_ts"),
        F.col("loaded_at").alias("pg_loaded_at"),
    ]
    parsed = parse_observation_docs(raw_current_weather)
    if strict:
        return _fail_on_lost_fields(parsed, typed, OBSERVATION_TYPED_FIELDS)
    return parsed.select(*typed)


def stage_forecasts(raw_forecasts: DataFrame, flat_fallback: bool = True, strict: bool = False) -> DataFrame:
    """Typed forecast steps, one row per raw envelope (9 columns); options as in ``stage_observations``."""
    d = F.col("d")
    typed = [
        F.col("id").alias("raw_id"),
        canonical_city(d["city"]).alias("city"),
        d["country"].alias("country"),
        flexible_timestamp(d["forecast_dt"]).alias("forecast_timestamp"),
        flexible_timestamp(d["collection_dt"]).alias("mongo_collection_ts"),
        text_to_decimal(d["temp"]).alias("temp"),
        text_to_int(d["humidity"]).alias("humidity"),
        first_condition(d["weather"], d["weather_main"] if flat_fallback else None).alias("forecast_weather_main"),
        F.col("loaded_at").alias("pg_loaded_at"),
    ]
    parsed = parse_forecast_docs(raw_forecasts)
    if strict:
        return _fail_on_lost_fields(parsed, typed, FORECAST_TYPED_FIELDS)
    return parsed.select(*typed)


# DuckDB statements of the staging rules over the raw tables, used by the tests
# to check the operators.  Times come out as naive UTC timestamps.
STAGE_OBSERVATIONS_SQL = """
select
  id as raw_id,
  case when lower(json_extract_string(doc, '$.city')) in ('kaliningrad', 'калининград')
       then 'Kaliningrad' else json_extract_string(doc, '$.city') end as city,
  json_extract_string(doc, '$.country') as country,
  case when regexp_full_match(json_extract_string(doc, '$.dt'), '[0-9]+')
       then timezone('UTC', to_timestamp(cast(json_extract_string(doc, '$.dt') as bigint)))
       else timezone('UTC', try_cast(json_extract_string(doc, '$.dt') as timestamptz)) end as observation_dt,
  try_cast(json_extract_string(doc, '$.temp') as decimal(18,6)) as temp,
  try_cast(json_extract_string(doc, '$.feels_like') as decimal(18,6)) as feels_like,
  case when regexp_full_match(json_extract_string(doc, '$.pressure'), '[+-]?[0-9]+')
       then try_cast(json_extract_string(doc, '$.pressure') as int) end as pressure,
  case when regexp_full_match(json_extract_string(doc, '$.humidity'), '[+-]?[0-9]+')
       then try_cast(json_extract_string(doc, '$.humidity') as int) end as humidity,
  coalesce(json_extract_string(doc, '$.weather[0].main'), json_extract_string(doc, '$.weather_main')) as weather_main,
  case when regexp_full_match(json_extract_string(doc, '$.collected_ts'), '[0-9]+')
       then timezone('UTC', to_timestamp(cast(json_extract_string(doc, '$.collected_ts') as bigint)))
       else timezone('UTC', try_cast(json_extract_string(doc, '$.collected_ts') as timestamptz)) end as mongo_collection_ts,
  timezone('UTC', loaded_at) as pg_loaded_at
from raw_current_weather
"""

STAGE_FORECASTS_SQL = """
select
  id as raw_id,
  case when lower(json_extract_string(doc, '$.city')) in ('kaliningrad', 'калининград')
       then 'Kaliningrad' else json_extract_string(doc, '$.city') end as city,
  json_extract_string(doc, '$.country') as country,
  case when regexp_full_match(json_extract_string(doc, '$.forecast_dt'), '[0-9]+')
       then timezone('UTC', to_timestamp(cast(json_extract_string(doc, '$.forecast_dt') as bigint)))
       else timezone('UTC', try_cast(json_extract_string(doc, '$.forecast_dt') as timestamptz)) end as forecast_timestamp,
  case when regexp_full_match(json_extract_string(doc, '$.collection_dt'), '[0-9]+')
       then timezone('UTC', to_timestamp(cast(json_extract_string(doc, '$.collection_dt') as bigint)))
       else timezone('UTC', try_cast(json_extract_string(doc, '$.collection_dt') as timestamptz)) end as mongo_collection_ts,
  try_cast(json_extract_string(doc, '$.temp') as decimal(18,6)) as temp,
  case when regexp_full_match(json_extract_string(doc, '$.humidity'), '[+-]?[0-9]+')
       then try_cast(json_extract_string(doc, '$.humidity') as int) end as humidity,
  coalesce(json_extract_string(doc, '$.weather[0].main'), json_extract_string(doc, '$.weather_main')) as forecast_weather_main,
  timezone('UTC', loaded_at) as pg_loaded_at
from raw_forecasts
"""


# Time fields of each raw document kind, and the typed fields staging converts.
TIME_FIELDS = {"observation": ("dt", "collected_ts"), "forecast": ("forecast_dt", "collection_dt")}
CAST_FIELDS = {
    "observation": (("dt", "time"), ("collected_ts", "time"), ("temp", "decimal"), ("feels_like", "decimal"),
                    ("pressure", "int"), ("humidity", "int")),
    "forecast": (("forecast_dt", "time"), ("collection_dt", "time"), ("temp", "decimal"), ("humidity", "int")),
}


def _fields_long(parsed: DataFrame, fields) -> DataFrame:
    """One row per (raw_id, field) with the field's text (null when missing)."""
    d = F.col("d")
    return parsed.select(
        F.col("id").alias("raw_id"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), d[f].alias("text")) for f in fields])).alias("x"),
    ).select("raw_id", "x.field", "x.text")


def parse_document_times(raw_current_weather: DataFrame, raw_forecasts: DataFrame) -> DataFrame:
    """Every time field of every raw document: its text, the form it was written in and its value."""
    from skyfold.functions.columns import time_form

    rows = _fields_long(parse_observation_docs(raw_current_weather), TIME_FIELDS["observation"]).unionByName(
        _fields_long(parse_forecast_docs(raw_forecasts), TIME_FIELDS["forecast"]))
    return rows.select("raw_id", "field", "text", time_form(F.col("text")).alias("form"),
                       flexible_timestamp(F.col("text")).alias("ts"))


def _converted(text, kind: str):
    if kind == "time":
        return flexible_timestamp(text)
    if kind == "decimal":
        return text_to_decimal(text)
    return text_to_int(text)


def stage_cast_failures(raw_current_weather: DataFrame, raw_forecasts: DataFrame) -> DataFrame:
    """Raw fields that are present and non-null but that staging turns into null."""
    from skyfold.functions.columns import is_digits

    parts = []
    for source, raw, parse in (("observation", raw_current_weather, parse_observation_docs),
                               ("forecast", raw_forecasts, parse_forecast_docs)):
        d = F.col("d")
        fields = CAST_FIELDS[source]
        failed = parse(raw).select(
            F.col("id").alias("raw_id"),
            F.explode(F.array(*[
                F.struct(F.lit(f).alias("field"), d[f].alias("text"),
                         (d[f].isNotNull() & _converted(d[f], kind).isNull()
                          & ~(is_digits(d[f]) if kind == "time" else F.lit(False))).alias("failed"))
                for f, kind in fields])).alias("x"),
        ).where(F.col("x.failed")).select(F.lit(source).alias("source"), "raw_id", "x.field", "x.text")
        parts.append(failed)
    return parts[0].unionByName(parts[1])


def canonical_city_names(raw_current_weather: DataFrame, raw_forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Every distinct city spelling in the raw documents resolved against the city list and its aliases.

    A spelling matches a city when its lower-cased text equals the city's name
    or an alias lower-cased; several matches take the smallest ``city_id``.
    Unmatched spellings keep their text and get a null id.
    """
    from skyfold.operators.serving import city_lookup

    spellings = (
        parse_observation_docs(raw_current_weather).select(F.col("d.city").alias("raw_city"))
        .unionByName(parse_forecast_docs(raw_forecasts).select(F.col("d.city").alias("raw_city")))
        .where(F.col("raw_city").isNotNull())
        .groupBy("raw_city").agg(F.count(F.lit(1)).alias("documents"))
    )
    names = cities.select("city_id", F.col("city").alias("name"))
    resolved = city_lookup(cities).join(names, "city_id")
    return (
        spellings.join(resolved, F.lower(spellings["raw_city"]) == resolved["spelling"], "left")
        .select("raw_city", F.coalesce("name", "raw_city").alias("city"), "city_id", "documents")
    )


def _time_sql(text: str) -> str:
    return (f"case when regexp_full_match({text}, '[0-9]+') then timezone('UTC', to_timestamp(cast({text} as bigint)))"
            f" else timezone('UTC', try_cast({text} as timestamptz)) end")


def _form_sql(text: str) -> str:
    return (f"case when {text} is null then 'missing' when regexp_full_match({text}, '[0-9]+') then 'epoch' "
            f"when try_cast({text} as timestamptz) is not null then 'text' else 'unreadable' end")


def _parse_times_sql() -> str:
    parts = []
    for source, table in (("observation", "raw_current_weather"), ("forecast", "raw_forecasts")):
        for f in TIME_FIELDS[source]:
            t = f"json_extract_string(doc, '$.{f}')"
            parts.append(f"select id as raw_id, '{f}' as field, {t} as text, {_form_sql(t)} as form, "
                         f"{_time_sql(t)} as ts from {table}")
    return "\nunion all\n".join(parts)


def _cast_failures_sql() -> str:
    parts = []
    for source, table in (("observation", "raw_current_weather"), ("forecast", "raw_forecasts")):
        for f, kind in CAST_FIELDS[source]:
            t = f"json_extract_string(doc, '$.{f}')"
            if kind == "time":
                bad = f"not regexp_full_match({t}, '[0-9]+') and try_cast({t} as timestamptz) is null"
            elif kind == "decimal":
                bad = f"try_cast({t} as decimal(18,6)) is null"
            else:
                bad = f"not regexp_full_match({t}, '[+-]?[0-9]+')"
            parts.append(f"select '{source}' as source, id as raw_id, '{f}' as field, {t} as text from {table} "
                         f"where {t} is not null and {bad}")
    return "\nunion all\n".join(parts)


PARSE_DOCUMENT_TIMES_SQL = _parse_times_sql()
STAGE_CAST_FAILURES_SQL = _cast_failures_sql()

CANONICAL_CITY_NAMES_SQL = """
with spellings as (
  select raw_city, count(*) as documents from (
    select json_extract_string(doc, '$.city') as raw_city from raw_current_weather
    union all select json_extract_string(doc, '$.city') from raw_forecasts
  ) where raw_city is not null group by all
), lookup as (
  select lower(s) as spelling, min(city_id) as city_id
  from (select city_id, unnest(list_prepend(city, coalesce(aliases, []))) as s from cities)
  where s is not null group by all
)
select sp.raw_city, coalesce(c.city, sp.raw_city) as city, l.city_id, sp.documents
from spellings sp left join lookup l on lower(sp.raw_city) = l.spelling left join cities c on c.city_id = l.city_id
"""
