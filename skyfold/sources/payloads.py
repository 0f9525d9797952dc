"""API payloads: validate, quarantine, flatten and explode delivered responses.

Each response body is parsed once into a ``VARIANT`` (``try_parse_json``), whose
binary form lets every field be read by path without re-parsing and tells a
missing key (SQL null) from a JSON null (variant null), which the collector's
defaults depend on.  Repeated deliveries of one ``payload_id`` are identical
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skyfold.functions.columns import integral_int, is_json_object, only_json_value

# Defaults the collector applies when a key is missing (not when it is null).
DEFAULT_CITY = "Kaliningrad"
DEFAULT_COUNTRY = "RU"
DEFAULT_CLOUDS = 0
DEFAULT_VISIBILITY = 10000
DEFAULT_POP = 0.0

# Rejection reasons, in the order they are tested.
REASONS = ("http_status", "no_body", "invalid_json", "empty_weather", "null_main")


def distinct_payloads(api_payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id`` (re-delivered files are identical copies)."""
    return api_payloads.dropDuplicates(["payload_id"])


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _present(v: Column, path: str) -> Column:
    """The key exists (its value may be JSON null)."""
    return _get(v, path, "variant").isNotNull()


def _null_or_missing(v: Column, path: str) -> Column:
    x = _get(v, path, "variant")
    return x.isNull() | F.is_variant_null(x)


def _no_conditions(v: Column, path: str = "$.weather") -> Column:
    arr = _get(v, path, "array<variant>")
    return arr.isNull() | (F.size(arr) == 0)


def _defaulted(v: Column, path: str, typ: str, default, parent: str | None = None) -> Column:
    """The field, or ``default`` when the key is missing; a JSON null stays null."""
    value = _get(v, path, typ)
    out = F.when(_present(v, path), value)
    if parent is not None:
        p = _get(v, parent, "variant")
        out = out.when(p.isNotNull() & F.is_variant_null(p), F.lit(None))
    return out.otherwise(F.lit(default))


def _int(v: Column, path: str) -> Column:
    return integral_int(_get(v, path, "double"))


def _seconds(v: Column, path: str) -> Column:
    """A whole number of seconds; a number with a fraction is null."""
    d = _get(v, path, "double")
    return F.when(d == F.floor(d), _get(v, path, "bigint"))


def with_rejection(api_payloads: DataFrame) -> DataFrame:
    """Distinct payloads with ``v`` (parsed body) and ``reason`` (null when accepted)."""
    p = distinct_payloads(api_payloads).withColumn("v", only_json_value(F.col("body")))
    v = F.col("v")
    items = _get(v, "$.list", "array<variant>")
    weather_endpoint = F.col("endpoint") == "weather"
    forecast_endpoint = F.col("endpoint") == "forecast"
    empty_weather = (weather_endpoint & _no_conditions(v)) | (
        forecast_endpoint & F.coalesce(F.exists(items, lambda x: _no_conditions(x)), F.lit(False)))
    null_main = (weather_endpoint & _null_or_missing(v, "$.main")) | (
        forecast_endpoint & F.coalesce(F.exists(items, lambda x: _null_or_missing(x, "$.main")), F.lit(False)))
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~is_json_object(v), F.lit("invalid_json"))
        .when(empty_weather, F.lit("empty_weather"))
        .when(null_main, F.lit("null_main"))
    )
    return p.withColumn("reason", reason)


def quarantine_payloads(api_payloads: DataFrame) -> DataFrame:
    """Rejected responses, once per ``payload_id``, with the first reason that applies."""
    return with_rejection(api_payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "endpoint", "city_id", "requested_at", "reason")


def _accepted(checked: DataFrame, endpoint: str) -> DataFrame:
    return checked.where(F.col("reason").isNull() & (F.col("endpoint") == endpoint))


def flatten_observation_rows(checked: DataFrame) -> DataFrame:
    """Accepted current-weather responses as flat observation documents."""
    v = F.col("v")
    return _accepted(checked, "weather").select(
        "payload_id",
        _defaulted(v, "$.name", "string", DEFAULT_CITY).alias("city"),
        _defaulted(v, "$.sys.country", "string", DEFAULT_COUNTRY, parent="$.sys").alias("country"),
        _seconds(v, "$.dt").alias("dt"),
        _get(v, "$.main.temp", "double").alias("temp"),
        _get(v, "$.main.feels_like", "double").alias("feels_like"),
        _int(v, "$.main.pressure").alias("pressure"),
        _int(v, "$.main.humidity").alias("humidity"),
        _get(v, "$.wind.speed", "double").alias("wind_speed"),
        _int(v, "$.wind.deg").alias("wind_deg"),
        _get(v, "$.weather[0].main", "string").alias("weather_main"),
        _get(v, "$.weather[0].description", "string").alias("weather_description"),
        F.when(_present(v, "$.clouds.all"), _int(v, "$.clouds.all"))
        .when(_present(v, "$.clouds") & F.is_variant_null(_get(v, "$.clouds", "variant")), F.lit(None))
        .otherwise(F.lit(DEFAULT_CLOUDS)).cast("int").alias("clouds"),
        F.when(_present(v, "$.visibility"), _int(v, "$.visibility"))
        .otherwise(F.lit(DEFAULT_VISIBILITY)).cast("int").alias("visibility"),
        F.col("requested_at").alias("collected_ts"),
    )


def explode_forecast_rows(checked: DataFrame) -> DataFrame:
    """Accepted forecast responses as one document per list item (``pos`` 0-based)."""
    v = F.col("v")
    steps = _accepted(checked, "forecast").select(
        "payload_id",
        _defaulted(v, "$.city.name", "string", DEFAULT_CITY, parent="$.city").alias("city"),
        _defaulted(v, "$.city.country", "string", DEFAULT_COUNTRY, parent="$.city").alias("country"),
        F.col("requested_at").alias("collection_dt"),
        F.posexplode(_get(v, "$.list", "array<variant>")).alias("pos", "s"),
    )
    s = F.col("s")
    return steps.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "city",
        "country",
        _seconds(s, "$.dt").alias("forecast_dt"),
        "collection_dt",
        _get(s, "$.main.temp", "double").alias("temp"),
        _get(s, "$.main.feels_like", "double").alias("feels_like"),
        _int(s, "$.main.pressure").alias("pressure"),
        _int(s, "$.main.humidity").alias("humidity"),
        _get(s, "$.wind.speed", "double").alias("wind_speed"),
        _int(s, "$.wind.deg").alias("wind_deg"),
        _get(s, "$.weather[0].main", "string").alias("weather_main"),
        _get(s, "$.weather[0].description", "string").alias("weather_description"),
        F.when(_present(s, "$.clouds.all"), _int(s, "$.clouds.all"))
        .when(_present(s, "$.clouds") & F.is_variant_null(_get(s, "$.clouds", "variant")), F.lit(None))
        .otherwise(F.lit(DEFAULT_CLOUDS)).cast("int").alias("clouds"),
        _defaulted(s, "$.pop", "double", DEFAULT_POP).alias("pop"),
    )


def flatten_observations(api_payloads: DataFrame) -> DataFrame:
    """Flatten accepted current-weather responses (one document per payload)."""
    return flatten_observation_rows(with_rejection(api_payloads))


def explode_forecasts(api_payloads: DataFrame) -> DataFrame:
    """Explode accepted forecast responses (one document per step)."""
    return explode_forecast_rows(with_rejection(api_payloads))


def document_id(payload_id: Column, pos: Column) -> Column:
    """A landing id that depends only on the payload and step: 24 hex digits of SHA-256."""
    return F.substring(F.sha2(F.concat_ws("/", payload_id, pos.cast("string")), 256), 1, 24)


def ingest_outcome(checked: DataFrame, forecast_steps: DataFrame) -> DataFrame:
    """One row per distinct payload: endpoint, 'landed' or 'rejected', documents landed."""
    steps = forecast_steps.groupBy("payload_id").agg(F.count(F.lit(1)).alias("steps"))
    return (
        checked.select("payload_id", "endpoint", "reason")
        .join(steps, "payload_id", "left")
        .select(
            "payload_id",
            "endpoint",
            F.when(F.col("reason").isNull(), F.lit("landed")).otherwise(F.lit("rejected")).alias("status"),
            F.when(F.col("reason").isNotNull(), F.lit(0))
            .when(F.col("endpoint") == "weather", F.lit(1))
            .otherwise(F.coalesce("steps", F.lit(0))).cast("bigint").alias("documents"),
        )
    )


def ingest_summary(api_payloads: DataFrame) -> DataFrame:
    """Per UTC hour of request: accepted observations, landed forecast steps, rejected responses."""
    checked = with_rejection(api_payloads)
    steps = explode_forecast_rows(checked).groupBy("payload_id").agg(F.count(F.lit(1)).alias("steps"))
    accepted_weather = F.col("reason").isNull() & (F.col("endpoint") == "weather")
    return (
        checked.select("payload_id", "endpoint", "reason", "requested_at")
        .join(steps, "payload_id", "left")
        .groupBy(F.date_trunc("hour", "requested_at").alias("hour"))
        .agg(
            F.count_if(accepted_weather).alias("observations"),
            F.sum(F.when(F.col("reason").isNull(), F.coalesce("steps", F.lit(0))).otherwise(0))
            .cast("bigint").alias("forecast_documents"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.min(F.when(accepted_weather, F.col("payload_id"))).alias("first_payload_id"),
        )
    )


def payload_rejection_summary(api_payloads: DataFrame) -> DataFrame:
    """Rejected responses per UTC day, endpoint and reason, with their share of the day's payloads."""
    checked = with_rejection(api_payloads).select(
        F.to_date("requested_at").alias("day"), "endpoint", "reason")
    totals = checked.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("total"))
    rejected = (
        checked.where(F.col("reason").isNotNull())
        .groupBy("day", "endpoint", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    )
    return rejected.join(totals, ["day", "endpoint"]).select(
        "day", "endpoint", "reason", "rejected", (F.col("rejected") / F.col("total")).cast("double").alias("share"))


# DuckDB statements of the payload queries over ``api_payloads``.
_CHECKED_SQL = """
with p as (select * from api_payloads qualify row_number() over (partition by payload_id) = 1),
checked as (
  select *,
    case
      when status is null or status <> 200 then 'http_status'
      when body is null then 'no_body'
      when not coalesce(json_valid(body), false) or json_type(body) <> 'OBJECT' then 'invalid_json'
      when endpoint = 'weather' and coalesce(json_array_length(body, '$.weather'), 0) = 0 then 'empty_weather'
      when endpoint = 'forecast' and coalesce(list_bool_or(list_transform(json_extract(body, '$.list[*]'),
             lambda x: coalesce(json_array_length(x, '$.weather'), 0) = 0)), false) then 'empty_weather'
      when endpoint = 'weather' and coalesce(json_type(body, '$.main'), 'NULL') = 'NULL' then 'null_main'
      when endpoint = 'forecast' and coalesce(list_bool_or(list_transform(json_extract(body, '$.list[*]'),
             lambda x: coalesce(json_type(x, '$.main'), 'NULL') = 'NULL')), false) then 'null_main'
    end as reason
  from p
)
"""


def _int_sql(doc: str, path: str) -> str:
    d = f"cast(json_extract_string({doc}, '{path}') as double)"
    return f"case when {d} = floor({d}) then cast({d} as int) end"


def _default_sql(doc: str, path: str, typ: str, default: str, parent: str | None = None) -> str:
    parent_null = f"when json_type({doc}, '{parent}') = 'NULL' then null " if parent else ""
    return (f"case when json_extract({doc}, '{path}') is not null "
            f"then cast(json_extract_string({doc}, '{path}') as {typ}) {parent_null}else {default} end")


QUARANTINE_PAYLOADS_SQL = _CHECKED_SQL + """
select payload_id, endpoint, city_id, timezone('UTC', requested_at) as requested_at, reason
from checked where reason is not null
"""

FLATTEN_OBSERVATIONS_SQL = _CHECKED_SQL + f"""
select payload_id,
  {_default_sql('body', '$.name', 'varchar', "'Kaliningrad'")} as city,
  {_default_sql('body', '$.sys.country', 'varchar', "'RU'", '$.sys')} as country,
  cast(json_extract_string(body, '$.dt') as bigint) as dt,
  cast(json_extract_string(body, '$.main.temp') as double) as temp,
  cast(json_extract_string(body, '$.main.feels_like') as double) as feels_like,
  {_int_sql('body', '$.main.pressure')} as pressure,
  {_int_sql('body', '$.main.humidity')} as humidity,
  cast(json_extract_string(body, '$.wind.speed') as double) as wind_speed,
  {_int_sql('body', '$.wind.deg')} as wind_deg,
  json_extract_string(body, '$.weather[0].main') as weather_main,
  json_extract_string(body, '$.weather[0].description') as weather_description,
  case when json_extract(body, '$.clouds.all') is not null then {_int_sql('body', '$.clouds.all')}
       when json_type(body, '$.clouds') = 'NULL' then null else 0 end as clouds,
  case when json_extract(body, '$.visibility') is not null then {_int_sql('body', '$.visibility')}
       else 10000 end as visibility,
  timezone('UTC', requested_at) as collected_ts
from checked where reason is null and endpoint = 'weather'
"""

_STEPS_SQL = _CHECKED_SQL + """,
steps as (
  select payload_id, requested_at, body, unnest(json_extract(body, '$.list[*]')) as s,
         generate_subscripts(json_extract(body, '$.list[*]'), 1) - 1 as pos
  from checked where reason is null and endpoint = 'forecast'
)
"""

EXPLODE_FORECASTS_SQL = _STEPS_SQL + f"""
select payload_id, cast(pos as int) as pos,
  {_default_sql('body', '$.city.name', 'varchar', "'Kaliningrad'", '$.city')} as city,
  {_default_sql('body', '$.city.country', 'varchar', "'RU'", '$.city')} as country,
  cast(json_extract_string(s, '$.dt') as bigint) as forecast_dt,
  timezone('UTC', requested_at) as collection_dt,
  cast(json_extract_string(s, '$.main.temp') as double) as temp,
  cast(json_extract_string(s, '$.main.feels_like') as double) as feels_like,
  {_int_sql('s', '$.main.pressure')} as pressure,
  {_int_sql('s', '$.main.humidity')} as humidity,
  cast(json_extract_string(s, '$.wind.speed') as double) as wind_speed,
  {_int_sql('s', '$.wind.deg')} as wind_deg,
  json_extract_string(s, '$.weather[0].main') as weather_main,
  json_extract_string(s, '$.weather[0].description') as weather_description,
  case when json_extract(s, '$.clouds.all') is not null then {_int_sql('s', '$.clouds.all')}
       when json_type(s, '$.clouds') = 'NULL' then null else 0 end as clouds,
  {_default_sql('s', '$.pop', 'double', '0.0')} as pop
from steps
"""

_OUTCOME_SQL = _STEPS_SQL + """,
counts as (select payload_id, count(*) as n from steps group by all),
outcome as (
  select c.payload_id, c.endpoint, c.requested_at, c.reason,
         case when c.reason is null then 'landed' else 'rejected' end as status,
         cast(case when c.reason is not null then 0 when c.endpoint = 'weather' then 1
                   else coalesce(n.n, 0) end as bigint) as documents
  from checked c left join counts n using (payload_id)
)
"""

INGEST_PAYLOADS_SQL = _OUTCOME_SQL + "select payload_id, endpoint, status, documents from outcome"

INGEST_SUMMARY_SQL = _OUTCOME_SQL + """
select date_trunc('hour', timezone('UTC', requested_at)) as hour,
  count(*) filter (where reason is null and endpoint = 'weather') as observations,
  cast(coalesce(sum(documents) filter (where reason is null and endpoint = 'forecast'), 0) as bigint)
    as forecast_documents,
  count(*) filter (where reason is not null) as rejected,
  min(payload_id) filter (where reason is null and endpoint = 'weather') as first_payload_id
from outcome group by all
"""

PAYLOAD_REJECTION_SUMMARY_SQL = _CHECKED_SQL + """,
d as (select cast(timezone('UTC', requested_at) as date) as day, endpoint, reason from checked),
totals as (select day, endpoint, count(*) as total from d group by all)
select day, endpoint, reason, count(*) as rejected, count(*) / any_value(total) as share
from d join totals using (day, endpoint) where reason is not null group by day, endpoint, reason
"""
