"""Declared schemas.  Nothing is inferred: every read and parse names its types."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.BooleanType()
DEC = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Monitored cities.
CITIES = _struct(
    ("city_id", L), ("city", S), ("country", S), ("lat", D), ("lon", D),
    ("utc_offset_hours", I), ("aliases", T.ArrayType(S)), ("active", B), ("added_at", TS),
)

# One delivered API response file.
API_PAYLOADS = _struct(
    ("payload_id", S), ("endpoint", S), ("city_id", L), ("lang", S),
    ("requested_at", TS), ("status", I), ("body", S),
)

# Landing store of observation documents.
CURRENT_WEATHER = _struct(
    ("_id", S), ("city", S), ("country", S), ("dt", L), ("temp", D), ("feels_like", D),
    ("pressure", I), ("humidity", I), ("wind_speed", D), ("wind_deg", I), ("weather_main", S),
    ("weather_description", S), ("clouds", I), ("visibility", I), ("collected_ts", TS), ("created_at", TS),
)

# Landing store of forecast documents, one per step of one collection.
FORECASTS = _struct(
    ("_id", S), ("city", S), ("country", S), ("forecast_dt", L), ("collection_dt", TS),
    ("temp", D), ("feels_like", D), ("pressure", I), ("humidity", I), ("wind_speed", D), ("wind_deg", I),
    ("weather_main", S), ("weather_description", S), ("clouds", I), ("pop", D), ("created_at", TS),
)

# Raw layer: the whole landing document as JSON text plus its load time.
RAW = _struct(("id", S), ("doc", S), ("loaded_at", TS))

TABLE_SCHEMAS = {
    "cities": CITIES,
    "api_payloads": API_PAYLOADS,
    "current_weather": CURRENT_WEATHER,
    "forecasts": FORECASTS,
    "raw_current_weather": RAW,
    "raw_forecasts": RAW,
}

_CONDITION = T.ArrayType(_struct(("main", S), ("description", S)))

# Raw documents parsed with text leaves: a JSON number arrives as its literal
# text and is typed afterwards by the staging rules.
RAW_OBSERVATION_DOC = T.StructType(
    [T.StructField(n, S) for n in (
        "_id", "city", "country", "dt", "temp", "feels_like", "pressure", "humidity",
        "wind_speed", "wind_deg", "weather_main", "weather_description", "clouds",
        "visibility", "collected_ts", "created_at")]
    + [T.StructField("weather", _CONDITION)]
)
RAW_FORECAST_DOC = T.StructType(
    [T.StructField(n, S) for n in (
        "_id", "city", "country", "forecast_dt", "collection_dt", "temp", "feels_like",
        "pressure", "humidity", "wind_speed", "wind_deg", "weather_main", "weather_description",
        "clouds", "pop", "created_at")]
    + [T.StructField("weather", _CONDITION)]
)

STG_OBSERVATIONS = _struct(
    ("raw_id", S), ("city", S), ("country", S), ("observation_dt", TS), ("temp", DEC),
    ("feels_like", DEC), ("pressure", I), ("humidity", I), ("weather_main", S),
    ("mongo_collection_ts", TS), ("pg_loaded_at", TS),
)
STG_FORECASTS = _struct(
    ("raw_id", S), ("city", S), ("country", S), ("forecast_timestamp", TS),
    ("mongo_collection_ts", TS), ("temp", DEC), ("humidity", I),
    ("forecast_weather_main", S), ("pg_loaded_at", TS),
)
OBSERVATION_HISTORY = _struct(
    ("city", S), ("observation_dt", TS), ("temp", DEC), ("humidity", I),
    ("weather_main", S), ("loaded_at", TS),
)
FORECAST_HISTORY = _struct(
    ("raw_id", S), ("city", S), ("country", S), ("forecast_timestamp", TS),
    ("mongo_collection_ts", TS), ("temp", DEC), ("humidity", I),
    ("forecast_weather_main", S), ("loaded_at", TS),
)

DAILY_STATS = _struct(
    ("stat_date", T.DateType()), ("city", S), ("avg_temp", D), ("min_temp", DEC), ("max_temp", DEC),
    ("records_count", L), ("dbt_updated_at", TS),
)
FORECAST_ACCURACY = _struct(
    ("accuracy_date", T.DateType()), ("city", S), ("avg_temp_error", D), ("max_temp_error", T.DecimalType(19, 6)),
    ("min_temp_error", T.DecimalType(19, 6)), ("avg_temp_error_percent", D), ("actual_avg_temp", D),
    ("forecast_avg_temp", D), ("forecast_count", L), ("calculated_at", TS),
)

# Document keys each landing collection is declared to carry.
OBSERVATION_DOC_KEYS = (
    "_id", "city", "country", "dt", "temp", "feels_like", "pressure", "humidity", "wind_speed",
    "wind_deg", "weather_main", "weather_description", "clouds", "visibility", "collected_ts",
)
FORECAST_DOC_KEYS = (
    "_id", "city", "country", "forecast_dt", "collection_dt", "temp", "feels_like", "pressure",
    "humidity", "wind_speed", "wind_deg", "weather_main", "weather_description", "clouds", "pop",
)
