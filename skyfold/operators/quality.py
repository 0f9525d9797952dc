"""Data-quality checks over the warehouse models.

A check finds offending rows; none means a pass.  Row rules (not null,
accepted values, value ranges) of one model are evaluated together in a
single aggregate of ``count_if`` columns, so each model is scanned once for
all of them and the result is unpivoted into one row per rule.  Key rules
(unique, relationships) are a grouped count and an anti join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from skyfold.functions.columns import HOT_CITY

# Weather conditions the staged observations are expected to carry.
ACCEPTED_CONDITIONS = ("Clear", "Clouds", "Rain", "Snow", "Mist", "Fog", "Drizzle", "Thunderstorm")
# Realistic bounds; the bounds themselves pass.
TEMPERATURE_BOUNDS = (-60, 60)
HUMIDITY_BOUNDS = (0, 100)

# Declared not-null rules: model -> columns.
NOT_NULL_RULES = {
    "stg_current_weather": ("city", "observation_dt"),
    "stg_forecasts": ("city", "forecast_timestamp"),
    "ods_weather_history": ("city", "observation_dt", "loaded_at"),
    "ods_forecast_history": ("city", "forecast_timestamp"),
    "dm_daily_stats": ("stat_date", "city", "avg_temp", "min_temp", "max_temp", "records_count"),
    "dm_forecast_accuracy": ("accuracy_date", "city", "forecast_count"),
}
RANGE_MODELS = ("stg_current_weather", "stg_forecasts", "ods_weather_history", "ods_forecast_history")
MODEL_NAMES = tuple(NOT_NULL_RULES)


@dataclass(frozen=True)
class Models:
    """The six checked models of one warehouse state."""

    stg_current_weather: DataFrame
    stg_forecasts: DataFrame
    ods_weather_history: DataFrame
    ods_forecast_history: DataFrame
    dm_daily_stats: DataFrame
    dm_forecast_accuracy: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def outside(c: Column, bounds: tuple[float, float]) -> Column:
    """True for values below or above the bounds; bounds and nulls pass."""
    lo, hi = bounds
    return (c < lo) | (c > hi)


def check_not_null(models: Models) -> DataFrame:
    """One row per declared not-null rule (18): the number of null values."""
    parts = []
    for model, cols in NOT_NULL_RULES.items():
        counts = models.get(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(F.lit(model).alias("model"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                                              for c in cols])).alias("r"))
            .select("model", "r.column_name", "r.failures")
        )
    return _union(parts)


def _value_counts(df: DataFrame, model: str, column: str, bad: Column, value: Column) -> DataFrame:
    return (
        df.where(bad)
        .groupBy(value.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows")
    )


def check_accepted_values(models: Models) -> DataFrame:
    """Values outside the accepted lists, with the rows carrying each; nulls pass."""
    cond = models.stg_current_weather
    wm = F.col("weather_main")
    city = F.col("city")
    return _value_counts(cond, "stg_current_weather", "weather_main", ~wm.isin(*ACCEPTED_CONDITIONS), wm).unionByName(
        _value_counts(models.ods_weather_history, "ods_weather_history", "city", city != F.lit(HOT_CITY), city))


def timestamp_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus any fraction, as Spark casts a timestamp to text."""
    return c.cast("string")


def check_relationships(models: Models) -> DataFrame:
    """Child values with no parent: history times missing from staging, mart cities missing from history."""
    child = models.ods_weather_history.where(F.col("observation_dt").isNotNull())
    parent = models.stg_current_weather.select("observation_dt").where(F.col("observation_dt").isNotNull()).distinct()
    orphans_t = (
        child.join(parent, "observation_dt", "left_anti")
        .groupBy(timestamp_text(F.col("observation_dt")).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("ods_weather_history").alias("model"), F.lit("observation_dt").alias("column_name"),
                "value", "rows")
    )
    mart = models.dm_daily_stats.where(F.col("city").isNotNull())
    cities = models.ods_weather_history.select("city").where(F.col("city").isNotNull()).distinct()
    orphans_c = (
        mart.join(cities, "city", "left_anti")
        .groupBy(F.col("city").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("dm_daily_stats").alias("model"), F.lit("city").alias("column_name"), "value", "rows")
    )
    return orphans_t.unionByName(orphans_c)


def check_unique(models: Models) -> DataFrame:
    """Repeated keys of the daily mart under the date-only rule and the date-and-city rule."""
    mart = models.dm_daily_stats
    by_date = (
        mart.where(F.col("stat_date").isNotNull())
        .groupBy("stat_date").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("stat_date").alias("rule"), "stat_date", F.lit(None).cast("string").alias("city"), "occurrences")
    )
    by_pair = (
        mart.where(F.col("stat_date").isNotNull() & F.col("city").isNotNull())
        .groupBy("stat_date", "city").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("stat_date,city").alias("rule"), "stat_date", "city", "occurrences")
    )
    return by_date.unionByName(by_pair)


def _range_check(models: Models, column: str, bounds, value_type: str) -> DataFrame:
    parts = []
    for model in RANGE_MODELS:
        c = F.col(column)
        parts.append(
            models.get(model).where(outside(c, bounds))
            .groupBy(c.cast(value_type).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), "value", "rows")
        )
    return _union(parts)


def check_temperature(models: Models) -> DataFrame:
    """Temperatures outside -60..60 in the staging and history models, with row counts."""
    return _range_check(models, "temp", TEMPERATURE_BOUNDS, "decimal(18,6)")


def check_humidity(models: Models) -> DataFrame:
    """Humidities outside 0..100 in the staging and history models, with row counts."""
    return _range_check(models, "humidity", HUMIDITY_BOUNDS, "int")


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Check kinds of the report, with the tag each one answers to.
CHECK_TAGS = {
    "not_null": ("not_null", "schema"),
    "accepted_values": ("accepted_values", "values"),
    "relationships": ("relationships", "keys"),
    "unique": ("unique", "keys"),
    "realistic_temperature": ("realistic_temperature", "ranges"),
    "valid_humidity": ("valid_humidity", "ranges"),
}


def quality_report(models: Models, tags: Iterable[str] | None = None) -> DataFrame:
    """One row per check (31 by default): failures, severity and pass or fail.

    Row rules of each model are counted in one aggregate pass over that model.
    ``tags`` selects check kinds by name or tag; all by default.
    """
    wanted = None if tags is None else set(tags)

    def on(kind: str) -> bool:
        return wanted is None or bool(wanted & set(CHECK_TAGS[kind]))

    rules: dict[str, list[tuple[str, str, Column]]] = {m: [] for m in MODEL_NAMES}
    if on("not_null"):
        for model, cols in NOT_NULL_RULES.items():
            rules[model] += [(c, "not_null", F.col(c).isNull()) for c in cols]
    if on("accepted_values"):
        rules["stg_current_weather"].append(
            ("weather_main", "accepted_values", ~F.col("weather_main").isin(*ACCEPTED_CONDITIONS)))
        rules["ods_weather_history"].append(("city", "accepted_values", F.col("city") != F.lit(HOT_CITY)))
    for model in RANGE_MODELS:
        if on("realistic_temperature"):
            rules[model].append(("temp", "realistic_temperature", outside(F.col("temp"), TEMPERATURE_BOUNDS)))
        if on("valid_humidity"):
            rules[model].append(("humidity", "valid_humidity", outside(F.col("humidity"), HUMIDITY_BOUNDS)))

    parts = []
    for model, rs in rules.items():
        if not rs:
            continue
        counts = models.get(model).agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}")
                                         for i, (_, _, p) in enumerate(rs)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit(kind).alias("check_name"),
                     F.col(f"c{i}").alias("failures"))
            for i, (col, kind, _) in enumerate(rs)])).alias("r")).select("r.*"))
    if on("relationships"):
        rel = check_relationships(models).groupBy("model", "column_name").agg(F.sum("rows").alias("failures"))
        expected = models.ods_weather_history.sparkSession.createDataFrame(
            [("ods_weather_history", "observation_dt"), ("dm_daily_stats", "city")], "model string, column_name string")
        parts.append(
            expected.join(rel, ["model", "column_name"], "left")
            .select("model", "column_name", F.lit("relationships").alias("check_name"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    if on("unique"):
        dup = check_unique(models).where(F.col("rule") == "stat_date,city").agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit("dm_daily_stats").alias("model"), F.lit("stat_date,city").alias("column_name"),
                                F.lit("unique").alias("check_name"), "failures"))
    report = _union(parts)
    return report.select(
        "model", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        F.lit("error").alias("severity"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


# DuckDB statements of the checks over the models built from the whole raw
# layer at the default run time.
def _models_cte() -> str:
    from skyfold.operators.history import FORECAST_HISTORY_SQL, OBSERVATION_HISTORY_SQL
    from skyfold.operators.marts import DAILY_STATS_SQL, FORECAST_ACCURACY_SQL
    from skyfold.operators.staging import STAGE_FORECASTS_SQL, STAGE_OBSERVATIONS_SQL

    return (
        f"with stg_current_weather as ({STAGE_OBSERVATIONS_SQL}), stg_forecasts as ({STAGE_FORECASTS_SQL}), "
        f"ods_weather_history as ({OBSERVATION_HISTORY_SQL}), ods_forecast_history as ({FORECAST_HISTORY_SQL}), "
        f"dm_daily_stats as ({DAILY_STATS_SQL}), dm_forecast_accuracy as ({FORECAST_ACCURACY_SQL})\n"
    )


_MODELS_CTE = _models_cte()
_ACCEPTED_LIST = ", ".join(f"'{v}'" for v in ACCEPTED_CONDITIONS)

CHECK_NOT_NULL_SQL = _MODELS_CTE + "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {c} is null) as failures from {m}"
    for m, cols in NOT_NULL_RULES.items() for c in cols
)

CHECK_ACCEPTED_VALUES_SQL = _MODELS_CTE + f"""
select 'stg_current_weather' as model, 'weather_main' as column_name, weather_main as value, count(*) as rows
from stg_current_weather where weather_main not in ({_ACCEPTED_LIST}) group by all
union all
select 'ods_weather_history', 'city', city, count(*) from ods_weather_history where city <> '{HOT_CITY}' group by all
"""

CHECK_RELATIONSHIPS_SQL = _MODELS_CTE + """
select 'ods_weather_history' as model, 'observation_dt' as column_name, cast(observation_dt as varchar) as value,
       count(*) as rows
from ods_weather_history h
where observation_dt is not null
  and observation_dt not in (select observation_dt from stg_current_weather where observation_dt is not null)
group by all
union all
select 'dm_daily_stats', 'city', city, count(*) from dm_daily_stats
where city is not null and city not in (select city from ods_weather_history where city is not null)
group by all
"""

CHECK_UNIQUE_SQL = _MODELS_CTE + """
select 'stat_date' as rule, stat_date, cast(null as varchar) as city, count(*) as occurrences
from dm_daily_stats where stat_date is not null group by stat_date having count(*) > 1
union all
select 'stat_date,city', stat_date, city, count(*) from dm_daily_stats
where stat_date is not null and city is not null group by stat_date, city having count(*) > 1
"""

CHECK_TEMPERATURE_SQL = _MODELS_CTE + "\nunion all\n".join(
    f"select '{m}' as model, cast(temp as decimal(18,6)) as value, count(*) as rows from {m} "
    f"where temp < {TEMPERATURE_BOUNDS[0]} or temp > {TEMPERATURE_BOUNDS[1]} group by all"
    for m in RANGE_MODELS
)

CHECK_HUMIDITY_SQL = _MODELS_CTE + "\nunion all\n".join(
    f"select '{m}' as model, humidity as value, count(*) as rows from {m} "
    f"where humidity < {HUMIDITY_BOUNDS[0]} or humidity > {HUMIDITY_BOUNDS[1]} group by all"
    for m in RANGE_MODELS
)


def _report_rows() -> list[str]:
    rows = []
    for m, cols in NOT_NULL_RULES.items():
        for c in cols:
            rows.append(f"select '{m}', '{c}', 'not_null', count(*) filter (where {c} is null) from {m}")
    rows.append("select 'stg_current_weather', 'weather_main', 'accepted_values', "
                f"count(*) filter (where weather_main not in ({_ACCEPTED_LIST})) from stg_current_weather")
    rows.append(f"select 'ods_weather_history', 'city', 'accepted_values', count(*) filter (where city <> '{HOT_CITY}') "
                "from ods_weather_history")
    rows.append("select 'ods_weather_history', 'observation_dt', 'relationships', count(*) from ods_weather_history "
                "where observation_dt is not null and observation_dt not in "
                "(select observation_dt from stg_current_weather where observation_dt is not null)")
    rows.append("select 'dm_daily_stats', 'city', 'relationships', count(*) from dm_daily_stats "
                "where city is not null and city not in (select city from ods_weather_history where city is not null)")
    rows.append("select 'dm_daily_stats', 'stat_date,city', 'unique', count(*) from (select stat_date, city "
                "from dm_daily_stats where stat_date is not null and city is not null group by all having count(*) > 1)")
    for m in RANGE_MODELS:
        rows.append(f"select '{m}', 'temp', 'realistic_temperature', count(*) filter (where temp < "
                    f"{TEMPERATURE_BOUNDS[0]} or temp > {TEMPERATURE_BOUNDS[1]}) from {m}")
        rows.append(f"select '{m}', 'humidity', 'valid_humidity', count(*) filter (where humidity < "
                    f"{HUMIDITY_BOUNDS[0]} or humidity > {HUMIDITY_BOUNDS[1]}) from {m}")
    return rows


QUALITY_REPORT_SQL = _MODELS_CTE + (
    "select model, column_name, check_name, failures, 'error' as severity, "
    "case when failures = 0 then 'pass' else 'fail' end as status from (\n"
    + "\nunion all\n".join(_report_rows())
    + "\n) as r(model, column_name, check_name, failures)"
)
