"""Anomaly monitors over the histories and the raw documents.

Every monitor reduces its table to one value per series and day, on a dense
calendar from the series' first day with data to the last complete day before
``as_of`` (built by exploding a date sequence, never a cross join), then
scores each day against the trailing window of earlier days:

* mean and sample standard deviation over the non-null values of the
  ``lookback`` preceding days;
* with at least ``min_history`` of them, a day is anomalous when
  ``|value - mean| > sigmas * stddev``, or when it differs at all from a
  constant history (``stddev == 0``); a null value never is.

The scored frames hold one row per series and day, so the window that scores
them partitions by series over aggregated rows only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyfold.functions.columns import HOT_CITY
from skyfold.operators.calendars import each_day
from skyfold.schemas import FORECAST_DOC_KEYS, OBSERVATION_DOC_KEYS

LOOKBACK_DAYS = 14
MIN_HISTORY = 7
SIGMAS = 3.0


def score(series: DataFrame, keys: list[str], lookback: int = LOOKBACK_DAYS, min_history: int = MIN_HISTORY,
          sigmas: float = SIGMAS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``mean``, ``stddev`` and ``is_anomaly`` to a dense ``keys..., day, value`` frame.

    Columns named in ``keep`` are carried along behind them.

    The preceding values are ``lag(value, 1..lookback)`` over one sort per
    series; mean and two-pass sample deviation are plain arithmetic on them,
    so no per-row frame is re-aggregated.  A history whose values are all
    equal has deviation exactly 0.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    v = F.col("value").cast("double")
    lagged = series.select(*keys, *keep, "day", v.alias("value"),
                           *[F.lag(v, k).over(w).alias(f"_l{k}") for k in range(1, lookback + 1)])
    prev = [F.col(f"_l{k}") for k in range(1, lookback + 1)]
    n = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in prev), F.lit(0))
    total = sum((F.coalesce(x, F.lit(0.0)) for x in prev), F.lit(0.0))
    lo, hi = F.least(*prev), F.greatest(*prev)
    squares = sum((F.when(x.isNotNull(), (x - F.col("mean")) * (x - F.col("mean"))).otherwise(0.0) for x in prev),
                  F.lit(0.0))
    constant = F.col("_lo") == F.col("_hi")
    sd = F.when(F.col("_n") > 1, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(squares / (F.col("_n") - 1))))
    # Made by a generator, these are computed once; a filter on the result would otherwise repeat them inside each other.
    scored = lagged.select(*keys, *keep, "day", "value", *prev, F.inline(F.array(F.struct(
        F.when(n > 0, total / n).alias("mean"), n.alias("_n"), lo.alias("_lo"), hi.alias("_hi")))))
    # A sum of equal values divided by their number can miss the value by a rounding error.
    scored = scored.select(*keys, *keep, "day", "value", F.when(constant, F.col("_lo")).otherwise(F.col("mean")).alias("mean"),
                           sd.alias("stddev"), "_n")
    flag = (
        F.when(F.col("value").isNull() | (F.col("_n") < min_history), F.lit(False))
        .when(F.col("stddev") == 0, F.col("value") != F.col("mean"))
        .otherwise(F.abs(F.col("value") - F.col("mean")) > sigmas * F.col("stddev"))
    )
    return scored.select(*keys, "day", "value", "mean", "stddev", F.coalesce(flag, F.lit(False)).alias("is_anomaly"), *keep)


def score_counts(daily: DataFrame, series: DataFrame, keys: list[str], first_day: _dt.date | None, as_of: _dt.datetime) -> DataFrame:
    """What ``score`` gives for the daily counts of every series, on all days from ``first_day`` on, 0 where there is none.

    A day is scored if it is one of the first or has a count on it or in the
    days that it looks back on.  All others are 0 after nothing but 0, which is
    never an anomaly; they are only written out, and not at all where just the
    anomalies are asked for.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_complete_day(as_of))
    counts = daily.select(*keys, F.col("day").alias("seen"), "value").unionByName(
        series.select(*keys, first.alias("seen"), F.lit(0.0).alias("value"))).where(F.col("seen").between(first, last))
    # The days before a count are what it is compared with.
    near = counts.select("*", F.explode(F.sequence(F.date_sub("seen", LOOKBACK_DAYS), F.date_add("seen", LOOKBACK_DAYS))).alias("day")).where(
        F.col("day").between(first, last)).groupBy(*keys, "day").agg(
        F.sum(F.when(F.col("day") == F.col("seen"), F.col("value")).otherwise(0.0)).alias("value"),
        F.bool_or(F.col("day") >= F.col("seen")).alias("scored"))
    scored = score(near, keys, keep=("scored",)).where("scored").drop("scored")
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    quiet = near.where("scored").select(*keys, F.date_add("day", 1).alias("first"), F.coalesce(F.date_sub(following, 1), last).alias("last"))
    zero = F.lit(0.0)
    return scored.unionByName(each_day(quiet, "first", "last").select(
        *keys, "day", zero.alias("value"), zero.alias("mean"), zero.alias("stddev"), F.lit(False).alias("is_anomaly")))


def last_complete_day(as_of: _dt.datetime) -> _dt.date:
    return as_of.date() - _dt.timedelta(days=1)


def calendar(first_day: Column, as_of: _dt.datetime) -> Column:
    """Days from ``first_day`` to the last complete day before ``as_of`` (empty when none)."""
    last = F.lit(last_complete_day(as_of))
    return F.when(first_day <= last, F.sequence(first_day, last)).otherwise(F.array().cast("array<date>"))


def _dense(daily: DataFrame, keys: list[str], first: DataFrame, as_of: _dt.datetime, fill) -> DataFrame:
    """Join per-day values onto each series' calendar; missing days take ``fill``.

    The series list is small and adaptive execution would leave it in one
    partition, so it is spread round-robin over the shuffle width first: the
    calendar rows are generated and joined by many tasks, and the scoring
    window's shuffle sizes its partitions by the rows generated.
    """
    width = int(first.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = first.repartition(width).select(*keys, F.explode(calendar(F.col("first_day"), as_of)).alias("day"))
    vals = daily.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("day").alias("_day"),
                        F.col("value").alias("_value"))
    cond = F.col("day") == F.col("_day")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = days.join(vals, cond, "left").select(*keys, "day", F.col("_value").alias("value"))
    if fill is not None:
        joined = joined.withColumn("value", F.coalesce("value", F.lit(fill)))
    return joined


def volume_anomalies(observation_history: DataFrame, as_of: _dt.datetime, city: str = HOT_CITY) -> DataFrame:
    """Unusual daily row counts of one city's observations."""
    rows = observation_history.where((F.col("city") == city) & F.col("observation_dt").isNotNull())
    daily = rows.groupBy(F.lit(1).alias("s"), F.to_date("observation_dt").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    first = daily.groupBy("s").agg(F.min("day").alias("first_day"))
    return score(_dense(daily, ["s"], first, as_of, 0.0), ["s"]).drop("s")


def _freshness_values(loads: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per model and day: the longest gap between consecutive loads ending that day, or still open at its end.

    Gaps are found in three levels so no task sorts more than one second of
    loads: within each second, between seconds of one day, between days.
    """
    t = loads.where(F.col("loaded_at").isNotNull()).select("model", "loaded_at").distinct() \
        .withColumn("us", F.unix_micros("loaded_at")) \
        .withColumn("sec", F.floor(F.col("us") / 1_000_000)) \
        .withColumn("day", F.to_date("loaded_at"))
    within_sec = (
        t.select("model", "day", (F.col("us") - F.lag("us").over(Window.partitionBy("model", "sec").orderBy("us")))
                 .alias("gap"))
    )
    secs = t.groupBy("model", "day", "sec").agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    between_secs = secs.select(
        "model", "day", (F.col("lo") - F.lag("hi").over(Window.partitionBy("model", "day").orderBy("sec")))
        .alias("gap"))
    days = secs.groupBy("model", "day").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    between_days = days.select(
        "model", "day", (F.col("lo") - F.lag("hi").over(Window.partitionBy("model").orderBy("day"))).alias("gap"))
    closed = (
        within_sec.unionByName(between_secs).unionByName(between_days)
        .groupBy("model", "day").agg((F.max("gap") / 1e6).alias("closed_gap"))
    )
    # A load exactly at midnight still counts as "at or before the end" of the day before.
    ends = (
        t.groupBy("model", F.to_date(F.col("loaded_at") - F.expr("interval 1 microsecond")).alias("day"))
        .agg(F.max("us").alias("last_us"))
    )
    first = t.groupBy("model").agg(F.min("day").alias("first_day"))
    cal = first.select("model", "first_day", F.explode(calendar(F.date_sub("first_day", 1), as_of)).alias("day"))
    carried = (
        cal.join(ends, ["model", "day"], "left")
        .withColumn("last_us", F.last("last_us", ignorenulls=True).over(
            Window.partitionBy("model").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
        .join(closed, ["model", "day"], "left")
    )
    day_end_us = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
    open_gap = (day_end_us - F.col("last_us")) / 1e6
    # The day before the first only passes on a load at midnight.
    return carried.where("day >= first_day").select("model", "day", F.greatest("closed_gap", open_gap).alias("value"))


def freshness_anomalies(observation_history: DataFrame, forecast_history: DataFrame,
                        as_of: _dt.datetime) -> DataFrame:
    """Unusual longest daily gaps between loads of each history table."""
    loads = observation_history.select(F.lit("ods_weather_history").alias("model"), "loaded_at").unionByName(
        forecast_history.select(F.lit("ods_forecast_history").alias("model"), "loaded_at"))
    return score(_freshness_values(loads, as_of), ["model"])


def event_freshness_anomalies(observation_history: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Unusual daily maximum delay from observation to load."""
    rows = observation_history.where(F.col("loaded_at").isNotNull() & F.col("observation_dt").isNotNull())
    delay = (F.unix_micros("loaded_at") - F.unix_micros("observation_dt")) / 1e6
    daily = rows.groupBy(F.lit(1).alias("s"), F.to_date("loaded_at").alias("day")).agg(F.max(delay).alias("value"))
    first = daily.groupBy("s").agg(F.min("day").alias("first_day"))
    return score(_dense(daily, ["s"], first, as_of, None), ["s"]).drop("s")


def dimension_anomalies(observation_history: DataFrame, as_of: _dt.datetime,
                        dimensions: tuple[str, ...] = ("city", "weather_main")) -> DataFrame:
    """Unusual daily row counts per combination of dimensions, including combinations that stop appearing."""
    dims = list(dimensions)
    h = observation_history
    daily = (h.where(F.col("observation_dt").isNotNull())
             .groupBy(*dims, F.to_date("observation_dt").alias("day"))
             .agg(F.count(F.lit(1)).cast("double").alias("value")))
    first_day = h.agg(F.min(F.to_date("observation_dt"))).first()[0]
    return score_counts(daily, h.select(*dims).distinct(), dims, first_day, as_of)


COLUMN_METRICS = ("null_count", "null_rate", "zero_count", "zero_rate", "min", "max", "average", "stddev",
                  "variance")


def _numeric_metrics(c: Column) -> list[tuple[str, Column]]:
    x = c.cast("double")
    rows = F.count(F.lit(1))
    return [
        ("null_count", F.count_if(c.isNull()).cast("double")),
        ("null_rate", F.count_if(c.isNull()) / rows),
        ("zero_count", F.count_if(c == 0).cast("double")),
        ("zero_rate", F.count_if(c == 0) / rows),
        ("min", F.min(x)),
        ("max", F.max(x)),
        ("average", F.sum(c).cast("double") / F.count(c)),
        ("stddev", F.stddev_samp(x)),
        ("variance", F.var_samp(x)),
    ]


def _profile(df: DataFrame, day: Column, metrics: list[tuple[str, str, Column]], as_of: _dt.datetime,
             counts: set[str]) -> DataFrame:
    """Daily profile metrics, unpivoted and put on a dense calendar, then scored."""
    daily = df.groupBy(day.alias("day")).agg(*[m.alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    long = daily.select("day", F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("metric"), F.col(f"m{i}").cast("double")
                 .alias("value")) for i, (col, name, _) in enumerate(metrics)])).alias("x")).select(
        "day", "x.column_name", "x.metric", "x.value")
    series = df.sparkSession.createDataFrame([(c, n) for c, n, _ in metrics], "column_name string, metric string")
    first_day = df.agg(F.min(day)).first()[0]
    cal = series.withColumn("first_day", F.lit(first_day).cast("date"))
    dense = _dense(long, ["column_name", "metric"], cal, as_of, None)
    dense = dense.withColumn("value", F.when(F.col("value").isNull() & F.col("metric").isin(*counts), F.lit(0.0))
                             .otherwise(F.col("value")))
    return score(dense, ["column_name", "metric"])


def column_anomalies(observation_history: DataFrame, as_of: _dt.datetime, column: str = "temp",
                     time_column: str = "observation_dt") -> DataFrame:
    """Drift in the daily profile of one numeric column."""
    h = observation_history.where(F.col(time_column).isNotNull())
    metrics = [(column, n, m) for n, m in _numeric_metrics(F.col(column))]
    out = _profile(h, F.to_date(time_column), metrics, as_of, {"null_count", "zero_count"})
    return out.select("metric", "day", "value", "mean", "stddev", "is_anomaly")


def all_columns_anomalies(df: DataFrame, as_of: _dt.datetime, time_column: str = "observation_dt") -> DataFrame:
    """Drift in daily profiles of every column, with metrics chosen by type.

    Every column: null count and rate.  Numbers: zeros, minimum, maximum,
    mean, deviation and variance.  Text: empty count and rate, minimum,
    maximum and mean length.  Times: earliest and latest as epoch seconds.
    """
    from pyspark.sql import types as T

    h = df.where(F.col(time_column).isNotNull())
    rows = F.count(F.lit(1))
    metrics: list[tuple[str, str, Column]] = []
    for f in h.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.FloatType)):
            metrics += [(f.name, n, m) for n, m in _numeric_metrics(c)]
            continue
        metrics += [(f.name, "null_count", F.count_if(c.isNull()).cast("double")),
                    (f.name, "null_rate", F.count_if(c.isNull()) / rows)]
        if isinstance(f.dataType, T.StringType):
            n = F.length(c)
            metrics += [(f.name, "empty_count", F.count_if(c == "").cast("double")),
                        (f.name, "empty_rate", F.count_if(c == "") / rows),
                        (f.name, "min_length", F.min(n).cast("double")),
                        (f.name, "max_length", F.max(n).cast("double")),
                        (f.name, "average_length", F.avg(n))]
        elif isinstance(f.dataType, T.TimestampType):
            metrics += [(f.name, "min_epoch", F.min(F.unix_micros(c)) / 1e6),
                        (f.name, "max_epoch", F.max(F.unix_micros(c)) / 1e6)]
    return _profile(h, F.to_date(time_column), metrics, as_of, {"null_count", "zero_count", "empty_count"})


def schema_drift(raw_current_weather: DataFrame, raw_forecasts: DataFrame) -> DataFrame:
    """Top-level document keys against the declared schemas: added, missing, partial or present."""
    def one(source: str, raw: DataFrame, baseline: tuple[str, ...]) -> DataFrame:
        total = raw.count()
        seen = (
            raw.select(F.explode(F.array_distinct(F.json_object_keys("doc"))).alias("key"), "loaded_at")
            .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("loaded_at").alias("first_loaded"))
        )
        base = raw.sparkSession.createDataFrame([(k,) for k in baseline], "key string").withColumn("declared",
                                                                                                    F.lit(True))
        j = seen.join(base, "key", "full_outer")
        documents = F.coalesce("documents", F.lit(0)).cast("bigint")
        status = (
            F.when(F.col("declared").isNull(), F.lit("added"))
            .when(documents == 0, F.lit("missing"))
            .when(documents < F.lit(total), F.lit("partial"))
            .otherwise(F.lit("present"))
        )
        return j.select(F.lit(source).alias("source"), "key", documents.alias("documents"), status.alias("status"),
                        "first_loaded")
    return one("observation", raw_current_weather, OBSERVATION_DOC_KEYS).unionByName(
        one("forecast", raw_forecasts, FORECAST_DOC_KEYS))


def schema_changes(df: DataFrame, baseline) -> DataFrame:
    """Columns of a model added, removed or retyped against its declared schema (metadata only).

    One row per changed column: ``column_name``, ``status`` ('added',
    'removed', 'retyped'), ``expected`` and ``actual`` type names.
    """
    expected = {f.name: f.dataType.simpleString() for f in baseline.fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name in list(expected) + [n for n in actual if n not in expected]:
        e, a = expected.get(name), actual.get(name)
        if e is None:
            rows.append((name, "added", None, a))
        elif a is None:
            rows.append((name, "removed", e, None))
        elif e != a:
            rows.append((name, "retyped", e, a))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, status string, expected string, actual string")


def _series_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def anomaly_report(volume: DataFrame, freshness: DataFrame, event_freshness: DataFrame, dimension: DataFrame,
                   column: DataFrame, drift: DataFrame) -> DataFrame:
    """Every flagged item of the monitors in one table, with its severity."""
    def flagged(df, monitor, series, severity):
        return df.where(F.col("is_anomaly")).select(
            F.lit(monitor).alias("monitor"), series.alias("series"), "day", "value", F.lit(severity).alias("severity"))
    return (
        flagged(volume, "volume", F.lit(""), "warn")
        .unionByName(flagged(freshness, "freshness", _series_text("model"), "warn"))
        .unionByName(flagged(event_freshness, "event_freshness", F.lit(""), "warn"))
        .unionByName(flagged(dimension, "dimension", _series_text("city", "weather_main"), "error"))
        .unionByName(flagged(column, "column", _series_text("metric"), "error"))
        .unionByName(drift.where(F.col("status").isin("added", "missing")).select(
            F.lit("schema").alias("monitor"), _series_text("source", "key").alias("series"),
            F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("value"),
            F.lit("error").alias("severity")))
    )


# DuckDB statements of the monitors at the default run time.
def _score_sql(source: str, keys: list[str], extra: str = "") -> str:
    part = f"partition by {', '.join(keys)} " if keys else ""
    cols = "".join(f"{k}, " for k in keys)
    return f"""
select {cols}day, value, mean, stddev,
       coalesce(case when value is null or n < {MIN_HISTORY} then false
                     when stddev = 0 then value <> mean
                     else abs(value - mean) > {SIGMAS} * stddev end, false) as is_anomaly{extra}
from (
  select *, avg(value) over w as mean, stddev_samp(value) over w as stddev, count(value) over w as n
  from ({source})
  window w as ({part}order by day rows between {LOOKBACK_DAYS} preceding and 1 preceding)
)"""


def _statements() -> dict[str, str]:
    from skyfold.operators.history import FORECAST_HISTORY_SQL, OBSERVATION_HISTORY_SQL as H
    from skyfold.runtime import WAREHOUSE_AS_OF_SQL as AS_OF

    last = f"(cast({AS_OF} as date) - 1)"

    def cal(first: str) -> str:
        return f"select cast(unnest(generate_series({first}, {last}, interval 1 day)) as date) as day"

    volume = _score_sql(f"""
      with d as (select cast(observation_dt as date) as day, count(*) as v from ({H})
                 where city = '{HOT_CITY}' and observation_dt is not null group by all),
      c as ({cal('(select min(day) from d)')})
      select c.day, cast(coalesce(d.v, 0) as double) as value from c left join d using (day)""", [])
    event = _score_sql(f"""
      with d as (select cast(loaded_at as date) as day,
                        max((epoch_us(loaded_at) - epoch_us(observation_dt)) / 1e6) as v from ({H})
                 where loaded_at is not null and observation_dt is not null group by all),
      c as ({cal('(select min(day) from d)')})
      select c.day, d.v as value from c left join d using (day)""", [])
    dimension = _score_sql(f"""
      with h as (select * from ({H})),
      d as (select city, weather_main, cast(observation_dt as date) as day, count(*) as v from h
            where observation_dt is not null group by all),
      pairs as (select distinct city, weather_main from h),
      c as ({cal('(select min(cast(observation_dt as date)) from h)')})
      select p.city, p.weather_main, c.day, cast(coalesce(d.v, 0) as double) as value
      from pairs p, c left join d on d.city is not distinct from p.city
        and d.weather_main is not distinct from p.weather_main and d.day = c.day""", ["city", "weather_main"])
    metrics = {
        "null_count": "count(*) filter (where temp is null)",
        "null_rate": "count(*) filter (where temp is null) / count(*)",
        "zero_count": "count(*) filter (where temp = 0)",
        "zero_rate": "count(*) filter (where temp = 0) / count(*)",
        "min": "min(temp)", "max": "max(temp)",
        "average": "cast(sum(temp) as double) / count(temp)",
        "stddev": "stddev_samp(cast(temp as double))", "variance": "var_samp(cast(temp as double))",
    }
    unpivot = " union all ".join(
        f"select day, '{m}' as metric, cast({e} as double) as value from h group by day" for m, e in metrics.items())
    column = _score_sql(f"""
      with h as (select *, cast(observation_dt as date) as day from ({H}) where observation_dt is not null),
      d as ({unpivot}),
      m as (select unnest([{', '.join(f"'{m}'" for m in metrics)}]) as metric),
      c as ({cal('(select min(day) from h)')})
      select m.metric, c.day,
             case when d.value is null and m.metric in ('null_count', 'zero_count') then 0 else d.value end as value
      from m, c left join d on d.metric = m.metric and d.day = c.day""", ["metric"])
    freshness = _score_sql(f"""
      with loads as (
        select distinct 'ods_weather_history' as model, loaded_at as t from ({H}) where loaded_at is not null
        union all
        select distinct 'ods_forecast_history', loaded_at from ({FORECAST_HISTORY_SQL}) where loaded_at is not null),
      gaps as (select model, cast(t as date) as day,
                      max((epoch_us(t) - epoch_us(prev)) / 1e6) as closed
               from (select model, t, lag(t) over (partition by model order by t) as prev from loads)
               group by all),
      c as (select model, cast(unnest(generate_series(min(cast(t as date)), {last}, interval 1 day)) as date) as day
            from loads group by model)
      select c.model, c.day,
             greatest(g.closed, (epoch_us(cast(c.day + 1 as timestamp))
                                 - epoch_us((select max(t) from loads l where l.model = c.model
                                             and l.t <= cast(c.day + 1 as timestamp)))) / 1e6) as value
      from c left join gaps g using (model, day)""", ["model"])
    drift_parts = []
    for source, table, keys in (("observation", "raw_current_weather", OBSERVATION_DOC_KEYS),
                                ("forecast", "raw_forecasts", FORECAST_DOC_KEYS)):
        base = ", ".join(f"('{k}')" for k in keys)
        drift_parts.append(f"""
      select '{source}' as source, coalesce(s.key, b.k) as key, coalesce(s.n, 0) as documents,
             case when b.k is null then 'added' when coalesce(s.n, 0) = 0 then 'missing'
                  when s.n < (select count(*) from {table}) then 'partial' else 'present' end as status,
             timezone('UTC', s.first_loaded) as first_loaded
      from (select key, count(*) as n, min(loaded_at) as first_loaded
            from (select distinct id, unnest(json_keys(doc)) as key, loaded_at from {table}) group by all) s
      full outer join (select * from (values {base}) as v(k)) b on b.k = s.key""")
    drift = " union all ".join(drift_parts)
    report = f"""
      select 'volume' as monitor, '' as series, day, value, 'warn' as severity from ({volume}) where is_anomaly
      union all select 'freshness', model, day, value, 'warn' from ({freshness}) where is_anomaly
      union all select 'event_freshness', '', day, value, 'warn' from ({event}) where is_anomaly
      union all select 'dimension', coalesce(city, '') || '|' || coalesce(weather_main, ''), day, value, 'error'
        from ({dimension}) where is_anomaly
      union all select 'column', metric, day, value, 'error' from ({column}) where is_anomaly
      union all select 'schema', source || '|' || key, null, null, 'error' from ({drift})
        where status in ('added', 'missing')"""
    return {"volume": volume, "event": event, "dimension": dimension, "column": column, "freshness": freshness,
            "drift": drift, "report": report}


_S = _statements()
VOLUME_ANOMALIES_SQL = _S["volume"]
EVENT_FRESHNESS_ANOMALIES_SQL = _S["event"]
DIMENSION_ANOMALIES_SQL = _S["dimension"]
COLUMN_ANOMALIES_SQL = _S["column"]
FRESHNESS_ANOMALIES_SQL = _S["freshness"]
SCHEMA_DRIFT_SQL = _S["drift"]
ANOMALY_REPORT_SQL = _S["report"]
