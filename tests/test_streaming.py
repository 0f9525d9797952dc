"""Streaming jobs equal their batch counterparts, across deliveries and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyfold.operators import history, serving
from skyfold.plans import streams
from skyfold.plans.inputs import Inputs
from skyfold.session import new_run_dir
from skyfold.sources import payloads
from skyfold.streaming import ingest, latest, refresh
from tests.conftest import data_dir
from tests.oracle import rows_of


def _expected_documents(api_payloads):
    obs = payloads.flatten_observations(api_payloads).select(
        "payload_id", F.lit(0).alias("pos"), F.lit("observation").alias("kind"), "city",
        F.col("dt").alias("event_time"), "temp", "collected_ts")
    fc = payloads.explode_forecasts(api_payloads).select(
        "payload_id", "pos", F.lit("forecast").alias("kind"), "city", F.col("forecast_dt").alias("event_time"),
        "temp", F.col("collection_dt").alias("collected_ts"))
    return obs.unionByName(fc)


def test_stream_ingest_equals_batch(spark):
    base = data_dir("odd")
    got = streams.run_stream_ingest_payloads(spark, base)
    assert rows_of(got) == rows_of(_expected_documents(Inputs(spark, base).api_payloads))


def test_stream_ingest_matches_statement(spark):
    from skyfold.streaming.ingest import STREAM_INGEST_PAYLOADS_SQL
    from tests.oracle import assert_same, duck

    base = data_dir("sf0.01")
    assert_same(streams.run_stream_ingest_payloads(spark, base), duck(base), STREAM_INGEST_PAYLOADS_SQL)


def test_stream_ingest_restart_and_redelivery(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    p = i.api_payloads
    mid = p.agg(F.percentile_approx(F.unix_micros("requested_at"), 0.5)).first()[0]
    first = p.where(F.unix_micros("requested_at") <= mid)
    run = new_run_dir(spark, "test-stream-ingest")
    first.write.mode("append").parquet(f"{run}/inbox")
    ingest.stream_ingest(spark, f"{run}/inbox", f"{run}/out", f"{run}/ck")
    # The same files delivered again, then the rest.
    first.write.mode("append").parquet(f"{run}/inbox")
    p.where(F.unix_micros("requested_at") > mid).write.mode("append").parquet(f"{run}/inbox")
    got = ingest.stream_ingest(spark, f"{run}/inbox", f"{run}/out", f"{run}/ck")
    assert rows_of(got) == rows_of(_expected_documents(p))


def test_stream_refresh_equals_full_history(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    run = new_run_dir(spark, "test-stream-refresh")
    hours = sorted(r[0] for r in i.raw_current_weather.select(F.date_trunc("day", "loaded_at")).distinct().collect())
    for n, day in enumerate(hours[:3]):
        nxt = hours[n + 1]
        for src, name in ((i.raw_current_weather, "obs"), (i.raw_forecasts, "fc")):
            src.where((F.col("loaded_at") >= day) & (F.col("loaded_at") < nxt)).write.mode("append").parquet(
                f"{run}/{name}")
        refresh.stream_refresh(spark, f"{run}/obs", f"{run}/fc", f"{run}/wh", f"{run}/ck")
    for src, name in ((i.raw_current_weather, "obs"), (i.raw_forecasts, "fc")):
        src.where(F.col("loaded_at") >= hours[3]).write.mode("append").parquet(f"{run}/{name}")
    got = refresh.stream_refresh(spark, f"{run}/obs", f"{run}/fc", f"{run}/wh", f"{run}/ck")
    assert rows_of(got) == rows_of(i.observation_history)


def test_latest_per_city_ignores_arrival_order(spark):
    i = Inputs(spark, data_dir("odd"))
    cw = i.current_weather
    mid = cw.agg(F.percentile_approx(F.unix_micros("collected_ts"), 0.5)).first()[0]
    run = new_run_dir(spark, "test-stream-latest")
    cw.where(F.unix_micros("collected_ts") > mid).write.mode("append").parquet(f"{run}/inbox")
    latest.stream_latest_per_city(spark, f"{run}/inbox", f"{run}/served", f"{run}/ck")
    cw.where(F.unix_micros("collected_ts") <= mid).write.mode("append").parquet(f"{run}/inbox")
    got = latest.stream_latest_per_city(spark, f"{run}/inbox", f"{run}/served", f"{run}/ck")
    assert rows_of(got) == rows_of(serving.latest_observation_per_city(cw))


def test_stream_ingest_feeds_the_raw_layer(spark):
    from skyfold.operators import staging
    from skyfold.schemas import RAW

    i = Inputs(spark, data_dir("sf0.001"))
    run = new_run_dir(spark, "test-stream-raw")
    i.api_payloads.write.mode("append").parquet(f"{run}/inbox")
    ingest.stream_ingest(spark, f"{run}/inbox", f"{run}/out", f"{run}/ck", raw_dir=f"{run}/raw")
    raw = spark.read.schema(RAW).parquet(f"{run}/raw/raw_current_weather")
    landed = spark.read.parquet(f"{run}/out/current_weather")
    assert raw.count() == landed.count() > 0
    staged = staging.stage_observations(raw).select("raw_id", "temp").collect()
    by_id = {r._id: r.temp for r in landed.select("_id", "temp").collect()}
    assert all((r.temp is None and by_id[r.raw_id] is None) or float(r.temp) == by_id[r.raw_id] for r in staged)


def test_stream_refresh_takes_one_load_in_any_number_of_batches(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    run = new_run_dir(spark, "test-split-load")
    load = i.raw_current_weather.withColumn("loaded_at", F.lit("2026-01-15 10:05:00").cast("timestamp"))
    load.repartition(4).write.parquet(f"{run}/obs")
    i.raw_forecasts.limit(0).write.parquet(f"{run}/fc")
    got = refresh.stream_refresh(spark, f"{run}/obs", f"{run}/fc", f"{run}/wh", f"{run}/ck", max_files_per_trigger=1)
    from skyfold.operators import history, staging

    assert rows_of(got) == rows_of(history.observation_history(staging.stage_observations(load)))


def test_stream_ingest_keeps_responses_that_arrive_late(spark):
    p = Inputs(spark, data_dir("sf0.001")).api_payloads
    mid = p.agg(F.percentile_approx(F.unix_micros("requested_at"), 0.5)).first()[0]
    run = new_run_dir(spark, "test-late-responses")
    for newer in (True, False):
        p.where((F.unix_micros("requested_at") > mid) == newer).write.mode("append").parquet(f"{run}/inbox")
        got = ingest.stream_ingest(spark, f"{run}/inbox", f"{run}/out", f"{run}/ck")
    assert rows_of(got) == rows_of(_expected_documents(p))


def test_refresh_keeps_no_raw_documents_in_memory(spark, tmp_path, monkeypatch):
    def cached():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    before, during, upsert = cached(), [], history.upsert_observations
    monkeypatch.setattr(history, "upsert_observations", lambda *args, **more: (during.append(cached()), upsert(*args, **more)))
    i = Inputs(spark, data_dir("sf0.001"))
    batch = i.raw_current_weather.selectExpr("*", "'observation' as source").unionByName(i.raw_forecasts.selectExpr("*", "'forecast' as source"))
    refresh.refresh_batch(spark, batch, str(tmp_path / "warehouse"))
    assert during == [before]
