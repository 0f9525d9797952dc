"""Continuous ingest of API response files into the landing store.

Responses may arrive late, in any order and more than once.  There is no
watermark, so none is dropped for its age; the landing write appends only ids it
does not hold.  Ids depend only on payload and step, so neither a file delivered
again nor a replayed micro-batch lands anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.schemas import API_PAYLOADS
from skyfold.sources import landing, payloads, tables
from skyfold.streaming.files import read_stream, run_available

DOCUMENT_COLUMNS = ("payload_id", "pos", "kind", "city", "event_time", "temp", "collected_ts")


def landed_documents(checked: DataFrame) -> DataFrame:
    """Observation and forecast documents of validated payloads in one layout, with their landing ids."""
    obs = payloads.flatten_observation_rows(checked).select(
        "payload_id", F.lit(0).alias("pos"), F.lit("observation").alias("kind"), "city",
        F.col("dt").alias("event_time"), "temp", "collected_ts")
    fc = payloads.explode_forecast_rows(checked).select(
        "payload_id", "pos", F.lit("forecast").alias("kind"), "city", F.col("forecast_dt").alias("event_time"),
        "temp", F.col("collection_dt").alias("collected_ts"))
    docs = obs.unionByName(fc)
    return docs.withColumn("_id", payloads.document_id(F.col("payload_id"), F.col("pos")))


def ingest_batch(spark: SparkSession, batch: DataFrame, out_dir: str, raw_dir: str | None = None) -> None:
    """Validate one micro-batch, quarantine rejects and append unseen documents.

    With ``raw_dir``, the batch's documents are also loaded into the raw
    tables there (insert-only, first write wins), stamped with the batch's
    latest request time, so the raw layer follows the stream without the
    overlapping extract windows.
    """
    checked = tables.materialize(spark, payloads.with_rejection(batch).drop("v"), "stream-checked")
    checked = checked.withColumn("v", F.try_parse_json("body"))
    span = landing.span_of(checked, "requested_at")
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "payload_id", "endpoint", "city_id", "requested_at", "reason")
    q = f"{out_dir}/quarantine"
    if tables.exists(spark, q):
        stored = landing.stored_near(spark.read.schema(rejects.schema).parquet(q), "requested_at", span)
        rejects = rejects.join(stored.select("payload_id"), "payload_id", "left_anti")
    tables.append(rejects, q)
    obs_docs = landing.observation_documents(payloads.flatten_observation_rows(checked))
    fc_docs = landing.forecast_documents(payloads.explode_forecast_rows(checked))
    landing.append_new_documents(spark, obs_docs, f"{out_dir}/current_weather", span)
    landing.append_new_documents(spark, fc_docs, f"{out_dir}/forecasts", span)
    landing.append_new_documents(spark, landed_documents(checked), f"{out_dir}/documents", span)
    if raw_dir is not None:
        loaded_at = checked.agg(F.max("requested_at")).first()[0]
        if loaded_at is not None:
            landing.load_raw(spark, obs_docs, f"{raw_dir}/raw_current_weather", loaded_at)
            landing.load_raw(spark, fc_docs, f"{raw_dir}/raw_forecasts", loaded_at)


def stream_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, raw_dir: str | None = None) -> DataFrame:
    """Ingest every response file available under ``source``; returns the landed documents so far.

    ``raw_dir``, when given, also receives raw envelopes of every landed document.
    """
    stream = read_stream(spark, source, API_PAYLOADS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, _: ingest_batch(spark, df, out_dir, raw_dir)) \
        .option("checkpointLocation", checkpoint)
    run_available(writer)
    return read_documents(spark, out_dir)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/documents"
    if not tables.exists(spark, path):
        return spark.createDataFrame([], "payload_id string, pos int, kind string, city string, event_time bigint, "
                                         "temp double, collected_ts timestamp")
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)


# DuckDB statement of the final landed documents: every flattened observation
# and exploded forecast step of the accepted payloads.
def _documents_sql() -> str:
    from skyfold.sources.payloads import EXPLODE_FORECASTS_SQL, FLATTEN_OBSERVATIONS_SQL

    return f"""
select payload_id, 0 as pos, 'observation' as kind, city, dt as event_time, temp, collected_ts
from ({FLATTEN_OBSERVATIONS_SQL})
union all
select payload_id, pos, 'forecast', city, forecast_dt, temp, collection_dt from ({EXPLODE_FORECASTS_SQL})
"""


STREAM_INGEST_PAYLOADS_SQL = _documents_sql()
