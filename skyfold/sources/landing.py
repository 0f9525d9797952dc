"""Landing store writes and the landing-to-raw load.

Landing documents get ids that depend only on their payload and step, so an
ingest that is re-run, or that sees a re-delivered file, finds the ids already
present and appends nothing.  The raw load keeps the first write of an id:
new envelopes are the batch rows whose id is absent from the target, found
with a left anti join on ``id``.

A document keeps the time at which it was collected, so its id can only be stored
with that time.  Both writes compare a batch with stored rows of its own times and
skip the others by the statistics in their files: an hourly run reads hours, not
the whole store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from skyfold.schemas import CURRENT_WEATHER, FORECASTS, RAW
from skyfold.sources import payloads as P
from skyfold.sources import tables

# Timestamp text inside raw documents: microseconds, no zone.
DOC_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def observation_documents(flat: DataFrame) -> DataFrame:
    """Flattened observations in the landing layout, with deterministic ids."""
    return flat.select(
        P.document_id(F.col("payload_id"), F.lit(0)).alias("_id"),
        *[F.col(f.name).cast(f.dataType) if f.name in flat.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in CURRENT_WEATHER.fields if f.name != "_id"],
    )


def forecast_documents(steps: DataFrame) -> DataFrame:
    """Exploded forecast steps in the landing layout, with deterministic ids."""
    return steps.select(
        P.document_id(F.col("payload_id"), F.col("pos")).alias("_id"),
        *[F.col(f.name).cast(f.dataType) if f.name in steps.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in FORECASTS.fields if f.name != "_id"],
    )


#: A response delivered again may state another request time, up to this much apart.
_APART_MICROS = 86_400_000_000
#: Raw rows with their document's collection time; readers of the raw layer don't see that column.
_TIMED_RAW = T.StructType([*RAW.fields, T.StructField("collected_at", T.TimestampType())])


def span_of(rows: DataFrame, at: str) -> tuple[int, int] | None:
    """First and last time in column ``at``, in microseconds since 1970; none without any."""
    first, last = rows.agg(F.unix_micros(F.min(at)), F.unix_micros(F.max(at))).first()
    return None if first is None else (first, last)


def stored_near(stored: DataFrame, at: str, span: tuple[int, int] | None) -> DataFrame:
    """Stored rows that may repeat rows of this span: those with a time near it, or with none."""
    near = F.col(at).isNull()
    if span is not None:
        near |= F.col(at).between(F.timestamp_micros(F.lit(span[0] - _APART_MICROS)), F.timestamp_micros(F.lit(span[1] + _APART_MICROS)))
    return stored.where(near)


def collected_at(docs: DataFrame) -> str:
    """The column that holds when documents were collected."""
    return "collected_ts" if "collected_ts" in docs.columns else "collection_dt"


def append_new_documents(spark: SparkSession, docs: DataFrame, path: str, span: tuple[int, int] | None) -> int:
    """Append documents whose ``_id`` the landing table at ``path`` does not hold yet.

    ``span`` covers the times at which they were collected (see ``span_of``).
    """
    if tables.exists(spark, path):
        stored = stored_near(spark.read.schema(docs.schema).parquet(path), collected_at(docs), span)
        docs = docs.join(stored.select("_id"), "_id", "left_anti")
    docs = tables.materialize(spark, docs, "landing-batch")
    n = docs.count()
    if n:
        tables.append(docs, path)
    return n


def raw_envelope(docs: DataFrame, loaded_at: _dt.datetime, *more: Column) -> DataFrame:
    """``(id, doc, loaded_at)``: the whole document as JSON text, nulls kept, times without zone; then ``more`` columns."""
    doc = F.to_json(
        F.struct(*[F.col(c) for c in docs.columns]),
        {"ignoreNullFields": "false", "timestampFormat": DOC_TIMESTAMP_FORMAT},
    )
    return docs.select(F.col("_id").cast("string").alias("id"), doc.alias("doc"),
                       F.lit(loaded_at).cast("timestamp").alias("loaded_at"), *more)


def load_raw(spark: SparkSession, batch: DataFrame, path: str, loaded_at: _dt.datetime) -> dict:
    """Insert batch documents with unseen ids into the raw table at ``path``.

    Creates the table when absent.  Ids already present are skipped and their
    rows never change (the first write wins).  Returns existing, inserted and
    skipped counts.  Rows that reached the table by other means carry no
    collection time and are always compared.
    """
    # The batch is selected from the whole store, or parsed from responses, and used several times below.
    batch = tables.materialize(spark, batch, "load-batch")
    at = collected_at(batch)
    once = batch.dropDuplicates(["_id"])
    new = raw_envelope(once, loaded_at, F.col(at).alias("collected_at"))
    existing = 0
    if tables.exists(spark, path):
        target = spark.read.schema(_TIMED_RAW).parquet(path)
        existing = target.count()
        new = new.join(stored_near(target, "collected_at", span_of(batch, at)).select("id"), "id", "left_anti")
    new = tables.materialize(spark, new, "raw-batch")
    inserted = new.count()
    if inserted:
        tables.append(new, path)
    elif not tables.exists(spark, path):
        spark.createDataFrame([], _TIMED_RAW).write.mode("append").parquet(path)
    return {"existing": existing, "inserted": inserted, "skipped": batch.count() - inserted}
