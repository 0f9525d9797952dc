"""A served table of the latest observation per city, kept current from a stream.

The streaming aggregate keeps one state row per unified city (the greatest
``(collected_ts, _id)`` document so far); in update mode each micro-batch
emits only the cities it changed, which replace their rows in the served
table.  The maximum does not depend on arrival order, and a replayed batch
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.functions.columns import canonical_city
from skyfold.schemas import CURRENT_WEATHER
from skyfold.sources import tables
from skyfold.streaming.files import read_stream

COLUMNS = ("city", "_id", "dt", "temp", "humidity", "weather_main", "collected_ts")


def latest_per_city_stream(docs: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest document per unified city."""
    keep = ("collected_ts", "_id", "dt", "temp", "humidity", "weather_main")
    return (
        docs.where(F.col("city").isNotNull())
        .withColumn("city", canonical_city(F.col("city")))
        .groupBy("city")
        .agg(F.max(F.struct(*keep)).alias("b"))
        .select("city", *[F.col(f"b.{c}").alias(c) for c in keep[1:]], F.col("b.collected_ts").alias("collected_ts"))
        .select(*COLUMNS)
    )


def serve_batch(spark: SparkSession, changed: DataFrame, served: str) -> None:
    """Replace the served rows of the cities this batch changed."""
    changed = tables.materialize(spark, changed, "latest-changed")
    current = tables.read_table(spark, served, changed.schema)
    tables.replace_table(spark, current.join(changed.select("city"), "city", "left_anti").unionByName(changed), served)


def stream_latest_per_city(spark: SparkSession, source: str, served: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the served table with every landing file available now; returns the served table."""
    docs = read_stream(spark, source, CURRENT_WEATHER, max_files_per_trigger)
    query = (
        latest_per_city_stream(docs).writeStream.outputMode("update")
        .foreachBatch(lambda df, _: serve_batch(spark, df, served))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return tables.read_table(spark, served, latest_per_city_stream(docs).schema)
