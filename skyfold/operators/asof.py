"""Look up the last value known at a time, however old it is.

A plain window over a city's whole past would sort it in one task.  Here time is
cut into short buckets and long chunks of buckets.  A value from the same bucket is
found by an equi-join; otherwise the last value of the earlier buckets is carried
forward, first within the chunk, then from chunk to chunk.  What is sorted holds
one row per bucket or chunk, not one per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_SECONDS = 3600
CHUNK_BUCKETS = 24 * 30


def _last_earlier(value: str, window) -> Column:
    return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def last_known(probes: DataFrame, facts: DataFrame, key: str, bucket_seconds: int = BUCKET_SECONDS,
               chunk_buckets: int = CHUNK_BUCKETS) -> DataFrame:
    """``key``, ``at`` and ``value`` of every probe: the value of the key's latest fact at or before ``at``.

    ``facts`` has one row per ``key`` and ``at`` (epoch seconds) with a
    ``value``; ``probes`` has ``key`` and ``at``, each pair once.  Probes
    without an earlier fact are left out.  Null keys match nothing.
    """
    bucket = F.floor(F.col("at") / bucket_seconds)
    facts = facts.select(key, bucket.alias("bucket"), F.struct("at", "value").alias("fact"))
    probes = probes.where(F.col(key).isNotNull()).select(key, "at", bucket.alias("bucket"))

    near = (probes.join(facts, [key, "bucket"]).where(F.col("fact.at") <= F.col("at"))
            .groupBy(key, "at").agg(F.max("fact").alias("near")))

    nothing = F.lit(None).cast(facts.schema["fact"].dataType)
    buckets = facts.unionByName(probes.select(key, "bucket", nothing.alias("fact"))).groupBy(key, "bucket").agg(
        F.max("fact").alias("last")).withColumn("chunk", F.floor(F.col("bucket") / chunk_buckets))
    chunks = buckets.groupBy(key, "chunk").agg(F.max("last").alias("last"))
    from_chunks = chunks.select(key, "chunk", _last_earlier("last", Window.partitionBy(key).orderBy("chunk")).alias("older"))
    carried = (buckets.withColumn("old", _last_earlier("last", Window.partitionBy(key, "chunk").orderBy("bucket")))
               .join(from_chunks, [key, "chunk"]).select(key, "bucket", F.coalesce("old", "older").alias("old")))

    found = probes.join(near, [key, "at"], "left").join(carried, [key, "bucket"])
    return found.select(key, "at", F.coalesce("near", "old").alias("fact")).where("fact is not null").select(
        key, "at", F.col("fact.value").alias("value"))
