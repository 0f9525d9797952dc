"""Streaming file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def source_pattern(path: str) -> str:
    """A path the file source accepts: folders as they are, a single file as a one-file glob."""
    if path.endswith(".parquet") and not path.endswith("/"):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(path))


def run_available(stream_writer) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
