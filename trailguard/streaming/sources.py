"""Streaming readers of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailguard.schemas import RAW_LINES, TRAIL_RECORDS


def _stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def record_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered records as a stream; a micro-batch takes all new files unless limited."""
    return _stream(spark, landing_dir, TRAIL_RECORDS, files_per_trigger)


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines as a stream; a micro-batch takes all new files unless limited."""
    return _stream(spark, landing_dir, RAW_LINES, files_per_trigger)
