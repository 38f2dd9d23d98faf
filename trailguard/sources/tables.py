"""The project's Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trailguard.schemas import EVENTS, RAW_LINES, TRAIL_RECORDS

TABLE_SCHEMAS = {
    "trail_records": TRAIL_RECORDS,
    "signin_records": TRAIL_RECORDS,
    "raw_lines": RAW_LINES,
    "lake_events": EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    path = table_path(tables_dir, name)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"table {name!r} not found at {path}") from err


def trail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trail_records")


def signin_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signin_records")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def lake_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_events")
