"""Idempotent per-micro-batch outputs and state for ``foreachBatch`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.session import path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing an earlier attempt.

    Only that folder is written to. Writing to ``path`` itself would make Spark
    compute anew whatever it has stored that was read from earlier batches.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All stored batches of ``path`` (those below ``before`` if given), without the id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    return df


def latest_batch(
    spark: SparkSession, path: str, schema: T.StructType, before: int
) -> tuple[int | None, Row | None]:
    """(id, row) of the stored batch with the largest id below ``before``, in one read.

    Meant for one-row-per-batch tables such as a job's meta entries. That of
    the batch before is found by its name, however many there are.
    """
    if before > 0 and (row := read_batch(spark, path, schema, before - 1).first()) is not None:
        return before - 1, row
    rows = read_batches(spark, path, schema, before)
    if BATCH_COLUMN not in rows.columns:
        return None, None
    row = rows.orderBy(F.desc(BATCH_COLUMN)).limit(1).first()
    return (None, None) if row is None else (row[BATCH_COLUMN], row)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """One stored batch; no other is listed."""
    folder = f"{path}/{BATCH_COLUMN}={batch_id}"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
