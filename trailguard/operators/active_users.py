"""Active users of any range of days, from one small stored summary a day.

A summary is a sketch of the day's distinct users. Sketches of several days merge
into that of their union, and none grows beyond a fixed size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2**14 registers of a sketch: a standard error of 0.8% in about 8 KB.
PRECISION = 14
WINDOWS = (1, 7, 30)


def store_daily_users(events: DataFrame, summary_dir: str, dates: Iterable[dt.date] | None = None) -> None:
    """Write the summary of each date of ``events``; with ``dates``, of these alone, also where no event is left.

    Summaries of other dates stay as they are.
    """
    rows = events.where("user_name IS NOT NULL").select(F.to_date("event_time").alias("event_date"), "user_name").where("event_date IS NOT NULL")
    if dates is not None:
        renewed = events.sparkSession.createDataFrame([(d,) for d in dates], "event_date date")
        rows = renewed.join(rows, "event_date", "left")
    sketches = rows.groupBy("event_date").agg(
        F.count("user_name").alias("events"), F.hll_sketch_agg("user_name", F.lit(PRECISION)).alias("users")
    )
    writer = sketches.withColumn("day", F.col("event_date").cast("string")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summary_dir)


def active_users(spark: SparkSession, summary_dir: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """(event_date, users_1d, users_7d, users_30d): estimated distinct users of the days up to each date.

    Every date from the first with events to the last has a row.
    """
    stored = spark.read.schema("event_date date, events long, users binary").parquet(summary_dir).where("events > 0")
    span = stored.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    # A summary counts for its own date and those after it, as far as the longest window reaches.
    reached = stored.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))))
    reached = reached.withColumn("event_date", F.date_add("event_date", F.col("age")))
    merged = reached.groupBy("event_date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in windows]
    )
    counts = [F.coalesce(f"users_{n}d", F.lit(0)).cast("double").alias(f"users_{n}d") for n in windows]
    return dates.join(merged, "event_date", "left").select("event_date", *counts)
