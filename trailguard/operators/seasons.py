"""Unusual numbers of logins, measured against what is normal at that hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_SECONDS = 3600
WEEK_HOURS = 7 * 24
#: An hour is unusual if it is off by more than so many typical deviations.
UNUSUAL = 5


def hourly_attempts(attempts: DataFrame) -> DataFrame:
    """(account_id, hour, attempts) of every hour with an attempt; hours are counted from 1970."""
    hour = F.floor(F.unix_seconds(F.col("event_time").cast("timestamp")) / HOUR_SECONDS)
    timed = attempts.where("account_id IS NOT NULL AND event_time IS NOT NULL")
    return timed.groupBy("account_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("attempts"))


def unusual_periods(attempts: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """Runs of hours in which an account had far more or far fewer attempts than expected.

    Expected is the account's median at that hour of the week, so that neither
    nights and weekends nor a single attack shift it. The yardstick is the
    account's median deviation, and at least one attempt. Hours without an
    attempt count, from the first to the last hour of all accounts.

    The attempts are counted first. What follows has one row per account and
    hour, about 9,000 a year, however many attempts there were.
    """
    counted = hourly_attempts(attempts).checkpoint()
    first, last = counted.agg(F.min("hour"), F.max("hour")).first()
    hours = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("hour")
    every = counted.select("account_id").distinct().select("account_id", hours)
    every = every.join(counted, ["account_id", "hour"], "left").fillna(0, ["attempts"])
    # Whole weeks apart is the same weekday and hour of the day.
    alike = Window.partitionBy("account_id", F.pmod("hour", F.lit(WEEK_HOURS)))
    every = every.withColumn("expected", F.median("attempts").over(alike))
    off = F.abs(F.col("attempts") - F.col("expected"))
    every = every.withColumn("typical", F.median(off).over(Window.partitionBy("account_id")))
    found = every.where(off > unusual * F.greatest("typical", F.lit(1.0)))
    found = found.withColumn("direction", F.when(F.col("attempts") > F.col("expected"), "high").otherwise("low"))
    # Hours that follow each other are all equally far ahead of their rank.
    rank = F.row_number().over(Window.partitionBy("account_id", "direction").orderBy("hour"))
    periods = found.withColumn("run", F.col("hour") - rank).groupBy("account_id", "direction", "run").agg(
        *(F.timestamp_seconds(end("hour") * HOUR_SECONDS).cast("timestamp_ntz").alias(name) for name, end in (("first_hour", F.min), ("last_hour", F.max))),
        F.sum("attempts").alias("attempts"),
        F.sum("expected").alias("expected"),
    )
    return periods.select("account_id", "first_hour", "last_hour", "direction", "attempts", "expected")
