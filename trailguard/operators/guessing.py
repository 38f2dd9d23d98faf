"""Password guessing: bursts of failed logins, and successes right after one.

Attempts are counted by key and exact time, and looked at in stretches of the
window's length together with the neighbouring stretch, so one task holds two
windows of a subject's time, not its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailguard.functions.time import parse_event_time
from trailguard.operators.normalize import log_files_only
from trailguard.operators.timeline import session_starts
from trailguard.operators.travel import LOGIN_EVENT
from trailguard.schemas import RAW_COLUMNS

MIN_FAILURES = 5
WINDOW_MINUTES = 10


def login_attempts(records: DataFrame) -> DataFrame:
    """Timed console logins of a delivered batch with their outcome, repeated deliveries taken once."""
    logins = log_files_only(records).where((F.col("eventName") == LOGIN_EVENT) & F.col("eventTime").isNotNull())
    return logins.select(*RAW_COLUMNS).distinct().select(
        F.col("userIdentity.userName").alias("user_name"),
        parse_event_time(F.col("eventTime")).alias("event_time"),
        F.col("sourceIPAddress").alias("ip_address"),
        "country",
        F.col("eventID").alias("event_id"),
        F.col("responseElements.ConsoleLogin").alias("outcome"),
        F.col("userIdentity.accountId").alias("account_id"),
    )


def _over_window(cells: DataFrame, keys: list[str], minutes: int, ahead: bool, **values: F.Column) -> DataFrame:
    """Add aggregates over the rows of equal keys less than ``minutes`` after each row, itself included.

    With ``ahead`` False, over those strictly before it instead.
    """
    width = minutes * 60_000_000
    micros = F.unix_micros(F.col("event_time").cast("timestamp"))
    near = cells.withColumn("_us", micros).withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    neighbour = F.when(F.col("_own"), 0).otherwise(-1 if ahead else 1)
    near = near.withColumn("_stretch", F.floor(F.col("_us") / width) + neighbour)
    window = Window.partitionBy(*keys, "_stretch").orderBy("_us")
    window = window.rangeBetween(0, width - 1) if ahead else window.rangeBetween(1 - width, -1)
    near = near.withColumns({name: value.over(window) for name, value in values.items()})
    return near.where("_own").drop("_us", "_own", "_stretch")


def _bursts(failures: DataFrame, subject: str, kind: str, min_failures: int, minutes: int) -> DataFrame:
    failures = failures.where(F.col(subject).isNotNull())
    times = failures.groupBy(subject, "event_time").agg(F.count(F.lit(1)).alias("n"))
    times = _over_window(times, [subject], minutes, True, _following=F.sum("n"))
    # A time opens a crowded window if enough failures follow; such windows
    # share a failure exactly if they open less than a window apart.
    opens = F.when(F.col("_following") >= min_failures, F.col("event_time"))
    times = times.withColumn("_opens", opens)
    bursts = session_starts(times.where("_opens IS NOT NULL"), minutes, key=subject, ts="_opens")
    earlier = _over_window(times, [subject], minutes, False, _before=F.max("_opens"))
    inside = earlier.withColumn("_opens", F.coalesce("_opens", "_before")).select(subject, "event_time", "_opens")
    inside = inside.join(bursts, [subject, "_opens"])
    return failures.join(inside, [subject, "event_time"]).groupBy(
        F.lit(kind).alias("kind"), F.col(subject).alias("subject"), F.col("session_start").alias("first_failure")
    ).agg(
        F.max("event_time").alias("last_failure"),
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("user_name").alias("users"),
        F.countDistinct("ip_address").alias("addresses"),
    ).select("kind", "subject", "first_failure", "last_failure", "failures", "users", "addresses")


def failed_login_bursts(
    attempts: DataFrame, min_failures: int = MIN_FAILURES, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Bursts of failed logins of each user and, separately, from each address.

    Any ``min_failures`` failures less than ``minutes`` apart are in one
    burst, and bursts that share a failure are one.
    """
    failures = attempts.where("outcome = 'Failure'")
    users = _bursts(failures, "user_name", "user", min_failures, minutes)
    return users.union(_bursts(failures, "ip_address", "address", min_failures, minutes))


def guessed_logins(
    attempts: DataFrame, min_failures: int = MIN_FAILURES, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Successful logins with ``min_failures`` or more failures of the user in the ``minutes`` before."""
    attempts = attempts.where("user_name IS NOT NULL")
    failed = F.count(F.when(F.col("outcome") == "Failure", 1))

    def failures_before(keys: list[str], name: str) -> DataFrame:
        times = attempts.groupBy(*keys, "event_time").agg(failed.alias("n"))
        return _over_window(times, keys, minutes, False, **{name: F.sum("n")}).drop("n")

    guessed = attempts.where("outcome = 'Success'").join(
        failures_before(["user_name"], "failures").where(F.col("failures") >= min_failures), ["user_name", "event_time"]
    )
    same_ip = failures_before(["user_name", "ip_address"], "same_ip_failures")
    return guessed.join(same_ip, ["user_name", "ip_address", "event_time"], "left").select(
        "user_name", F.col("event_time").alias("login_time"), "ip_address", "country", "event_id", "failures",
        F.coalesce("same_ip_failures", F.lit(0)).alias("same_ip_failures"),
    )
