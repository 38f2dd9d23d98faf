"""A user's actions in a given order, such as a login, then a change of credentials, then a data read.

A step is the first fitting event after the one before. Each is looked up in two
levels: among the events of the same hour, and else in one row for each later
hour. A busy user's history is thereby spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailguard.operators.timeline import new_country_logins
from trailguard.operators.travel import select_logins

#: What follows the login in a takeover: new rights or credentials, then data.
TAKEOVER = {"change_time": ("AssumeRole", "CreateAccessKey", "UpdateLoginProfile"), "read_time": ("GetObject",)}
WITHIN_HOURS = 24


def first_after(points: DataFrame, events: DataFrame) -> DataFrame:
    """(user_name, at, following) of each distinct point (user_name, at): when the user's next event is, strictly later.

    Points without a later event are left out.
    """
    never = F.lit(None).cast("timestamp_ntz")
    times = points.select("user_name", "at", never.alias("event")).union(events.select("user_name", "event_time", "event_time"))
    times = times.groupBy("user_name", "at").agg(F.max("event").alias("event")).withColumn("hour", F.date_trunc("hour", "at"))

    def later(keys: list[str], order: str, value: str) -> F.Column:
        window = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return F.min(value).over(window)

    hours = times.groupBy("user_name", "hour").agg(F.min("event").alias("first"))
    hours = hours.withColumn("beyond", later(["user_name"], "hour", "first")).drop("first")
    within = times.withColumn("within", later(["user_name", "hour"], "at", "event"))
    found = within.join(hours, ["user_name", "hour"]).select("user_name", "at", F.coalesce("within", "beyond").alias("following"))
    return found.where("following IS NOT NULL")


def follow(starts: DataFrame, events: DataFrame, steps: dict[str, tuple[str, ...]], hours: int) -> DataFrame:
    """``starts`` (user_name, start) from which the user takes all ``steps`` in order in less than ``hours``.

    A step is any event of the names given. Its column has the time of the
    first one after the step before, so other events between don't matter.
    """
    found = starts.select("user_name", "start", F.col("start").alias("at")).distinct()
    timed = events.where("user_name IS NOT NULL AND event_time IS NOT NULL")
    for step, names in steps.items():
        following = first_after(found.select("user_name", "at"), timed.where(F.col("event_name").isin(*names)))
        in_time = F.col("following") < F.col("start") + F.make_dt_interval(hours=F.lit(hours))
        found = found.join(following, ["user_name", "at"]).where(in_time).withColumn(step, F.col("following"))
        found = found.withColumn("at", F.col("following")).drop("following")
    return found.drop("at")


def takeovers(events: DataFrame, steps: dict[str, tuple[str, ...]] = TAKEOVER, hours: int = WITHIN_HOURS) -> DataFrame:
    """Logins from a country new to the user that lead to all ``steps``, one row for each login row."""
    logins = new_country_logins(select_logins(events)).select(
        "user_name", F.col("event_time").alias("login_time"), "country", "ip_address", "event_id"
    )
    followed = follow(logins.select("user_name", F.col("login_time").alias("start")), events, steps, hours)
    return logins.join(followed.withColumnRenamed("start", "login_time"), ["user_name", "login_time"]).select(*logins.columns, *steps)
