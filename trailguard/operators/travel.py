"""Impossible-travel detection: same-user login pairs close in time.

The pairing is an interval (band) self-join. Joining on the user alone would
compare every login of a user with every other over all history, which is
quadratic on a busy account. Instead the logins first shrink to their distinct
(user, minute, country) cells, and only cells are compared with each other:
those of one time bucket with the next ``reach`` buckets. However many logins a
busy account has, it has no more cells than minutes and countries. The logins
then join the cells that meet, by equality on user, minute and country, so a hot
user is spread over as many keys as it has cells and rows are matched only where
they make a pair. Each pair lies in exactly one pair of cells, so none comes
twice and duplicated rows still multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailguard.functions import minute_index
from trailguard.schemas import ALERT_COLUMNS, PAIR_COLUMNS

LOGIN_EVENT = "ConsoleLogin"
DEFAULT_WINDOW_MINUTES = 360
ALERT_REASON = "Impossible Travel"

# Logins are counted against those with the same values in these columns.
COUNTED_BY = ("user_name", "one_id")

# Columns every pair side carries.
SIDE_COLUMNS = ("user_name", "event_id", "event_time", "country", "ip_address")


def select_logins(events: DataFrame, event_name: str = LOGIN_EVENT) -> DataFrame:
    """Console logins: rows whose event name is exactly ``event_name``."""
    return events.where(F.col("event_name") == F.lit(event_name))


def deal_out(logins: DataFrame, parts: int) -> DataFrame:
    """Logins with their ``_minute``, in ``parts`` partitions by user, minute and country.

    ``login_pairs`` joins logins by these three. Stored like this, they are shuffled
    once and not again for each side of the pairs.
    """
    placed = logins.withColumn("_minute", minute_index("event_time"))
    return placed.repartition(parts, "user_name", "_minute", "country")


def _meeting_cells(logins: DataFrame, cell: list[str], max_minutes: int, width: int) -> DataFrame:
    """Pairs of distinct ``cell`` values (suffixes _1 and _2) of one user that are close enough in time.

    With the country in ``cell``, only cells of different countries meet.
    """
    reach = (max_minutes - 1) // width + 1
    bucket = F.floor(F.col("_minute") / F.lit(width)).cast("long")
    cells = logins.select("user_name", *cell).distinct()
    earlier = cells.select(
        "user_name",
        *[F.col(c).alias(f"{c}_1") for c in cell],
        F.explode(F.sequence(bucket, bucket + F.lit(reach))).alias("_bucket"),
    )
    later = cells.select("user_name", *[F.col(c).alias(f"{c}_2") for c in cell], bucket.alias("_bucket"))
    gap = F.col("_minute_2") - F.col("_minute_1")
    meet = (gap >= 0) & (gap < F.lit(max_minutes))
    if "country" in cell:
        meet &= F.col("country_1") != F.col("country_2")
    return earlier.join(later, ["user_name", "_bucket"]).where(meet).drop("_bucket")


def login_pairs(
    logins: DataFrame,
    max_minutes: int = DEFAULT_WINDOW_MINUTES,
    *,
    carry: tuple[str, ...] = (),
    bucket_minutes: int | None = None,
    require_country_change: bool = True,
) -> DataFrame:
    """Ordered pairs (a, b) of one user's logins less than ``max_minutes`` apart.

    A pair needs equal non-null user names, different non-null event ids,
    a strictly earlier than b and, by default, non-null countries that differ
    as exact strings. The gap counts minute boundaries crossed. Output columns
    are ``user_name``, ``<c>_1`` / ``<c>_2`` for every side column and every
    ``carry`` column, and ``minutes_between``. Logins from ``deal_out`` keep their
    partitions.
    """
    if max_minutes <= 0:
        raise ValueError("max_minutes must be positive")
    width = int(bucket_minutes or max_minutes)
    if width <= 0:
        raise ValueError("bucket_minutes must be positive")
    columns = list(dict.fromkeys([*SIDE_COLUMNS, *carry]))
    required = F.col("user_name").isNotNull() & F.col("event_id").isNotNull()
    required &= F.col("event_time").isNotNull()
    cell = ["_minute"]
    if require_country_change:
        required &= F.col("country").isNotNull()
        cell.append("country")
    minute = F.col("_minute") if "_minute" in logins.columns else minute_index("event_time").alias("_minute")
    usable = logins.where(required).select(*columns, minute)

    pairs = _meeting_cells(usable, cell, max_minutes, width)
    for i in (1, 2):
        side = usable.select("user_name", *[F.col(c).alias(f"{c}_{i}") for c in [*columns, "_minute"] if c != "user_name"])
        pairs = pairs.join(side, ["user_name", *[f"{c}_{i}" for c in cell]])
    distinct_events = (F.col("event_id_1") != F.col("event_id_2")) & (F.col("event_time_1") < F.col("event_time_2"))
    return pairs.where(distinct_events).select(
        "user_name",
        *[f"{c}_{i}" for i in (1, 2) for c in columns if c != "user_name"],
        (F.col("_minute_2") - F.col("_minute_1")).alias("minutes_between"),
    )


def travel_pairs(
    events: DataFrame,
    max_minutes: int = DEFAULT_WINDOW_MINUTES,
    *,
    carry: tuple[str, ...] = (),
    bucket_minutes: int | None = None,
) -> DataFrame:
    """Cross-country login pairs of the lake, with every side column."""
    return login_pairs(
        select_logins(events), max_minutes, carry=carry, bucket_minutes=bucket_minutes
    )


def _pairs_across_minutes(logins: DataFrame, max_minutes: int) -> DataFrame:
    """Counts of the pairs from different minutes, from the number of logins in each minute and country."""
    cells = logins.groupBy(*COUNTED_BY, "country", "minute").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("minute") / max_minutes)

    def side(number: int, buckets: F.Column) -> DataFrame:
        return cells.select(*COUNTED_BY, buckets.alias("bucket"), *[F.col(c).alias(f"{c}_{number}") for c in ("country", "minute", "n")])

    pairs = side(1, F.explode(F.array(bucket, bucket + 1))).join(side(2, bucket), [*COUNTED_BY, "bucket"])
    gap = F.col("minute_2") - F.col("minute_1")
    pairs = pairs.where((gap > 0) & (gap < max_minutes) & (F.col("country_1") != F.col("country_2")))
    return pairs.select(*COUNTED_BY, "country_1", "country_2", F.col("minute_1").alias("minute"), gap.alias("gap"), (F.col("n_1") * F.col("n_2")).alias("n"))


def _pairs_within_minutes(logins: DataFrame) -> DataFrame:
    """Counts of the pairs inside one minute: each login with the number of strictly earlier ones from every other country."""
    cells = logins.groupBy(*COUNTED_BY, "minute", "country", "event_time").agg(F.count(F.lit(1)).alias("n"))
    countries = cells.groupBy(*COUNTED_BY, "minute").agg(F.collect_set("country").alias("countries")).where(F.size("countries") > 1)
    cells = cells.join(countries, [*COUNTED_BY, "minute"]).withColumn("at", F.unix_micros(F.col("event_time").cast("timestamp")))
    own = cells.select(*COUNTED_BY, "minute", F.col("country").alias("country_1"), F.lit(None).alias("country_2"), "at", F.col("n").alias("earlier"), F.lit(0).alias("n"))
    others = F.explode(F.array_except("countries", F.array("country"))).alias("country_1")
    asked = cells.select(*COUNTED_BY, "minute", others, F.col("country").alias("country_2"), "at", F.lit(0).alias("earlier"), "n")
    before = Window.partitionBy(*COUNTED_BY, "minute", "country_1").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    met = own.union(asked).withColumn("earlier", F.sum("earlier").over(before)).where("country_2 IS NOT NULL AND earlier > 0")
    return met.select(*COUNTED_BY, "country_1", "country_2", "minute", F.lit(0).alias("gap"), (F.col("earlier") * F.col("n")).alias("n"))


def travel_counts(events: DataFrame, max_minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The number of ``travel_pairs`` (``alerts``) by user, countries, date of the first login and gap.

    Logins are counted, not paired, so a burst of logins costs time in
    proportion. Each login is counted twice: among all of the user's, and among
    those of its event id, whose pairs are taken off.
    """
    usable = "user_name IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL AND country IS NOT NULL"
    one_id = F.explode(F.array(F.lit(""), F.concat(F.lit("id "), "event_id"))).alias("one_id")
    logins = select_logins(events).where(usable).select("user_name", "country", "event_time", minute_index("event_time").alias("minute"), one_id)
    counts = _pairs_across_minutes(logins, max_minutes).union(_pairs_within_minutes(logins))
    date = F.date_from_unix_date(F.floor(F.col("minute") / 1440).cast("int")).alias("login_date_1")
    keys = "user_name", "country_1", "country_2", date, F.col("gap").alias("minutes_between")
    signed = F.when(F.col("one_id") == "", F.col("n")).otherwise(-F.col("n"))
    return counts.groupBy(*keys).agg(F.sum(signed).alias("alerts")).where("alerts > 0")


def pair_relation(pairs: DataFrame) -> DataFrame:
    """The unlabelled pair columns, earlier login first."""
    return pairs.select(
        "user_name",
        F.col("event_time_1").alias("login_time_1"),
        F.col("ip_address_1").alias("ip_1"),
        "country_1",
        F.col("event_time_2").alias("login_time_2"),
        F.col("ip_address_2").alias("ip_2"),
        "country_2",
        "minutes_between",
    ).select(*PAIR_COLUMNS)


def label_alerts(pairs: DataFrame) -> DataFrame:
    """The alert report's nine columns, with the alert reason."""
    return pairs.select(
        "user_name",
        "country_1",
        F.col("ip_address_1").alias("ip_1"),
        F.col("event_time_1").alias("login_time_1"),
        "country_2",
        F.col("ip_address_2").alias("ip_2"),
        F.col("event_time_2").alias("login_time_2"),
        "minutes_between",
        F.lit(ALERT_REASON).alias("alert_reason"),
    ).select(*ALERT_COLUMNS)


def sort_alerts(alerts: DataFrame) -> DataFrame:
    """Smallest gap first.

    The gap has few distinct values, so the other columns follow as
    tie-breakers; they make the order repeatable and let the range shuffle of
    the sort spread one popular gap over many partitions.
    """
    return alerts.orderBy(
        "minutes_between", "user_name", "login_time_1", "login_time_2", "country_1",
        "country_2", "ip_1", "ip_2",
    )


def impossible_travel_alerts(
    events: DataFrame,
    max_minutes: int = DEFAULT_WINDOW_MINUTES,
    *,
    bucket_minutes: int | None = None,
) -> DataFrame:
    """The labelled alert report over lake rows, smallest gap first."""
    pairs = travel_pairs(events, max_minutes, bucket_minutes=bucket_minutes)
    return sort_alerts(label_alerts(pairs))
