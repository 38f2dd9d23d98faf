"""Checks of delivered records and of the lake: copies, reused ids, bad fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.functions import is_iso_time, try_parse_event_time
from trailguard.operators.normalize import LOG_FILE_SUFFIX
from trailguard.schemas import EVENT_COLUMNS, RAW_COLUMNS


# Issue codes of record validation, in sorted order.
ISSUE_CODES = (
    "bad_time",
    "country_not_code",
    "not_log_file",
    "null_country",
    "null_event_id",
    "null_time",
    "null_user",
    "shared_event_id",
)

COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"


def record_content() -> F.Column:
    """A record's content: every raw field, nested ones included, as one struct.

    Grouping and distinct on it treat null as equal to null.
    """
    return F.struct(*[F.col(c) for c in RAW_COLUMNS])


def content_digest() -> F.Column:
    """A short stand-in for ``record_content`` where contents are only told apart."""
    return F.sha2(F.to_json(record_content()), 256)


def first_arrivals(records: DataFrame) -> DataFrame:
    """One row per distinct record content: the copy received first.

    Ties on arrival time go to the smallest file name. ``min_by`` over
    (received_at, file_name) is a partial aggregate, so even a record
    delivered a huge number of times is reduced map-side.
    """
    arrival = F.struct(F.col("received_at"), F.col("file_name"))
    first = records.groupBy(record_content().alias("_content")).agg(
        F.min(arrival).alias("_arrival")
    )
    return first.select("_content.*", "_arrival.file_name", "_arrival.received_at")


def event_id_versions(records: DataFrame) -> DataFrame:
    """Per non-null eventID: rows, distinct contents, first and last arrival."""
    with_id = records.where(F.col("eventID").isNotNull())
    return with_id.groupBy("eventID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(content_digest()).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def duplicate_ids(records: DataFrame) -> DataFrame:
    return event_id_versions(records).where(F.col("rows") >= 2)


def record_issues(records: DataFrame) -> DataFrame:
    """Every record with at least one issue, with the sorted list of its issue codes."""
    shared = (
        event_id_versions(records)
        .where(F.col("versions") >= 2)
        .select(F.col("eventID").alias("_shared_id"))
    )
    flagged = records.join(shared, records["eventID"] == shared["_shared_id"], "left")
    user = F.col("userIdentity.userName")
    time = F.col("eventTime")
    country = F.col("country")
    checks = {
        "bad_time": time.isNotNull() & ~is_iso_time(time),
        "country_not_code": country.isNotNull() & ~country.rlike(COUNTRY_CODE_PATTERN),
        "not_log_file": ~F.col("file_name").endswith(LOG_FILE_SUFFIX),
        "null_country": country.isNull(),
        "null_event_id": F.col("eventID").isNull(),
        "null_time": time.isNull(),
        "null_user": F.col("userIdentity").isNull() | user.isNull(),
        "shared_event_id": F.col("_shared_id").isNotNull(),
    }
    codes = F.filter(
        F.array(*[F.when(checks[c], F.lit(c)) for c in ISSUE_CODES]), lambda x: x.isNotNull()
    )
    return (
        flagged.select("eventID", "file_name", "received_at", codes.alias("issues"))
        .where(F.size("issues") > 0)
    )


def misfiled_lake_rows(lake: DataFrame) -> DataFrame:
    """Lake rows whose partition values are not the calendar date of their time."""
    expected = F.to_date("event_time")
    parts = [F.col("year"), F.col("month"), F.col("day")]
    want = [F.year(expected), F.month(expected), F.dayofmonth(expected)]
    timed_wrong = F.col("event_time").isNotNull() & F.exists(
        F.array(*[(p.isNull() | (p != w)) for p, w in zip(parts, want, strict=True)]),
        lambda x: x,
    )
    untimed_wrong = F.col("event_time").isNull() & (
        parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    )
    return lake.where(timed_wrong | untimed_wrong).select(
        "event_id", "event_time", "year", "month", "day", expected.alias("expected_date")
    )


def repeated_lake_rows(lake: DataFrame) -> DataFrame:
    """Lake rows stored two or more times, with their copy count."""
    return (
        lake.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def arrival_delays(records: DataFrame) -> DataFrame:
    """Per UTC event date: records, late over 1 h and 24 h, and the largest delay."""
    timed = records.withColumn("_event_time", try_parse_event_time("eventTime")).where(
        F.col("_event_time").isNotNull()
    )
    delay_us = F.expr("timestampdiff(MICROSECOND, _event_time, received_at)")
    hour_us = 3_600_000_000
    return (
        timed.withColumn("_delay", delay_us)
        .groupBy(F.to_date("_event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_delay") > hour_us, F.lit(1))).alias("late_1h"),
            F.count(F.when(F.col("_delay") > 24 * hour_us, F.lit(1))).alias("late_24h"),
            F.floor(F.max("_delay") / F.lit(60_000_000)).cast("long").alias("max_delay_minutes"),
        )
    )


def file_inventory(records: DataFrame) -> DataFrame:
    """Per delivered file: rows, whether it is a log file, event and arrival ranges, users."""
    event_time = try_parse_event_time("eventTime")
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.first(F.col("file_name").endswith(LOG_FILE_SUFFIX)).alias("is_log_file"),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.countDistinct("userIdentity.userName").alias("users"),
    )


def login_outcomes(records: DataFrame) -> DataFrame:
    """Console logins per country: successes, failures, anything else, users."""
    logins = records.where(
        F.col("file_name").endswith(LOG_FILE_SUFFIX) & (F.col("eventName") == F.lit("ConsoleLogin"))
    )
    outcome = F.col("responseElements.ConsoleLogin")
    return logins.groupBy("country").agg(
        F.count(F.when(outcome == F.lit("Success"), F.lit(1))).alias("successes"),
        F.count(F.when(outcome == F.lit("Failure"), F.lit(1))).alias("failures"),
        F.count(
            F.when(outcome.isNull() | ~outcome.isin("Success", "Failure"), F.lit(1))
        ).alias("other"),
        F.countDistinct("userIdentity.userName").alias("users"),
    )
