"""Raw audit records to lake rows and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.functions import (
    date_parts,
    is_iso_time,
    format_event_time,
    parse_event_time,
    principal_id,
    stable_record_id,
    user_arn,
)
from trailguard.schemas import EVENT_COLUMNS, RAW_COLUMNS

# Values a raw record gets when the lake row has none (the record format's defaults).
DEFAULT_EVENT_VERSION = "1.08"
DEFAULT_ACCOUNT_ID = "123456789012"
DEFAULT_EVENT_NAME = "ConsoleLogin"
IDENTITY_TYPE = "IAMUser"
EVENT_SOURCE = "signin.amazonaws.com"
LOGIN_OUTCOME = "Success"

LOG_FILE_SUFFIX = ".json"


def log_files_only(df: DataFrame, column: str = "file_name") -> DataFrame:
    """Rows delivered in log files: names ending '.json', case-sensitive."""
    return df.where(F.col(column).endswith(LOG_FILE_SUFFIX))


def assert_iso_times(raw: DataFrame) -> None:
    """Raise a clear error, before anything is written, if an event time is not ISO-8601."""
    text = F.col("eventTime")
    bad = raw.where(text.isNotNull() & ~is_iso_time(text)).select("eventTime").limit(1).collect()
    if bad:
        raise ValueError(f"eventTime is not an ISO-8601 time: {bad[0][0]!r}")


def flatten_identity(raw: DataFrame) -> DataFrame:
    """Lift the user and account out of the identity struct."""
    return raw.withColumns(
        {
            "user_name": F.col("userIdentity.userName").cast("string"),
            "account_id": F.col("userIdentity.accountId").cast("string"),
        }
    )


def normalize_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map raw records to the twelve lake columns.

    Text fields are copied unchanged; the event time is parsed as ISO-8601 and
    shifted to UTC, failing the query on text that is not a time; year, month
    and day are its UTC calendar parts. No row is dropped. ``keep`` names raw
    columns to carry after the lake columns (e.g. ``received_at``).
    """
    event_time = parse_event_time(F.col("eventTime"))
    flat = raw.select(
        F.col("eventVersion").cast("string").alias("event_version"),
        F.col("userIdentity.userName").cast("string").alias("user_name"),
        F.col("userIdentity.accountId").cast("string").alias("account_id"),
        event_time.alias("event_time"),
        F.col("eventName").cast("string").alias("event_name"),
        F.col("sourceIPAddress").cast("string").alias("ip_address"),
        F.col("country").cast("string").alias("country"),
        F.col("userAgent").cast("string").alias("user_agent"),
        F.col("eventID").cast("string").alias("event_id"),
        *[F.col(k) for k in keep],
    )
    return flat.select(*EVENT_COLUMNS[:9], *date_parts("event_time"), *keep)


def to_audit_records(events: DataFrame) -> DataFrame:
    """Wrap lake rows in the nested raw-record envelope, for export.

    Values the lake keeps are copied; the rest take the record defaults.
    Record ids missing from the lake are derived from the row, so an export
    repeated later gives the same ids.
    """
    row_key = [F.col(c) for c in EVENT_COLUMNS[:9]]
    account = F.coalesce(F.col("account_id"), F.lit(DEFAULT_ACCOUNT_ID))
    return events.select(
        F.coalesce(F.col("event_version"), F.lit(DEFAULT_EVENT_VERSION)).alias("eventVersion"),
        F.struct(
            F.lit(IDENTITY_TYPE).alias("type"),
            principal_id(row_key).alias("principalId"),
            user_arn(account, F.col("user_name")).alias("arn"),
            account.alias("accountId"),
            F.col("user_name").alias("userName"),
        ).alias("userIdentity"),
        format_event_time("event_time").alias("eventTime"),
        F.lit(EVENT_SOURCE).alias("eventSource"),
        F.coalesce(F.col("event_name"), F.lit(DEFAULT_EVENT_NAME)).alias("eventName"),
        F.col("ip_address").alias("sourceIPAddress"),
        F.col("country"),
        F.col("user_agent").alias("userAgent"),
        F.lit(None).cast("string").alias("requestParameters"),
        F.struct(F.lit(LOGIN_OUTCOME).alias("ConsoleLogin")).alias("responseElements"),
        F.coalesce(F.col("event_id"), stable_record_id(row_key)).alias("eventID"),
    ).select(*RAW_COLUMNS)
