"""Event-time parsing and minute arithmetic.

Lake times are ``timestamp_ntz`` values holding the UTC wall clock. Raw
times are ISO-8601 text with ``Z`` or a ``±HH:MM`` offset; parsing goes
through an instant (``timestamp``) so the offset is applied, which is why the
session zone must be UTC (see ``trailguard.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted in raw records: date, 'T', hours:minutes:seconds,
# an optional fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_time(text: Column | str) -> Column:
    """True when the text is an ISO-8601 date-time that also names a real instant."""
    text = _col(text)
    return text.rlike(ISO_TIME_PATTERN) & text.try_cast("timestamp").isNotNull()


def try_parse_event_time(text: Column | str) -> Column:
    """UTC wall-clock time of ISO text; null when absent or not ISO-8601."""
    text = _col(text)
    return F.when(is_iso_time(text), text.try_cast("timestamp").cast("timestamp_ntz"))


def parse_event_time(text: Column | str) -> Column:
    """UTC wall-clock time of ISO text, failing the query on text that is not ISO-8601.

    Null stays null. Fractions of a second are kept.
    """
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(is_iso_time(text), text.try_cast("timestamp").cast("timestamp_ntz"))
        .otherwise(
            F.raise_error(F.concat(F.lit("eventTime is not an ISO-8601 time: "), text)).cast(
                "timestamp_ntz"
            )
        )
    )


def date_parts(ts: Column | str) -> list[Column]:
    """year, month and day of a time as bigint columns (null for a null time)."""
    ts = _col(ts)
    return [
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.dayofmonth(ts).cast("long").alias("day"),
    ]


def minute_index(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of the time truncated to the minute.

    Built from calendar parts of the wall clock, so no session zone is involved.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(1440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Number of minute boundaries crossed from one time to the other.

    10:00:59 -> 10:01:00 is 1 and 00:00:59 -> 06:00:00 is 360, unlike an
    elapsed-time difference.
    """
    return minute_index(later) - minute_index(earlier)


def format_event_time(ts: Column | str) -> Column:
    """Raw-record time text: whole seconds and a literal Z."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
