"""Column expressions shared by the operators."""

from trailguard.functions.records import principal_id, stable_record_id, user_arn
from trailguard.functions.time import (
    ISO_TIME_PATTERN,
    date_parts,
    format_event_time,
    is_iso_time,
    minute_index,
    minutes_between,
    parse_event_time,
    try_parse_event_time,
)

__all__ = [
    "ISO_TIME_PATTERN",
    "date_parts",
    "format_event_time",
    "is_iso_time",
    "minute_index",
    "minutes_between",
    "parse_event_time",
    "principal_id",
    "stable_record_id",
    "try_parse_event_time",
    "user_arn",
]
