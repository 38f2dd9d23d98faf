"""Schemas of the raw records, the lake and the detector outputs."""

from pyspark.sql import types as T

S = T.StringType()

IDENTITY = T.StructType(
    [
        T.StructField("type", S),
        T.StructField("principalId", S),
        T.StructField("arn", S),
        T.StructField("accountId", S),
        T.StructField("userName", S),
    ]
)

RESPONSE = T.StructType([T.StructField("ConsoleLogin", S)])

# One audit record as delivered: one JSON object per line.
RAW = T.StructType(
    [
        T.StructField("eventVersion", S),
        T.StructField("userIdentity", IDENTITY),
        T.StructField("eventTime", S),
        T.StructField("eventSource", S),
        T.StructField("eventName", S),
        T.StructField("sourceIPAddress", S),
        T.StructField("country", S),
        T.StructField("userAgent", S),
        T.StructField("requestParameters", S),
        T.StructField("responseElements", RESPONSE),
        T.StructField("eventID", S),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# Decoded records with their delivery fields.
TRAIL_RECORDS = T.StructType(
    RAW.fields
    + [
        T.StructField("file_name", S),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Raw log files as text, one row per physical line.
RAW_LINES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", S),
    ]
)

# The lake, partitioned by the last three columns.
EVENTS = T.StructType(
    [
        T.StructField("event_version", S),
        T.StructField("user_name", S),
        T.StructField("account_id", S),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_name", S),
        T.StructField("ip_address", S),
        T.StructField("country", S),
        T.StructField("user_agent", S),
        T.StructField("event_id", S),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENTS.fields]
PARTITION_COLUMNS = ["year", "month", "day"]

# Columns of the labelled alert report, in order.
ALERT_COLUMNS = [
    "user_name",
    "country_1",
    "ip_1",
    "login_time_1",
    "country_2",
    "ip_2",
    "login_time_2",
    "minutes_between",
    "alert_reason",
]

# Alerts as stored, partitioned by the date of the earlier login.
ALERT_TABLE = (
    "user_name string, country_1 string, ip_1 string, login_time_1 timestamp_ntz, country_2 string, ip_2 string, "
    "login_time_2 timestamp_ntz, minutes_between long, alert_reason string, alert_date date"
)

# Columns of the unlabelled pair relation, in order.
PAIR_COLUMNS = [
    "user_name",
    "login_time_1",
    "ip_1",
    "country_1",
    "login_time_2",
    "ip_2",
    "country_2",
    "minutes_between",
]
