"""Jobs over delivered records and raw log lines: parsing, copies, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard import session
from trailguard.operators import quality
from trailguard.operators.normalize import log_files_only
from trailguard.schemas import RAW_COLUMNS
from trailguard.sources.rawjson import parse_json_lines
from trailguard.sources.tables import lake_events, raw_lines, trail_records

# Reference SQL (DuckDB).
DUPLICATE_EVENT_IDS_SQL = """
SELECT eventID, count(*) AS rows,
       count(DISTINCT (eventVersion, userIdentity, eventTime, eventSource, eventName,
             sourceIPAddress, country, userAgent, requestParameters, responseElements,
             eventID)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trail_records WHERE eventID IS NOT NULL GROUP BY eventID HAVING count(*) >= 2
"""

DEDUP_TRAIL_RECORDS_SQL = """
SELECT eventVersion, userIdentity, eventTime, eventSource, eventName, sourceIPAddress,
       country, userAgent, requestParameters, responseElements, eventID,
       min({'r': received_at, 'f': file_name}).f AS file_name, min(received_at) AS received_at
FROM trail_records
GROUP BY eventVersion, userIdentity, eventTime, eventSource, eventName, sourceIPAddress,
         country, userAgent, requestParameters, responseElements, eventID
"""

LAKE_PARTITION_CONSISTENCY_SQL = """
SELECT event_id, event_time, year, month, day, CAST(event_time AS DATE) AS expected_date
FROM lake_events
WHERE (event_time IS NOT NULL AND (year IS DISTINCT FROM year(event_time)
        OR month IS DISTINCT FROM month(event_time) OR day IS DISTINCT FROM day(event_time)))
   OR (event_time IS NULL AND (year IS NOT NULL OR month IS NOT NULL OR day IS NOT NULL))
"""

LAKE_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM lake_events GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVAL_COUNTS_SQL = """
WITH t AS (
  SELECT CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS et, received_at
  FROM trail_records WHERE eventTime IS NOT NULL
)
SELECT CAST(et AS DATE) AS event_date, count(*) AS records,
       count(*) FILTER (WHERE received_at - et > INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE received_at - et > INTERVAL 24 HOUR) AS late_24h,
       floor(max(epoch_us(received_at) - epoch_us(et)) / 60000000)::BIGINT AS max_delay_minutes
FROM t GROUP BY 1
"""

RAW_FILE_INVENTORY_SQL = """
SELECT file_name, count(*) AS records, file_name LIKE '%.json' AS is_log_file,
       min(CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS first_event,
       max(CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_event,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT userIdentity.userName) AS users
FROM trail_records GROUP BY file_name
"""

LOGIN_OUTCOMES_BY_COUNTRY_SQL = """
SELECT country,
       count(*) FILTER (WHERE responseElements.ConsoleLogin = 'Success') AS successes,
       count(*) FILTER (WHERE responseElements.ConsoleLogin = 'Failure') AS failures,
       count(*) FILTER (WHERE responseElements.ConsoleLogin IS NULL
                        OR responseElements.ConsoleLogin NOT IN ('Success', 'Failure')) AS other,
       count(DISTINCT userIdentity.userName) AS users
FROM trail_records WHERE file_name LIKE '%.json' AND eventName = 'ConsoleLogin'
GROUP BY country
"""


def load_json_lines(lines: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Parse raw log lines of '.json' files into typed records.

    Bad lines are set aside: with ``quarantine_dir`` they are written there,
    with their reason, before the good records are returned. The parse is
    stored once in the checkpoint folder so both outputs come from it.
    """
    parsed = parse_json_lines(log_files_only(lines))
    if quarantine_dir is not None:
        parsed = parsed.checkpoint(eager=True)
        quarantined(parsed).write.mode("append").parquet(quarantine_dir)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS]
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_raw_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the good raw lines; bad lines go to a quarantine folder."""
    session.prepare(spark)
    quarantine_dir = session.new_work_dir(spark, "quarantine") + "/lines"
    return load_json_lines(raw_lines(spark, tables_dir), quarantine_dir)


def quarantine_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of '.json' files that cannot be loaded, with the reason."""
    session.prepare(spark)
    return quarantined(parse_json_lines(log_files_only(raw_lines(spark, tables_dir))))


def dedup_trail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record content, as first received."""
    session.prepare(spark)
    return quality.first_arrivals(trail_records(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids on two or more rows, with how many distinct contents share them."""
    session.prepare(spark)
    return quality.duplicate_ids(trail_records(spark, tables_dir))


def validate_trail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records breaking basic expectations, with all their issues."""
    session.prepare(spark)
    return quality.record_issues(trail_records(spark, tables_dir))


def lake_partition_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows filed under a day other than their event time's UTC date."""
    session.prepare(spark)
    return quality.misfiled_lake_rows(lake_events(spark, tables_dir))


def lake_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows stored more than once, with copy counts."""
    session.prepare(spark)
    return quality.repeated_lake_rows(lake_events(spark, tables_dir))


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, how late records arrive."""
    session.prepare(spark)
    return quality.arrival_delays(trail_records(spark, tables_dir))


def raw_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: records, log-file status, event and arrival ranges, users."""
    session.prepare(spark)
    return quality.file_inventory(trail_records(spark, tables_dir))


def login_outcomes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful and failed console logins per country, from the raw records."""
    session.prepare(spark)
    return quality.login_outcomes(trail_records(spark, tables_dir))
