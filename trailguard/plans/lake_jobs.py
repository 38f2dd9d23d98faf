"""Jobs that load, rebuild, merge, compact and export the lake."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard import session
from trailguard.functions.time import date_parts
from trailguard.operators.normalize import (
    assert_iso_times,
    log_files_only,
    normalize_records,
    to_audit_records,
)
from trailguard.operators.pseudonyms import pseudonymised
from trailguard.operators.travel import label_alerts, travel_pairs
from trailguard.schemas import ALERT_TABLE, EVENT_COLUMNS, PARTITION_COLUMNS, RAW
from trailguard.sources import lake as lake_io
from trailguard.sources.rawjson import parse_json_lines, read_log_lines, write_json_logs
from trailguard.sources.tables import lake_events, trail_records

# Reference SQL (DuckDB). Raw times are parsed the way the ETL does: as an
# instant with its offset, then expressed as a UTC wall-clock time.
BATCH_EVENTS_SQL = """
SELECT eventVersion AS event_version, userIdentity.userName AS user_name,
       userIdentity.accountId AS account_id,
       CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
       eventName AS event_name, sourceIPAddress AS ip_address, country,
       userAgent AS user_agent, eventID AS event_id
FROM trail_records WHERE file_name LIKE '%.json'
"""

REBUILD_LAKE_FROM_RAW_SQL = f"""
SELECT *, year(event_time)::BIGINT AS year, month(event_time)::BIGINT AS month,
       day(event_time)::BIGINT AS day
FROM ({BATCH_EVENTS_SQL}) b
"""

ETL_RAW_TO_LAKE_SQL = f"""
WITH batch AS ({REBUILD_LAKE_FROM_RAW_SQL})
SELECT * FROM lake_events l
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.year IS NOT DISTINCT FROM l.year
  AND b.month IS NOT DISTINCT FROM l.month AND b.day IS NOT DISTINCT FROM l.day)
UNION ALL SELECT * FROM batch
"""

COMPACT_LAKE_SQL = "SELECT * FROM lake_events"

PUBLISH_EVENTS_SQL = f"SELECT * FROM lake_events UNION ALL ({REBUILD_LAKE_FROM_RAW_SQL})"

LAKE_CHANGES_SQL = f"""
SELECT * EXCLUDE (n), if(sum(n) > 0, 'added', 'removed') AS change, abs(sum(n))::BIGINT AS copies
FROM (SELECT *, -1 AS n FROM lake_events UNION ALL SELECT *, 1 FROM ({ETL_RAW_TO_LAKE_SQL}))
GROUP BY ALL HAVING sum(n) <> 0
"""

REPAIR_LAKE_SQL = """
SELECT DISTINCT * REPLACE (year(event_time)::BIGINT AS year, month(event_time)::BIGINT AS month,
                           day(event_time)::BIGINT AS day)
FROM lake_events
"""


def load_batch(records: DataFrame) -> DataFrame:
    """Lake rows of a delivered batch: its '.json'-file records, none dropped."""
    return normalize_records(log_files_only(records))


def seed_lake(spark: SparkSession, table: DataFrame, job: str) -> str:
    """Import lake rows kept as a table into a fresh day-partitioned lake folder."""
    lake_dir = session.new_work_dir(spark, job) + "/lake"
    lake_io.append_lake(table, lake_dir)
    return lake_dir


def run_etl(batch_records: DataFrame, lake_dir: str) -> None:
    """Load raw records into the lake, replacing only the days the batch holds.

    A present event time that is not ISO-8601 fails the load, which then
    leaves the lake untouched.
    """
    batch_records = log_files_only(batch_records)
    assert_iso_times(batch_records)
    lake_io.refresh_lake(normalize_records(batch_records), lake_dir)


def refreshed_lake(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, DataFrame]:
    """Seed a lake from ``lake_events``, load ``trail_records`` into it, return it read back."""
    session.prepare(spark)
    records = trail_records(spark, tables_dir)
    old = lake_events(spark, tables_dir)
    lake_dir = seed_lake(spark, old, job)
    run_etl(records, lake_dir)
    return lake_dir, lake_io.read_lake(spark, lake_dir)


def etl_raw_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after loading the delivered batch over the earlier lake."""
    return refreshed_lake(spark, tables_dir, "etl")[1]


def rebuild_lake(records: DataFrame, lake_dir: str) -> None:
    """Write the lake from all raw records, dropping every earlier day."""
    records = log_files_only(records)
    assert_iso_times(records)
    lake_io.replace_lake(normalize_records(records), lake_dir)


def rebuild_lake_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh lake from every delivered raw record, read back."""
    session.prepare(spark)
    lake_dir = session.new_work_dir(spark, "rebuild") + "/lake"
    rebuild_lake(trail_records(spark, tables_dir), lake_dir)
    return lake_io.read_lake(spark, lake_dir)


def register_log_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer the delivered batch in lake form to SQL as ``processed_logs``, without storing it."""
    session.prepare(spark)
    load_batch(trail_records(spark, tables_dir)).createOrReplaceTempView("processed_logs")
    return spark.table("processed_logs")


def load_json_files(spark: SparkSession, raw_dir: str, lake_dir: str, quarantine_dir: str) -> None:
    """Load the ``*.json`` files of a folder into a lake, replacing the days they hold.

    A log file may also be a folder of parts of that name, as Spark writes
    them. Lines that are no record go to ``quarantine_dir`` with the reason.
    """
    parsed = parse_json_lines(read_log_lines(spark, raw_dir), "value")
    bad = parsed.where(F.col("reason").isNotNull())
    bad.select(F.col("value").alias("line"), "reason").write.mode("append").parquet(quarantine_dir)
    records = parsed.where(F.col("reason").isNull()).select("record.*")
    lake_io.refresh_lake(normalize_records(records), lake_dir)


def latest_by_event_id(batch: DataFrame) -> DataFrame:
    """One batch row for each event id, the one received last, and every row without an id."""
    # max is a partial aggregate: an id delivered very many times is
    # reduced map-side to one candidate per task before the shuffle.
    latest = F.max(F.struct("received_at", *EVENT_COLUMNS)).alias("_last")
    with_id = batch.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(latest)
    without_id = batch.where(F.col("event_id").isNull()).select(*EVENT_COLUMNS)
    return with_id.select("_last.*").select(*EVENT_COLUMNS).unionByName(without_id)


def upsert_lake(spark: SparkSession, batch_records: DataFrame, lake_dir: str) -> None:
    """Merge a batch into the lake by event id, rewriting only the days it changes.

    A batch row replaces every lake row of its event id, also one filed under
    another day. Lake rows without an id, or with an id the batch lacks, stay
    with their repeats.
    """
    batch = normalize_records(log_files_only(batch_records), keep=("received_at",))
    batch = latest_by_event_id(batch).checkpoint()
    ids = batch.where(F.col("event_id").isNotNull()).select("event_id")
    replaced = lake_io.read_lake(spark, lake_dir).join(ids, "event_id", "left_semi")
    day = lake_io.day_name().alias("day_name")
    touched = {r.day_name for r in replaced.select(day).union(batch.select(day)).distinct().collect()}
    before = lake_io.read_lake(spark, lake_dir, touched)
    kept = before.join(ids, "event_id", "left_anti").select(*EVENT_COLUMNS)
    lake_io.update_lake(before, kept.unionByName(batch), lake_dir)


def upsert_events_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after merging the delivered batch into it by event id."""
    session.prepare(spark)
    lake_dir = seed_lake(spark, lake_events(spark, tables_dir), "upsert")
    upsert_lake(spark, trail_records(spark, tables_dir), lake_dir)
    return lake_io.read_lake(spark, lake_dir)


def repair(spark: SparkSession, lake_dir: str) -> None:
    """Store each event once, under the day of its time, rewriting only the days this changes."""
    lake = lake_io.read_lake(spark, lake_dir)
    content = [c for c in EVENT_COLUMNS if c not in PARTITION_COLUMNS]
    events = lake.select(*content).distinct().select(*content, *date_parts("event_time"))
    lake_io.update_lake(lake, events, lake_dir)


def repair_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import ``lake_events`` as a lake, repair it and read it back."""
    session.prepare(spark)
    lake_dir = seed_lake(spark, lake_events(spark, tables_dir), "repair")
    repair(spark, lake_dir)
    return lake_io.read_lake(spark, lake_dir)


def compact(spark: SparkSession, lake_dir: str) -> None:
    """Rewrite day partitions into few large files, rows unchanged.

    Readers go on with the old files until all new ones are published.
    """
    lake_io.refresh_lake(lake_io.read_lake(spark, lake_dir), lake_dir)


def lake_file_count(spark: SparkSession, lake_dir: str) -> int:
    return len(lake_io.read_lake(spark, lake_dir).inputFiles())


def compact_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import ``lake_events`` in three loads, one per shift of the day, compact the lake, read it back."""
    session.prepare(spark)
    lake_dir = session.new_work_dir(spark, "compact") + "/lake"
    events = lake_events(spark, tables_dir)
    shift = F.coalesce(F.floor(F.hour("event_time") / 8), F.lit(0))
    for number in range(3):
        lake_io.append_lake(events.where(shift == number), lake_dir)
    compact(spark, lake_dir)
    return lake_io.read_lake(spark, lake_dir)


def pseudonymise_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of ``lake_events`` without names, accounts and addresses, and read it back.

    The session setting ``spark.trailguard.secret`` holds the secret. Without
    it, a new one is made up and forgotten, and no later copy fits to this one.
    """
    session.prepare(spark)
    secret = spark.conf.get("spark.trailguard.secret", None) or secrets.token_hex()
    lake_dir = session.new_work_dir(spark, "pseudonyms") + "/lake"
    lake_io.append_lake(pseudonymised(lake_events(spark, tables_dir), secret.encode()), lake_dir)
    return lake_io.read_lake(spark, lake_dir)


def lake_changes(spark: SparkSession, lake_dir: str, before: int, after: int) -> DataFrame:
    """The distinct rows of which two versions of a lake hold different numbers of copies.

    ``change`` says whether ``copies`` of the row were added or removed.
    Version 0 is the empty lake before its first write. Folders that both
    versions have are not read.
    """
    known = [lake_io.lake_version(spark, lake_dir, n) if n else lake_io.Version() for n in (before, after)]
    if None in known:
        raise ValueError(f"the lake at {lake_dir} has no version {(before, after)[known.index(None)]}")
    old, new = (set(version.folders) for version in known)

    def signed(folders: set[str], sign: int) -> DataFrame:
        return lake_io.read_folders(spark, lake_dir, sorted(folders)).select(*EVENT_COLUMNS, F.lit(sign).cast("long").alias("n"))

    counts = signed(old - new, -1).union(signed(new - old, 1)).groupBy(*EVENT_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    return counts.select(*EVENT_COLUMNS, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def lake_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the delivered batch added to the lake and removed from it."""
    lake_dir, _ = refreshed_lake(spark, tables_dir, "feed")
    latest = lake_io.latest_version(spark, lake_dir).number
    return lake_changes(spark, lake_dir, latest - 1, latest)


def export_records(events: DataFrame, raw_dir: str) -> None:
    """Write lake rows as raw JSON-lines records, ordered by event time."""
    write_json_logs(to_audit_records(events), raw_dir)


def export_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ``lake_events`` as raw records and return the written files read back."""
    session.prepare(spark)
    raw_dir = session.new_work_dir(spark, "export") + "/raw"
    export_records(lake_events(spark, tables_dir), raw_dir)
    return spark.read.schema(RAW).option("mode", "FAILFAST").json(raw_dir)


def write_alert_table(alerts: DataFrame, table_dir: str) -> None:
    """Store alerts partitioned by alert date; rewriting a date replaces only that date."""
    (
        alerts.withColumn("alert_date", F.to_date("login_time_1"))
        .hint("rebalance", "alert_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("alert_date")
        .parquet(table_dir)
    )


def read_alert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_TABLE).parquet(table_dir)


def persist_daily_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lake's impossible-travel alerts by alert date and read them back."""
    session.prepare(spark)
    table_dir = session.new_work_dir(spark, "alerts") + "/alerts"
    alerts = label_alerts(travel_pairs(lake_events(spark, tables_dir)))
    write_alert_table(alerts, table_dir)
    return read_alert_table(spark, table_dir)
