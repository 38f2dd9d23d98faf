"""Reports over the lake and its impossible-travel alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard import session
from trailguard.operators import rollups, sketches
from trailguard.operators.active_users import active_users, store_daily_users
from trailguard.operators.guessing import login_attempts
from trailguard.operators.networks import source_networks
from trailguard.operators.travel import label_alerts, travel_counts, travel_pairs
from trailguard.sources.tables import lake_events, signin_records

USER_COUNTRY_HISTORY_SQL = """
SELECT user_name, country, count(*) AS logins, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(DISTINCT ip_address) AS ips
FROM lake_events
WHERE event_name = 'ConsoleLogin' AND user_name IS NOT NULL AND country IS NOT NULL
GROUP BY user_name, country
"""

COUNT_EVENTS_BY_PARTITION_SQL = """
SELECT year, month, day, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'ConsoleLogin') AS logins,
       count(DISTINCT user_name) AS users
FROM lake_events GROUP BY year, month, day
"""

HOURLY_LOGIN_VOLUME_SQL = """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, country, count(*) AS logins,
       count(DISTINCT user_name) AS users
FROM lake_events WHERE event_name = 'ConsoleLogin' AND event_time IS NOT NULL
GROUP BY 1, 2
"""

EVENT_NAME_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, event_name, count(*) AS events,
       count(DISTINCT user_name) AS users
FROM lake_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

ACTIVITY_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(event_date) = 0 THEN 'event_date' END,
                 CASE WHEN grouping(account_id) = 0 THEN 'account_id' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(event_name) = 0 THEN 'event_name' END) AS grouped_by,
       event_date, account_id, country, event_name, count(*) AS events, count(DISTINCT user_name) AS users
FROM (SELECT *, CAST(event_time AS DATE) AS event_date FROM lake_events)
GROUP BY CUBE (event_date, account_id, country, event_name)
"""

IP_COUNTRY_CONFLICTS_SQL = """
SELECT ip_address, list_sort(list_distinct(list(country))) AS countries, count(*) AS events,
       count(DISTINCT user_name) AS users
FROM lake_events WHERE ip_address IS NOT NULL AND country IS NOT NULL
GROUP BY ip_address HAVING count(DISTINCT country) >= 2
"""


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return label_alerts(travel_pairs(lake_events(spark, tables_dir)))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return travel_counts(lake_events(spark, tables_dir))


def threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lake rows, impossible-travel alerts, and whether there is any threat."""
    return rollups.threat_summary_of(lake_events(spark, tables_dir), _counts(spark, tables_dir))


def write_dashboard(events: DataFrame, out_dir: str) -> None:
    """Write the dashboard's tables ``active_alerts``, ``summary`` and ``origins`` from one detection."""
    alerts = label_alerts(travel_pairs(events)).checkpoint()
    counts = alerts.withColumn("alerts", F.lit(1))
    rollups.active_alerts(alerts).write.parquet(f"{out_dir}/active_alerts")
    rollups.threat_summary_of(events, counts).write.parquet(f"{out_dir}/summary")
    rollups.incidents_by_origin(counts).write.parquet(f"{out_dir}/origins")


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all of the dashboard's tables and return its chart data: alerts per origin, largest first."""
    out_dir = session.new_work_dir(session.prepare(spark), "dashboard")
    write_dashboard(lake_events(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/origins").orderBy(F.desc("Incidents"), "Country")


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's alert table: user, both countries and the gap, smallest gap first."""
    return rollups.active_alerts(_alerts(spark, tables_dir))


def alerts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.alerts_per_user(_alerts(spark, tables_dir))


def top_alerted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.top_users(_counts(spark, tables_dir), 20)


def country_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.country_pairs(_counts(spark, tables_dir))


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_alerts(_counts(spark, tables_dir))


def alert_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.gap_histogram(_counts(spark, tables_dir))


def distinct_alerted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.alerted_user_count(_counts(spark, tables_dir))


def user_login_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.user_profiles(lake_events(spark, tables_dir), _counts(spark, tables_dir))


def user_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return rollups.user_country_history(lake_events(spark, tables_dir))


def count_events_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return rollups.partition_counts(lake_events(spark, tables_dir))


def hourly_login_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return rollups.hourly_logins(lake_events(spark, tables_dir))


def event_name_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return rollups.daily_event_names(lake_events(spark, tables_dir))


def ip_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return rollups.ip_country_conflicts(lake_events(spark, tables_dir))


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    events = lake_events(spark, tables_dir)
    return rollups.account_exposure(events, travel_pairs(events))


def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    events = lake_events(spark, tables_dir).where(F.col("country").isNotNull())
    return sketches.approx_distinct(events, "country", "user_name", "users_estimate")


def approx_distinct_ips_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    events = lake_events(spark, tables_dir).where(F.col("user_name").isNotNull())
    return sketches.approx_distinct(events, "user_name", "ip_address", "ips_estimate")


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.gap_quantiles(_counts(spark, tables_dir))


def approx_top_alerted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_counts(spark, tables_dir))


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and user counts of the lake by day, account, country and action, with all subtotals."""
    session.prepare(spark)
    return rollups.activity_cube(lake_events(spark, tables_dir))


def daily_user_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, estimated from stored daily summaries."""
    session.prepare(spark)
    summary_dir = session.new_work_dir(spark, "daily-users")
    store_daily_users(lake_events(spark, tables_dir), summary_dir)
    return active_users(spark, summary_dir)


def failed_login_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address ranges that failed sign-ins come from."""
    session.prepare(spark)
    attempts = login_attempts(signin_records(spark, tables_dir))
    return source_networks(attempts.where("outcome = 'Failure'"))
