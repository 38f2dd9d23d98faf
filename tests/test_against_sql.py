"""Every job that has reference SQL returns the same bag of rows as DuckDB."""

import pytest

from helpers import bag, duckdb_rows
from trailguard.plans import detection, lake_jobs, records_jobs, reports, steps

CASES = {
    "login_sessions": (detection.login_sessions, detection.LOGIN_SESSIONS_SQL),
    "new_country_logins": (detection.new_country_logins, detection.NEW_COUNTRY_LOGINS_SQL),
    "seasonal_login_anomalies": (detection.seasonal_login_anomalies, detection.SEASONAL_LOGIN_ANOMALIES_SQL),
    "etl_raw_to_lake": (lake_jobs.etl_raw_to_lake, lake_jobs.ETL_RAW_TO_LAKE_SQL),
    "rebuild_lake_from_raw": (lake_jobs.rebuild_lake_from_raw, lake_jobs.REBUILD_LAKE_FROM_RAW_SQL),
    "compact_lake": (lake_jobs.compact_lake, lake_jobs.COMPACT_LAKE_SQL),
    "repair_lake": (lake_jobs.repair_lake, lake_jobs.REPAIR_LAKE_SQL),
    "register_log_view": (lake_jobs.register_log_view, lake_jobs.REBUILD_LAKE_FROM_RAW_SQL),
    "dedup_trail_records": (records_jobs.dedup_trail_records, records_jobs.DEDUP_TRAIL_RECORDS_SQL),
    "duplicate_event_ids": (records_jobs.duplicate_event_ids, records_jobs.DUPLICATE_EVENT_IDS_SQL),
    "lake_partition_consistency": (
        records_jobs.lake_partition_consistency,
        records_jobs.LAKE_PARTITION_CONSISTENCY_SQL,
    ),
    "lake_duplicate_rows": (records_jobs.lake_duplicate_rows, records_jobs.LAKE_DUPLICATE_ROWS_SQL),
    "late_arrival_counts": (records_jobs.late_arrival_counts, records_jobs.LATE_ARRIVAL_COUNTS_SQL),
    "raw_file_inventory": (records_jobs.raw_file_inventory, records_jobs.RAW_FILE_INVENTORY_SQL),
    "login_outcomes_by_country": (
        records_jobs.login_outcomes_by_country,
        records_jobs.LOGIN_OUTCOMES_BY_COUNTRY_SQL,
    ),
    "user_country_history": (reports.user_country_history, reports.USER_COUNTRY_HISTORY_SQL),
    "count_events_by_partition": (
        reports.count_events_by_partition,
        reports.COUNT_EVENTS_BY_PARTITION_SQL,
    ),
    "hourly_login_volume": (reports.hourly_login_volume, reports.HOURLY_LOGIN_VOLUME_SQL),
    "event_name_daily_counts": (
        reports.event_name_daily_counts,
        reports.EVENT_NAME_DAILY_COUNTS_SQL,
    ),
    "ip_country_conflicts": (reports.ip_country_conflicts, reports.IP_COUNTRY_CONFLICTS_SQL),
    "flatten_identity": (steps.flatten_identity, steps.FLATTEN_IDENTITY_SQL),
    "filter_logins": (steps.filter_logins, steps.FILTER_LOGINS_SQL),
    "add_date_parts": (steps.add_date_parts, steps.ADD_DATE_PARTS_SQL),
    "count_events": (steps.count_events, steps.COUNT_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    got = bag(job(spark, tables_dir).collect())
    want = bag(duckdb_rows(tables_dir, sql))
    assert got == want


def test_flagship_order_and_count(spark, sf_dir):
    rows = detection.impossible_travel(spark, sf_dir).collect()
    gaps = [r.minutes_between for r in rows]
    assert gaps == sorted(gaps)
    assert all(0 <= g < 360 for g in gaps)
    assert {r.alert_reason for r in rows} <= {"Impossible Travel"}


def test_dashboard_origin_order(spark, sf_dir):
    counts = [r.Incidents for r in reports.dashboard_report(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_top_users_order(spark, sf_dir):
    rows = reports.top_alerted_users(spark, sf_dir).collect()
    keys = [(-r.alerts, r.user_name) for r in rows]
    assert keys == sorted(keys)


def test_active_alerts_order(spark, sf_dir):
    gaps = [r["Δ Mins"] for r in reports.active_alerts(spark, sf_dir).collect()]
    assert gaps == sorted(gaps)
