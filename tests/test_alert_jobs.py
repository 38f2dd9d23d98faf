"""Alert jobs against pairs found one by one."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import alert_pairs, duckdb_rows, norm
from trailguard.operators import travel
from trailguard.operators.components import connected_components
from trailguard.plans import detection, reports, steps
from trailguard.sources.rawjson import parse_json_lines
from trailguard.sources.tables import lake_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, alert_pairs(folder)


def rows(frame, *columns):
    return Counter(tuple(norm(x) for x in r) for r in frame.select(*columns).collect())


def pair(a, b, gap):
    return a[0], norm(a[2]), a[3], a[4], norm(b[2]), b[3], b[4], gap


PAIR = ("user_name", "login_time_1", "ip_1", "country_1", "login_time_2", "ip_2", "country_2", "minutes_between")


def test_listings_hold_every_pair(spark, tables):
    folder, found = tables
    every = Counter(pair(*p) for p in found)
    assert rows(detection.impossible_travel(spark, folder), *PAIR) == every
    assert rows(detection.travel_pairs_report(spark, folder), *PAIR) == every
    assert rows(detection.travel_pairs_within_60_minutes(spark, folder), *PAIR) == Counter(pair(*p) for p in found if p[2] < 60)
    same_ip = Counter(pair(*p) for p in found if p[0][3] is not None and p[0][3] == p[1][3])
    assert rows(detection.same_ip_travel_alerts(spark, folder), *PAIR) == same_ip
    same_account = Counter(pair(*p) for p in found if p[0][1] is not None and p[0][1] == p[1][1])
    assert rows(detection.travel_pairs_same_account(spark, folder), *PAIR) == same_account
    distinct = detection.distinct_travel_alerts(spark, folder)
    assert rows(distinct, *PAIR, "copies") == Counter((*p, n) for p, n in every.items())


def test_reports_count_every_pair(spark, tables):
    folder, found = tables
    assert steps.count_alerts(spark, folder).first()[0] == len(found)
    assert reports.threat_summary(spark, folder).first()["total_anomalies"] == len(found)
    by_countries = Counter((a[4], b[4]) for a, b, _ in found)
    assert {(r[0], r[1]): r[2] for r in reports.country_pair_counts(spark, folder).collect()} == by_countries
    by_day = Counter(a[2].date() for a, _, _ in found)
    assert {r.alert_date: r.alerts for r in reports.daily_alert_counts(spark, folder).collect()} == by_day
    by_gap = Counter(gap // 30 * 30 for _, _, gap in found)
    assert {r.bucket_start: r.alerts for r in reports.alert_gap_histogram(spark, folder).collect() if r.alerts} == by_gap
    by_user = Counter(a[0] for a, _, _ in found)
    profiles = reports.user_login_summary(spark, folder).where("alerts > 0").collect()
    assert {r.user_name: r.alerts for r in profiles} == by_user
    by_origin = set(Counter(a[4] for a, _, _ in found).items())
    assert set(rows(reports.dashboard_report(spark, folder), "Country", "Incidents")) == by_origin


def test_activity_after_an_alert(spark, tables):
    folder, found = tables
    since = {}
    for _, b, _ in found:
        if b[3] is not None:
            since[b[0], b[3]] = min(b[2], since.get((b[0], b[3]), b[2]))
    want = {}
    for user, ip, time, name in duckdb_rows(folder, "SELECT user_name, ip_address, event_time, event_name FROM lake_events"):
        if (user, ip) in since and time is not None and time >= since[user, ip]:
            want.setdefault((user, ip), []).append((time, name))
    want = {
        (*key, since[key], len(events), tuple(sorted({n for _, n in events if n is not None})), max(t for t, _ in events))
        for key, events in want.items()
    }
    columns = ("user_name", "ip_address", "alert_time", "events", "actions", "last_event")
    assert set(rows(detection.alerted_address_activity(spark, folder), *columns)) == want


def test_what_happened_between_two_logins_comes_in_order(spark):
    # Made-up logins of one user from two countries, one a minute, stored in no order.
    logins = spark.range(200).selectExpr(
        "'ana' AS user_name", "'ConsoleLogin' AS event_name", "'192.0.2.1' AS ip_address", "CAST(id AS STRING) AS event_id",
        "TIMESTAMP_NTZ '2024-05-01 00:00:00' + make_dt_interval(0, 0, id) AS event_time", "IF(id % 40 = 0, 'FR', 'DE') AS country",
    ).orderBy(F.xxhash64("event_id")).localCheckpoint()
    found = detection.alert_context(logins, travel.travel_pairs(logins)).select("event_time", "login_time_1", "login_time_2").collect()
    minutes = {(i, j) for i in range(200) for j in range(i + 1, 200) if (i % 40 == 0) != (j % 40 == 0)}
    assert len(found) == sum(j - i + 1 for i, j in minutes)
    # Rows that follow each other share their event, so that the stored result stays small.
    assert sum(a[0] != b[0] for a, b in zip(found, found[1:])) == 199
    assert [r[0] for r in found] == sorted(r[0] for r in found)


def test_alert_changes_are_the_difference_of_both_listings(spark, tables):
    folder, found = tables
    lake = lake_events(spark, folder)
    assert detection.alert_changes(lake, lake).count() == 0
    gone = found[0][0][0]
    changes = detection.alert_changes(lake, lake.where(F.col("user_name") != gone))
    every = Counter(pair(*p) for p in found if p[0][0] == gone)
    assert rows(changes, *PAIR, "copies_before", "copies_after") == Counter((*p, n, 0) for p, n in every.items())


def test_dashboard_tables_agree(spark, sf_dir, tmp_path):
    reports.write_dashboard(lake_events(spark, sf_dir), str(tmp_path))
    alerts, summary, origins = (spark.read.parquet(f"{tmp_path}/{t}") for t in ("active_alerts", "summary", "origins"))
    assert alerts.count() == summary.first()["total_anomalies"] == sum(r.Incidents for r in origins.collect()) > 0


def test_crowded_logins_are_counted_like_listed_pairs(spark):
    # Made-up logins of one user within a few minutes, many in the same minute or with a reused id.
    crowd = spark.range(600).selectExpr(
        "'u' AS user_name", "'ConsoleLogin' AS event_name", "'ip' AS ip_address",
        "concat('e', id * 7919 % 90) AS event_id", "element_at(array('US', 'DE', 'FR'), int(id % 3) + 1) AS country",
        "CAST(timestamp_seconds(1700000000 + id * 6007 % 400 + id % 5 * 7000) AS timestamp_ntz) AS event_time",
    )
    keys = ["user_name", "country_1", "country_2", F.to_date("event_time_1"), "minutes_between"]
    listed = travel.travel_pairs(crowd).groupBy(*keys).count()
    assert rows(travel.travel_counts(crowd), "*") == rows(listed, "*")


def test_a_burst_of_logins_is_counted_in_proportion(spark):
    # Made-up logins of one user within one minute, each at its own microsecond.
    n = 80_000
    burst = spark.range(n).selectExpr(
        "'u' AS user_name", "'ConsoleLogin' AS event_name", "'ip' AS ip_address", "concat('e', id) AS event_id",
        "if(id % 2 = 0, 'US', 'DE') AS country", "CAST(timestamp_micros(1700000040000000 + id) AS timestamp_ntz) AS event_time",
    )
    began = time.time()
    counts = {(r.country_1, r.country_2): r.alerts for r in travel.travel_counts(burst).collect()}
    assert counts == {("US", "DE"): n // 2 * (n // 2 + 1) // 2, ("DE", "US"): n // 2 * (n // 2 - 1) // 2}
    assert time.time() - began < 60


def test_users_without_a_name_never_pair(spark, tiny_dir, tmp_path):
    lake = spark.read.parquet(f"{tiny_dir}/lake_events.parquet")
    nameless = lake.selectExpr("* EXCEPT (user_name)", "CAST(NULL AS STRING) AS user_name").select(lake.columns)
    nameless.write.parquet(f"{tmp_path}/lake_events.parquet")
    assert detection.travel_pairs_same_account(spark, str(tmp_path)).count() == 0


def test_a_line_holds_one_object(spark):
    # Made-up log lines.
    lines = {
        '{"eventID":"a"}': None,
        ' {"eventID":"a"}\r': None,
        '{"eventID":"a"}{"eventID":"b"}': "malformed_json",
        '{"eventID":"a"} junk }': "malformed_json",
        '{"eventID":"a"},{"eventID":"b"}': "malformed_json",
        '{"eventID":"a"': "malformed_json",
        '{"eventID":"a","eventTime":"2024-03-01T00:00:00Z\\n"}': "bad_event_time",
    }
    parsed = parse_json_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {r.line: r.reason for r in parsed.collect()} == lines


def test_batch_days_far_apart(spark):
    # Made-up logins on three days; only the first and last belong to the batch.
    def login(user, day, hour, country, n):
        return ("1", user, "a", f"{day} {hour}:00:00", "ConsoleLogin", "ip", country, "ua", f"{user}{n}", *map(int, day.split("-")))

    events = [login(u, d, h, c, n) for u, d in (("x", "2024-01-01"), ("y", "2024-02-15"), ("z", "2031-07-01")) for n, (h, c) in enumerate((("08", "US"), ("09", "DE")))]
    columns = "event_version string, user_name string, account_id string, event_time string, event_name string, ip_address string, country string, user_agent string, event_id string, year long, month long, day long"
    lake = spark.createDataFrame(events, columns).selectExpr("* EXCEPT (event_time)", "CAST(event_time AS timestamp_ntz) AS event_time")
    days = spark.createDataFrame([(2024, 1, 1), (2031, 7, 1)], "year int, month int, day int")
    assert {r.user_name for r in detection.incremental_alerts(lake, days).collect()} == {"x", "z"}


def test_a_long_shuffled_chain_is_one_component(spark):
    order = [(k * 7919) % 1000 for k in range(1000)]
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {n: 0 for n in range(1, 1000)}
