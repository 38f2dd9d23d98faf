"""Raw-line parsing, record checks, sketches and address groups."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import bag, duckdb_rows
from trailguard.operators import sketches
from trailguard.plans import detection, records_jobs, reports
from trailguard.schemas import RAW_LINES
from trailguard.sources.tables import lake_events, raw_lines, trail_records

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_line_is_loaded_or_quarantined(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    good = records_jobs.load_raw_json_lines(spark, tables_dir).select("file_name", "line_no")
    bad = records_jobs.quarantine_raw_lines(spark, tables_dir).select("file_name", "line_no")
    lines = raw_lines(spark, tables_dir).where(
        F.col("file_name").endswith(".json")
        & (F.regexp_replace("line", r"[ \t\r\n]", "") != "")
    )
    assert bag(good.unionByName(bad).collect()) == bag(lines.select("file_name", "line_no").collect())


def test_line_rules(spark):
    # Made-up log lines covering the parser's rules.
    ok = ('{"eventVersion": "1.08", "userIdentity": {"accountId": 123456789012, "userName": "u"},'
          ' "eventTime": "2024-03-01T00:00:00.5+05:30", "eventID": "x", "tlsDetails": {"v": 1},'
          ' "requestParameters": {"bucket": "b"}}')
    rows = [
        ("a.json", 1, ok),
        ("a.json", 2, "   "),
        ("a.json", 3, '{"eventTime": "nope"}'),
        ("a.json", 4, '{"eventTime": "03/07/2024 10:00"}'),
        ("a.json", 5, '{"eventVersion": "1.08", "user'),
        ("a.json", 6, "  " + ok + "\r"),
        ("a.json", 7, "[1, 2]"),
        ("b.txt", 1, ok),
        ("a.json", 8, '{"eventTime": null, "userIdentity": null}'),
    ]
    lines = spark.createDataFrame(rows, RAW_LINES)
    good = {r.line_no: r for r in records_jobs.load_json_lines(lines).collect()}
    assert sorted(good) == [1, 6, 8]
    assert good[1].userIdentity.accountId == "123456789012"
    assert good[1].requestParameters is not None and "bucket" in good[1].requestParameters
    assert good[8].userIdentity is None and good[8].eventTime is None
    from trailguard.sources.rawjson import parse_json_lines

    bad = {
        r.line_no: r.reason
        for r in records_jobs.quarantined(parse_json_lines(lines.where("file_name like '%.json'")))
        .collect()
    }
    assert bad == {3: "bad_event_time", 4: "bad_event_time", 5: "malformed_json",
                   7: "malformed_json"}


def test_validation_issues(spark, data_root):
    tables_dir = f"{data_root}/odd"
    recs = trail_records(spark, tables_dir).collect()
    content = defaultdict(set)
    for r in recs:
        if r.eventID is not None:
            content[r.eventID].add(tuple(r)[:11])
    want = Counter()
    for r in recs:
        user = r.userIdentity.userName if r.userIdentity else None
        codes = []
        if r.eventTime is not None and not (ISO.match(r.eventTime)):
            codes.append("bad_time")
        if r.country is not None and not re.fullmatch(r"[A-Z]{2}", r.country):
            codes.append("country_not_code")
        if not r.file_name.endswith(".json"):
            codes.append("not_log_file")
        if r.country is None:
            codes.append("null_country")
        if r.eventID is None:
            codes.append("null_event_id")
        if r.eventTime is None:
            codes.append("null_time")
        if user is None:
            codes.append("null_user")
        if r.eventID is not None and len(content[r.eventID]) > 1:
            codes.append("shared_event_id")
        if codes:
            want[(r.eventID, r.file_name, r.received_at, tuple(sorted(codes)))] += 1
    got = Counter(
        (r.eventID, r.file_name, r.received_at, tuple(r.issues))
        for r in records_jobs.validate_trail_records(spark, tables_dir).collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = dict(duckdb_rows(tables_dir, "SELECT country, count(DISTINCT user_name) FROM "
                             "lake_events WHERE country IS NOT NULL GROUP BY 1"))
    est = {r.country: r.users_estimate
           for r in reports.approx_distinct_users_by_country(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    exact = dict(duckdb_rows(tables_dir, "SELECT user_name, count(DISTINCT ip_address) FROM "
                             "lake_events WHERE user_name IS NOT NULL GROUP BY 1"))
    est = {r.user_name: r.ips_estimate
           for r in reports.approx_distinct_ips_per_user(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_and_heavy_hitters_within_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    gaps = sorted(r.minutes_between for r in detection.impossible_travel(spark, tables_dir).collect())
    n = len(gaps)
    rows = {r.quantile: r.minutes for r in reports.approx_gap_quantiles(spark, tables_dir).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, m in rows.items():
        positions = [i + 1 for i, g in enumerate(gaps) if g == m]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n
    counts = Counter(
        r.user_name for r in detection.impossible_travel(spark, tables_dir).collect()
    )
    hitters = {r.user_name: r.alerts_estimate
               for r in reports.approx_top_alerted_users(spark, tables_dir).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in hitters
        if c < 0.005 * n:
            assert user not in hitters
    for user, est in hitters.items():
        assert abs(est - counts[user]) <= 0.005 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_address_groups_match_union_find(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    edges = lake_events(spark, tables_dir).where("user_name IS NOT NULL AND ip_address IS NOT NULL")
    edges = edges.select("user_name", "ip_address").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("u", e.user_name)), find(("i", e.ip_address))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for e in edges:
        members[find(("u", e.user_name))].append(e.user_name)
    want = {}
    for users in members.values():
        users = set(users)
        for u in users:
            want[u] = (min(users), len(users))
    got = {r.user_name: (r.group_id, r.group_size)
           for r in detection.shared_ip_user_groups(spark, tables_dir).collect()}
    assert got == want


def test_address_groups_on_a_long_chain(spark):
    # Made-up users: u000 - u001 - ... - u099 linked through one shared address
    # per neighbour pair, listed from the far end so labels must travel far.
    from trailguard.operators import graph

    n = 100
    rows = [(f"u{i:03d}", f"10.0.{i // 256}.{i % 256}") for i in range(n - 1)]
    rows += [(f"u{i + 1:03d}", f"10.0.{i // 256}.{i % 256}") for i in range(n - 1)]
    rows.append(("lonely", "192.0.2.1"))
    edges = spark.createDataFrame(rows, "user_name string, ip_address string")
    got = {r.user_name: r.group_id for r in graph.connected_users(edges).collect()}
    assert got == {**{f"u{i:03d}": "u000" for i in range(n)}, "lonely": "lonely"}


def test_small_sets_of_many_users_are_counted_closely(spark):
    rows = spark.range(300_000).selectExpr("id % 30000 AS user_name", "CAST(id AS STRING) AS ip_address")
    counts = sketches.approx_distinct(rows, "user_name", "ip_address", "n")
    assert counts.where("abs(n - 10) > 0.5").count() == 0
