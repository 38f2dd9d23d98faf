"""Detection rules on hand-made lake rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trailguard.operators import travel
from trailguard.schemas import EVENTS

# Made-up login rows: each user exercises one rule of the detector.
EDGE_ROWS = """
e01,all_pairs,2024-01-01 10:00:00,US,ConsoleLogin
e02,all_pairs,2024-01-01 10:10:00,US,ConsoleLogin
e03,all_pairs,2024-01-01 10:20:00,DE,ConsoleLogin
e04,return_trip,2024-01-01 10:00:00,US,ConsoleLogin
e05,return_trip,2024-01-01 10:05:00,DE,ConsoleLogin
e06,return_trip,2024-01-01 10:15:00,US,ConsoleLogin
e07,same_instant,2024-01-01 10:00:00,US,ConsoleLogin
e08,same_instant,2024-01-01 10:00:00,DE,ConsoleLogin
e09,same_minute,2024-01-01 10:00:01,US,ConsoleLogin
e10,same_minute,2024-01-01 10:00:59,DE,ConsoleLogin
e11,one_second,2024-01-01 10:00:59,US,ConsoleLogin
e12,one_second,2024-01-01 10:01:00,DE,ConsoleLogin
e13,boundary_360,2024-01-01 00:00:59,US,ConsoleLogin
e14,boundary_360,2024-01-01 06:00:00,DE,ConsoleLogin
e15,gap_359,2024-01-01 00:00:00,US,ConsoleLogin
e16,gap_359,2024-01-01 05:59:59,DE,ConsoleLogin
e17,gap_360,2024-01-01 00:00:00,US,ConsoleLogin
e18,gap_360,2024-01-01 06:00:00,DE,ConsoleLogin
e19,same_country,2024-01-01 10:00:00,US,ConsoleLogin
e20,same_country,2024-01-01 10:05:00,US,ConsoleLogin
e21,country_case,2024-01-01 10:00:00,US,ConsoleLogin
e22,country_case,2024-01-01 10:05:00,us,ConsoleLogin
e23,null_fields,2024-01-01 10:00:00,US,ConsoleLogin
e24,null_fields,2024-01-01 10:05:00,,ConsoleLogin
e25,null_fields,,DE,ConsoleLogin
,null_fields,2024-01-01 10:10:00,DE,ConsoleLogin
e26,,2024-01-01 10:00:00,US,ConsoleLogin
e27,,2024-01-01 10:05:00,DE,ConsoleLogin
e28,same_id,2024-01-01 10:00:00,US,ConsoleLogin
e28,same_id,2024-01-01 10:05:00,DE,ConsoleLogin
e29,duplicate,2024-01-01 10:00:00,US,ConsoleLogin
e29,duplicate,2024-01-01 10:00:00,US,ConsoleLogin
e30,duplicate,2024-01-01 10:05:00,DE,ConsoleLogin
e31,new_year,2023-12-31 23:58:00,US,ConsoleLogin
e32,new_year,2024-01-01 00:03:00,DE,ConsoleLogin
e33,other_event,2024-01-01 10:00:00,US,ConsoleLogin
e34,other_event,2024-01-01 10:05:00,DE,AssumeRole
"""

EXPECTED_GAPS = {
    "all_pairs": [10, 20],
    "return_trip": [5, 10],
    "same_minute": [0],
    "one_second": [1],
    "gap_359": [359],
    "country_case": [5],
    "duplicate": [5, 5],
    "new_year": [5],
}


def lake_rows(text):
    rows = []
    for i, line in enumerate(text.strip().splitlines()):
        eid, user, ts, country, name = [v or None for v in line.split(",")]
        t = dt.datetime.fromisoformat(ts) if ts else None
        rows.append(
            ("1.08", user, f"acct{i}", t, name, "1.2.3.4", country, "ua", eid,
             t.year if t else None, t.month if t else None, t.day if t else None)
        )
    return rows


@pytest.fixture(scope="module")
def edge_lake(spark):
    return spark.createDataFrame(lake_rows(EDGE_ROWS), EVENTS)


def gaps_by_user(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.user_name, []).append(r.minutes_between)
    return {u: sorted(g) for u, g in out.items()}


def test_edge_cases(edge_lake):
    alerts = travel.impossible_travel_alerts(edge_lake)
    assert gaps_by_user(alerts) == EXPECTED_GAPS
    assert alerts.count() == 11


@pytest.mark.parametrize("bucket", [None, 1, 7, 60, 359, 360, 1000])
def test_bucket_width_does_not_change_pairs(edge_lake, bucket):
    alerts = travel.impossible_travel_alerts(edge_lake, bucket_minutes=bucket)
    assert gaps_by_user(alerts) == EXPECTED_GAPS


def plain_pairs(rows, window):
    """Every ordered pair by brute force over the rows."""
    out = []
    logins = [r for r in rows if r[4] == "ConsoleLogin"]
    for a in logins:
        for b in logins:
            if None in (a[1], b[1], a[8], b[8], a[3], b[3], a[6], b[6]):
                continue
            if a[1] != b[1] or a[8] == b[8] or not a[3] < b[3] or a[6] == b[6]:
                continue
            ma = a[3].replace(second=0, microsecond=0)
            mb = b[3].replace(second=0, microsecond=0)
            gap = int((mb - ma).total_seconds() // 60)
            if gap < window:
                out.append((a[1], a[3], b[3], gap))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("window", [1, 45, 360])
def test_band_join_equals_brute_force(spark, seed, window):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        user = rng.choice(["u1", "u2", "u3", "U1"])
        country = rng.choice(["US", "DE", "us", None])
        eid = f"id{rng.randrange(0, 250)}"
        rows.append(("1.08", user, "a", t, "ConsoleLogin", "ip", country, "ua", eid,
                     t.year, t.month, t.day))
    lake = spark.createDataFrame(rows, EVENTS)
    got = travel.travel_pairs(lake, window).select(
        "user_name", "event_time_1", "event_time_2", "minutes_between"
    )
    assert sorted(tuple(r) for r in got.collect()) == plain_pairs(rows, window)


def test_pairs_without_country_rule(spark):
    """Every two logins of a user in the window pair, also with equal or missing countries."""
    base = dt.datetime(2024, 3, 1)
    rng = random.Random(7)
    logins = [("u", f"id{k % 50}", base + dt.timedelta(seconds=rng.randrange(40_000)), rng.choice(["US", "DE", None]), "ip") for k in range(120)]
    frame = spark.createDataFrame(logins, "user_name string, event_id string, event_time timestamp_ntz, country string, ip_address string")
    want = sorted(
        (a[2], b[2])
        for a in logins
        for b in logins
        if a[1] != b[1] and a[2] < b[2] and b[2].replace(second=0) - a[2].replace(second=0) < dt.timedelta(minutes=90)
    )
    got = travel.login_pairs(frame, 90, require_country_change=False).select("event_time_1", "event_time_2")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_hot_user_is_bucketed(spark):
    """One user with 30,000 logins 30 minutes apart, alternating countries."""
    logins = spark.range(30000).select(
        F.lit("1.08").alias("event_version"),
        F.lit("hot").alias("user_name"),
        F.lit("a").alias("account_id"),
        (F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(mins=F.col("id") * 30)).alias("event_time"),
        F.lit("ConsoleLogin").alias("event_name"),
        F.lit("ip").alias("ip_address"),
        F.when(F.col("id") % 2 == 0, "US").otherwise("DE").alias("country"),
        F.lit("ua").alias("user_agent"),
        F.col("id").cast("string").alias("event_id"),
        F.lit(2024).cast("long").alias("year"),
        F.lit(1).cast("long").alias("month"),
        F.lit(1).cast("long").alias("day"),
    )
    assert travel.travel_pairs(logins).count() == 179964


def test_plan_has_no_cartesian_product_or_python(spark, sf_dir):
    from trailguard.plans import detection

    plan = detection.impossible_travel(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,ConsoleLogin)" in plan
