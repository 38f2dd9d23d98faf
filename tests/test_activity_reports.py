"""Activity by all dimensions, active users of any range of days, and networks behind failed logins."""

import datetime as dt
import random
from collections import Counter, defaultdict
from ipaddress import IPv4Address, ip_network

import pytest

from helpers import bag, duckdb_rows
from trailguard.operators.active_users import active_users, store_daily_users
from trailguard.operators.networks import source_networks
from trailguard.plans import reports

FAILURES_SQL = """
SELECT userIdentity.userName, sourceIPAddress
FROM (SELECT DISTINCT * EXCLUDE (file_name, received_at) FROM signin_records WHERE file_name LIKE '%.json')
WHERE eventName = 'ConsoleLogin' AND eventTime IS NOT NULL AND responseElements.ConsoleLogin = 'Failure'
"""


def plain_networks(rows):
    failures = []
    for user, text in rows:
        try:
            failures.append((user, int(IPv4Address(text))))
        except ValueError:
            pass
    left, found = list(range(len(failures))), Counter()
    for bits in range(32, -1, -1):
        groups = defaultdict(list)
        for k in left:
            groups[failures[k][1] >> 32 - bits].append(k)
        for prefix, own in groups.items():
            if 100 * len(own) >= len(failures):
                inside = [u for u, a in failures if a >> 32 - bits == prefix]
                found[str(ip_network((prefix << 32 - bits, bits))), len(own), len(inside), len(set(inside) - {None})] += 1
                left = sorted(set(left) - set(own))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_networks_equal_a_plain_search(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    want = plain_networks(duckdb_rows(tables_dir, FAILURES_SQL))
    assert want and bag(reports.failed_login_networks(spark, tables_dir).collect()) == want


def test_networks_of_clustered_and_odd_addresses(spark):
    pick = random.Random(3)
    # Made-up addresses: crowded and scattered ones, and texts that are none.
    rows = [(f"u{k % 7}", f"10.{pick.choice([0, 0, 1, 200])}.{int(pick.expovariate(0.1)) % 256}.{int(pick.expovariate(0.05)) % 256}") for k in range(1500)]
    rows += [(None, "255.255.255.255")] * 40 + [("u", t) for t in ("0.0.0.0", "1.2.3", "01.2.3.4", "1.2.3.256", "1.2.3.4\n", "", None, "fe80::1")]
    schema = "user_name string, ip_address string"
    found = bag(source_networks(spark.createDataFrame(rows, schema)).collect())
    assert len(found) > 10 and found == plain_networks([(u, t or "") for u, t in rows])
    assert source_networks(spark.createDataFrame([("u", "none")], schema)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_equals_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert bag(reports.activity_cube(spark, tables_dir).collect()) == bag(duckdb_rows(tables_dir, reports.ACTIVITY_CUBE_SQL))


def exact_users(rows):
    by_date = defaultdict(set)
    for user, time in rows:
        if user is not None and time is not None:
            by_date[time.date()].add(user)
    day, last = min(by_date), max(by_date)
    while day <= last:
        yield day, *[len(set().union(*[by_date[day - dt.timedelta(k)] for k in range(n)])) for n in (1, 7, 30)]
        day += dt.timedelta(1)


def assert_close(found, want):
    found = {r[0]: r[1:] for r in found}
    assert found.keys() == {day for day, *_ in want}
    for day, *counts in want:
        assert list(found[day]) == pytest.approx(counts, rel=0.05)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_active_users_are_close_to_exact_counts(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    want = list(exact_users(duckdb_rows(tables_dir, "SELECT user_name, event_time FROM lake_events")))
    assert_close(reports.daily_user_sketches(spark, tables_dir).collect(), want)


def test_only_replaced_days_are_summarised_again(spark, tmp_path):
    def events(*rows):
        return spark.createDataFrame([(u, dt.datetime(2024, 3, d)) for u, d in rows], "user_name string, event_time timestamp_ntz")

    store_daily_users(events(("a", 1), ("b", 1), ("a", 5), ("c", 6)), str(tmp_path))
    # The 5th now has two other users, the 6th none; the 1st isn't renewed.
    store_daily_users(events(("x", 1), ("d", 5), ("e", 5)), str(tmp_path), [dt.date(2024, 3, 5), dt.date(2024, 3, 6)])
    found = {r.event_date.day: tuple(r)[1:] for r in active_users(spark, str(tmp_path)).collect()}
    assert found == {1: (2, 2, 2), 2: (0, 2, 2), 3: (0, 2, 2), 4: (0, 2, 2), 5: (2, 4, 4)}
