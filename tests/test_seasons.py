"""Unusual hours of logins, on made-up attempts."""

import datetime as dt

from trailguard.operators.seasons import unusual_periods

SCHEMA = "account_id string, event_time timestamp_ntz"
START = dt.datetime(2024, 1, 1)


def test_a_rush_and_a_gap_are_found(spark):
    def usual(hour):
        return 20 if hour % 24 == 9 else 0

    numbers = {hour: usual(hour) for hour in range(24 * 7 * 5)}
    numbers |= {196: 30, 197: 7, 198: 5, 24 * 9 + 9: 0, 24 * 10 + 9: 26, 24 * 10 + 10: 6}
    rows = [("a", START + dt.timedelta(hours=h, seconds=k)) for h, n in numbers.items() for k in range(n)]
    rows += [("quiet", START), (None, START), ("a", None)]
    found = unusual_periods(spark.createDataFrame(rows, SCHEMA)).orderBy("first_hour").collect()

    def hour(n):
        return START + dt.timedelta(hours=n)

    # Five attempts more than expected are still usual.
    assert [tuple(r) for r in found] == [
        ("a", hour(196), hour(197), "high", 37, 0.0),
        ("a", hour(225), hour(225), "low", 0, 20.0),
        ("a", hour(249), hour(250), "high", 32, 20.0),
    ]


def test_no_attempts(spark):
    assert unusual_periods(spark.createDataFrame([], SCHEMA)).count() == 0
