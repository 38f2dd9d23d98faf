"""Bursts of failed logins and guessed passwords against attempts compared one by one."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from helpers import bag, duckdb_rows
from trailguard.plans import detection

WINDOW = dt.timedelta(minutes=10)

ATTEMPTS_SQL = """
SELECT userIdentity.userName, CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP),
       sourceIPAddress, country, eventID, responseElements.ConsoleLogin
FROM (SELECT DISTINCT * EXCLUDE (file_name, received_at) FROM signin_records WHERE file_name LIKE '%.json')
WHERE eventName = 'ConsoleLogin' AND eventTime IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def attempts(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_rows(folder, ATTEMPTS_SQL)


def bursts_of(failures):
    """Join all failures of every run of five or more that fits into the window."""
    failures = sorted(failures, key=lambda f: f[1])
    joined = set()
    for i, first in enumerate(failures):
        j = i
        while j + 1 < len(failures) and failures[j + 1][1] - first[1] < WINDOW:
            j += 1
        if j - i >= 4:
            joined.update((k, k + 1) for k in range(i, j))
    burst = []
    for k, failure in enumerate(failures):
        burst.append(failure)
        if (k, k + 1) not in joined:
            if len(burst) > 1:
                yield burst
            burst = []


def test_bursts(spark, attempts):
    folder, rows = attempts
    want = Counter()
    for kind, column in (("user", 0), ("address", 2)):
        subjects = defaultdict(list)
        for row in rows:
            if row[5] == "Failure" and row[column] is not None:
                subjects[row[column]].append(row)
        for subject, failures in subjects.items():
            for burst in bursts_of(failures):
                users, addresses = ({f[c] for f in burst} - {None} for c in (0, 2))
                want[kind, subject, burst[0][1], burst[-1][1], len(burst), len(users), len(addresses)] += 1
    assert want and bag(detection.failed_login_bursts(spark, folder).collect()) == want


def test_guessed_passwords(spark, attempts):
    folder, rows = attempts
    failures = defaultdict(list)
    for row in rows:
        if row[5] == "Failure":
            failures[row[0]].append(row)
    want = Counter()
    for user, time, ip, country, event_id, outcome in rows:
        before = [f for f in failures[user] if dt.timedelta(0) < time - f[1] < WINDOW]
        if outcome == "Success" and user is not None and len(before) >= 5:
            same_ip = sum(1 for f in before if ip is not None and f[2] == ip)
            want[user, time, ip, country, event_id, len(before), same_ip] += 1
    assert want and bag(detection.guessed_password_logins(spark, folder).collect()) == want
