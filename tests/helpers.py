"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trail_records", "raw_lines", "lake_events", "signin_records")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duckdb_rows(tables_dir: str, sql: str) -> list:
    return duckdb_over(tables_dir).execute(sql).fetchall()


def alert_pairs(tables_dir: str, window: int = 360) -> list:
    """(earlier login, later login, minutes) of every impossible-travel pair, found one by one.

    A login is (user, account, time, address, country, event id).
    """
    logins = duckdb_rows(
        tables_dir,
        "SELECT user_name, account_id, event_time, ip_address, country, event_id "
        "FROM lake_events WHERE event_name = 'ConsoleLogin'",
    )
    by_user: dict = {}
    for login in logins:
        if None not in (login[0], login[2], login[4], login[5]):
            by_user.setdefault(login[0], []).append(login)
    found = []
    for own in by_user.values():
        own.sort(key=lambda x: x[2])
        for k, one in enumerate(own):
            for two in own[k + 1 :]:
                minutes = [x[2].replace(second=0, microsecond=0) for x in (one, two)]
                gap = int((minutes[1] - minutes[0]).total_seconds() // 60)
                if gap >= window:
                    break
                if one[2] < two[2] and one[4] != two[4] and one[5] != two[5]:
                    found.append((one, two, gap))
    return found
