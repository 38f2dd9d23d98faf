"""Single steps of the load-and-detect pipeline, each run over a whole table.

Each function applies one operator to the given tables, so the step can be
checked on its own against its SQL definition beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard import session
from trailguard.functions import date_parts
from trailguard.operators import normalize
from trailguard.operators.rollups import total
from trailguard.operators.travel import select_logins, travel_counts
from trailguard.sources.tables import lake_events, trail_records

LOGIN_COLUMNS = ("user_name", "event_time", "ip_address", "country", "event_name", "event_id")

FLATTEN_IDENTITY_SQL = """
SELECT *, userIdentity.userName AS user_name, userIdentity.accountId AS account_id
FROM trail_records
"""

FILTER_LOGINS_SQL = f"""
SELECT {", ".join(LOGIN_COLUMNS)} FROM lake_events WHERE event_name = 'ConsoleLogin'
"""

ADD_DATE_PARTS_SQL = """
SELECT event_id, event_time, year(event_time) AS year, month(event_time) AS month,
       day(event_time) AS day
FROM lake_events
"""

COUNT_EVENTS_SQL = "SELECT count(*) AS total_logs FROM lake_events"

def flatten_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records with the user and account lifted out of the identity struct."""
    session.prepare(spark)
    return normalize.flatten_identity(trail_records(spark, tables_dir))


def filter_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's console logins, with the columns detection reads."""
    session.prepare(spark)
    return select_logins(lake_events(spark, tables_dir)).select(*LOGIN_COLUMNS)


def add_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake row's UTC calendar parts, computed from its event time."""
    session.prepare(spark)
    events = lake_events(spark, tables_dir)
    return events.select("event_id", "event_time", *date_parts("event_time"))


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of lake rows, logins or not."""
    session.prepare(spark)
    return lake_events(spark, tables_dir).agg(F.count(F.lit(1)).alias("total_logs"))


def count_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of impossible-travel pairs (pairs, not users)."""
    session.prepare(spark)
    counts = travel_counts(lake_events(spark, tables_dir))
    return total(counts).withColumnRenamed("alerts", "total_anomalies")
