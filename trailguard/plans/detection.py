"""Impossible-travel detection jobs over the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard import session
from trailguard.functions import minute_index
from trailguard.operators import graph, guessing, journeys, risk, seasons, sequences, timeline
from trailguard.operators.normalize import log_files_only, normalize_records
from trailguard.operators.travel import (
    DEFAULT_WINDOW_MINUTES,
    impossible_travel_alerts,
    label_alerts,
    login_pairs,
    pair_relation,
    select_logins,
    sort_alerts,
    travel_pairs,
)
from trailguard.plans.lake_jobs import ETL_RAW_TO_LAKE_SQL, refreshed_lake, seed_lake
from trailguard.schemas import PAIR_COLUMNS
from trailguard.sources.lake import day_keys
from trailguard.sources.tables import lake_events, signin_records, trail_records
from trailguard.sources.user_index import events_of_users, index_users

LOGIN_SESSIONS_SQL = """
WITH logins AS (
  SELECT user_name, event_time, country, ip_address FROM lake_events
  WHERE event_name = 'ConsoleLogin' AND user_name IS NOT NULL AND event_time IS NOT NULL
), times AS (
  SELECT DISTINCT user_name, event_time FROM logins
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w >= INTERVAL 360 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM times WINDOW w AS (PARTITION BY user_name ORDER BY event_time)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_name ORDER BY event_time) AS sid FROM flagged
), sessions AS (
  SELECT user_name, event_time, min(event_time) OVER (PARTITION BY user_name, sid) AS session_start
  FROM numbered
)
SELECT l.user_name, s.session_start, max(l.event_time) AS session_end, count(*) AS logins,
       list_sort(list_distinct(list(l.country))) AS countries,
       count(DISTINCT l.ip_address) AS distinct_ips
FROM logins l JOIN sessions s USING (user_name, event_time)
GROUP BY l.user_name, s.session_start
"""

NEW_COUNTRY_LOGINS_SQL = """
WITH logins AS (
  SELECT user_name, event_time, country, ip_address, event_id FROM lake_events
  WHERE event_name = 'ConsoleLogin' AND user_name IS NOT NULL AND event_time IS NOT NULL
    AND country IS NOT NULL
)
SELECT l.user_name, l.event_time, l.country, l.ip_address, l.event_id,
       (SELECT count(DISTINCT p.country) FROM logins p
        WHERE p.user_name = l.user_name AND p.event_time < l.event_time) AS prior_countries
FROM logins l
WHERE EXISTS (SELECT 1 FROM logins p WHERE p.user_name = l.user_name
                AND p.event_time < l.event_time)
  AND NOT EXISTS (SELECT 1 FROM logins p WHERE p.user_name = l.user_name
                    AND p.event_time < l.event_time AND p.country = l.country)
"""

ACTION_SEQUENCE_ALERTS_SQL = f"""
WITH lake AS (SELECT * FROM ({ETL_RAW_TO_LAKE_SQL}) WHERE user_name IS NOT NULL AND event_time IS NOT NULL),
starts AS ({NEW_COUNTRY_LOGINS_SQL.replace("lake_events", "lake")}),
changes AS (
  SELECT s.user_name, s.event_time, min(e.event_time) AS change_time
  FROM (SELECT DISTINCT user_name, event_time FROM starts) s JOIN lake e
    ON e.user_name = s.user_name AND e.event_time > s.event_time
    AND e.event_name IN ('AssumeRole', 'CreateAccessKey', 'UpdateLoginProfile')
  GROUP BY ALL
), reads AS (
  SELECT c.user_name, c.event_time, c.change_time, min(e.event_time) AS read_time
  FROM changes c JOIN lake e
    ON e.user_name = c.user_name AND e.event_time > c.change_time AND e.event_name = 'GetObject'
  GROUP BY ALL
)
SELECT user_name, event_time AS login_time, country, ip_address, event_id, change_time, read_time
FROM starts JOIN reads USING (user_name, event_time) WHERE read_time < event_time + INTERVAL 24 HOUR
"""


SEASONAL_LOGIN_ANOMALIES_SQL = """
WITH attempts AS (
  SELECT DISTINCT * EXCLUDE (file_name, received_at) FROM signin_records
  WHERE file_name LIKE '%.json' AND eventName = 'ConsoleLogin'
    AND userIdentity.accountId IS NOT NULL AND eventTime IS NOT NULL
), counted AS (
  SELECT userIdentity.accountId AS account_id, count(*) AS n,
         date_trunc('hour', CAST(CAST(eventTime AS TIMESTAMPTZ) AS TIMESTAMP)) AS hour
  FROM attempts GROUP BY ALL
), hours AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted
), every AS (
  SELECT a.account_id, h.hour, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT account_id FROM counted) a CROSS JOIN hours h
  LEFT JOIN counted c ON c.account_id = a.account_id AND c.hour = h.hour
), expected AS (
  SELECT *, median(n) OVER (PARTITION BY account_id, dayofweek(hour), hour(hour)) AS e FROM every
), typical AS (
  SELECT *, median(abs(n - e)) OVER (PARTITION BY account_id) AS d FROM expected
), marked AS (
  SELECT *, CASE WHEN abs(n - e) > 5 * greatest(d, 1) THEN sign(n - e) ELSE 0 END AS side FROM typical
), opened AS (
  SELECT *, side <> coalesce(lag(side) OVER (PARTITION BY account_id ORDER BY hour), 0) AS opens FROM marked
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY account_id ORDER BY hour) AS period FROM opened
)
SELECT account_id, min(hour), max(hour), CASE WHEN side > 0 THEN 'high' ELSE 'low' END, sum(n), sum(e)
FROM numbered WHERE side <> 0 GROUP BY account_id, period, side
"""


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cross-country login pair under 360 minutes, labelled, smallest gap first."""
    session.prepare(spark)
    return impossible_travel_alerts(lake_events(spark, tables_dir))


def travel_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unlabelled pair relation (earlier login first), any order."""
    session.prepare(spark)
    return pair_relation(travel_pairs(lake_events(spark, tables_dir)))


def travel_pairs_within_60_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair relation with a stricter 60-minute window."""
    session.prepare(spark)
    return pair_relation(travel_pairs(lake_events(spark, tables_dir), 60))


def same_ip_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts whose two logins share one address: suspect country data, not travel."""
    session.prepare(spark)
    pairs = travel_pairs(lake_events(spark, tables_dir))
    same_ip = pairs.where(F.col("ip_address_1") == F.col("ip_address_2"))
    return sort_alerts(label_alerts(same_ip))


def distinct_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct login pair, with how many alert rows repeat it."""
    session.prepare(spark)
    pairs = pair_relation(travel_pairs(lake_events(spark, tables_dir)))
    keys = ["user_name", "login_time_1", "country_1", "ip_1", "login_time_2", "country_2", "ip_2"]
    # groupBy treats nulls as equal; the gap depends only on the two times.
    return pairs.groupBy(*keys).agg(
        F.min("minutes_between").alias("minutes_between"),
        F.count(F.lit(1)).alias("copies"),
    )


def travel_pairs_same_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection with identity = account plus user name, smallest gap first."""
    session.prepare(spark)
    logins = select_logins(lake_events(spark, tables_dir)).where(F.col("account_id").isNotNull())
    # Keying the user on (account, name) keeps the account inside the join key; without a name there is no key.
    keyed = logins.withColumn("_name", F.col("user_name")).withColumn(
        "user_name", F.concat("account_id", F.lit("\u0000"), "user_name")
    )
    pairs = login_pairs(keyed, carry=("account_id", "_name"))
    return pairs.select(
        F.col("account_id_1").alias("account_id"),
        F.col("_name_1").alias("user_name"),
        "country_1",
        F.col("ip_address_1").alias("ip_1"),
        F.col("event_time_1").alias("login_time_1"),
        "country_2",
        F.col("ip_address_2").alias("ip_2"),
        F.col("event_time_2").alias("login_time_2"),
        "minutes_between",
    ).orderBy("minutes_between", "account_id", "user_name", "login_time_1", "login_time_2")


def cross_account_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert pairs whose two logins carry different non-null accounts."""
    session.prepare(spark)
    pairs = travel_pairs(lake_events(spark, tables_dir), carry=("account_id",))
    cross = pairs.where(
        F.col("account_id_1").isNotNull()
        & F.col("account_id_2").isNotNull()
        & (F.col("account_id_1") != F.col("account_id_2"))
    )
    return cross.select(
        "user_name",
        F.col("account_id_1").alias("account_1"),
        F.col("event_time_1").alias("login_time_1"),
        "country_1",
        F.col("account_id_2").alias("account_2"),
        F.col("event_time_2").alias("login_time_2"),
        "country_2",
        "minutes_between",
    )


def login_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the size of the unrestricted same-user pairing a plain self-join makes.

    Counted with aggregates only: ordered pairs with a strictly earlier first
    login are the unordered pairs at different times, (n^2 - sum c_t^2) / 2
    over the per-time counts c_t, minus the same count taken within each
    event id. No pair is ever materialised.
    """
    session.prepare(spark)
    logins = select_logins(lake_events(spark, tables_dir)).where(
        F.col("user_name").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("event_id").isNotNull()
    )
    per_id_time = logins.groupBy("user_name", "event_id", "event_time").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_id = per_id_time.groupBy("user_name", "event_id").agg(
        F.sum("c").alias("n"),
        F.sum(F.col("c") * F.col("c")).alias("sq"),
    )
    same_id = per_id.groupBy("user_name").agg(
        F.sum(F.expr("(n * n - sq) div 2")).alias("same_id_pairs")
    )
    per_time = logins.groupBy("user_name", "event_time").agg(F.count(F.lit(1)).alias("c"))
    per_user = per_time.groupBy("user_name").agg(
        F.sum("c").alias("logins"),
        F.sum(F.col("c") * F.col("c")).alias("sq"),
    )
    return per_user.join(same_id, "user_name").select(
        "user_name",
        F.col("logins").cast("long").alias("logins"),
        (
            F.expr("(logins * logins - sq) div 2")
            - F.col("same_id_pairs")
        ).alias("login_pairs"),
    )


def _placed_in_order(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows dealt out by ``keys`` and sorted by them and ``order``, also when a join follows."""
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    # Spark drops a sort before a join unless a later column depends on it.
    return placed.withColumn("_position", F.monotonically_increasing_id()).where("_position >= 0").drop("_position")


def alert_context(
    events: DataFrame,
    pairs: DataFrame,
    max_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Each alert joined with every event of its user between its two logins.

    A range join done as an equi-join on (user, time bucket): an alert spans
    less than one bucket width, so it is copied to the (at most two) buckets
    its interval touches and each event is matched in exactly one of them.

    A busy user's result is far larger than the lake. So that it takes little
    room when stored, all rows of an event follow each other, with its alerts in
    the same order as for the event before: such rows compress well.
    """
    width = max_minutes
    alerts = pair_relation(pairs).select(
        "user_name",
        "login_time_1",
        "country_1",
        "login_time_2",
        "country_2",
        F.explode(
            F.sequence(
                F.floor(minute_index("login_time_1") / width).cast("long"),
                F.floor(minute_index("login_time_2") / width).cast("long"),
            )
        ).alias("_bucket"),
    )
    context = events.where(F.col("user_name").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("user_name").alias("_user"),
        "event_time",
        "event_name",
        "ip_address",
        "country",
        "event_id",
        F.floor(minute_index("event_time") / width).cast("long").alias("_event_bucket"),
    )
    alerts = _placed_in_order(alerts, ["user_name", "_bucket"], ["login_time_1", "login_time_2"])
    context = _placed_in_order(context, ["_user", "_event_bucket"], ["event_time"])
    # Only a merge join goes through both sides in their order.
    joined = context.hint("merge").join(
        alerts,
        (alerts["user_name"] == context["_user"])
        & (alerts["_bucket"] == context["_event_bucket"])
        & context["event_time"].between(alerts["login_time_1"], alerts["login_time_2"]),
    )
    return joined.select(
        "user_name", "login_time_1", "country_1", "login_time_2", "country_2",
        "event_time", "event_name", "ip_address", "country", "event_id",
    )


def alert_context_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each alert, every lake event of the user between its two logins."""
    session.prepare(spark)
    events = lake_events(spark, tables_dir)
    return alert_context(events, travel_pairs(events))


def raw_batch_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lake rows of the '.json'-file records of a delivered batch."""
    return normalize_records(log_files_only(records), keep=keep)


def impossible_travel_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered batch into the lake, then detect over the whole refreshed lake."""
    _, lake = refreshed_lake(spark, tables_dir, "detect")
    return impossible_travel_alerts(lake)


def incremental_alerts(
    lake: DataFrame, batch_days: DataFrame, max_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Alerts of the refreshed lake with at least one login from the batch days.

    After a refresh, a lake row belongs to the batch exactly when its day
    partition is one the batch replaced. Only logins within ``max_minutes``
    of a batch day can pair with a batch login, so the rest of the lake is
    never paired.
    """
    days = batch_days.where(F.col("year").isNotNull()).select(F.make_date("year", "month", "day").alias("_day")).distinct()
    reach = -(-max_minutes // (24 * 60))
    around = F.sequence(F.date_sub("_day", reach), F.date_add("_day", reach))
    nearby = days.select(F.explode(around).alias("_near")).distinct()
    near = lake.join(nearby, F.to_date("event_time") == F.col("_near"), "left_semi")
    marks = days.withColumn("_mark", F.lit(True))
    near = near.join(marks, F.make_date("year", "month", "day") == F.col("_day"), "left").select(
        *lake.columns, F.coalesce("_mark", F.lit(False)).alias("_in_batch")
    )
    pairs = travel_pairs(near, max_minutes, carry=("_in_batch",))
    fresh = pairs.where(F.col("_in_batch_1") | F.col("_in_batch_2"))
    return sort_alerts(label_alerts(fresh))


def incremental_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After loading the delivered batch, only the alerts involving a batch login."""
    _, lake = refreshed_lake(spark, tables_dir, "incremental")
    batch = raw_batch_events(trail_records(spark, tables_dir))
    return incremental_alerts(lake, day_keys(batch))


def raw_alerts_with_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible-travel pairs of the delivered batch with each login's outcome."""
    session.prepare(spark)
    records = trail_records(spark, tables_dir).withColumn(
        "outcome", F.col("responseElements.ConsoleLogin")
    )
    pairs = travel_pairs(raw_batch_events(records, keep=("outcome",)), carry=("outcome",))
    return pairs.select(
        "user_name",
        F.col("event_time_1").alias("login_time_1"),
        "country_1",
        "outcome_1",
        F.col("event_time_2").alias("login_time_2"),
        "country_2",
        "outcome_2",
        "minutes_between",
    )


def login_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's console logins split into sessions by six quiet hours."""
    session.prepare(spark)
    return timeline.login_sessions(select_logins(lake_events(spark, tables_dir)))


def new_country_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins from a country the user never logged in from before."""
    session.prepare(spark)
    return timeline.new_country_logins(select_logins(lake_events(spark, tables_dir)))


def shared_ip_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into components linked by shared source addresses."""
    session.prepare(spark)
    return graph.user_groups(lake_events(spark, tables_dir))


def travel_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's overlapping impossible-travel alerts linked into journeys."""
    session.prepare(spark)
    pairs = travel_pairs(lake_events(spark, tables_dir))
    return journeys.travel_journeys(pairs).orderBy("user_name", "journey_start")


def login_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every console login scored by a model of the user's earlier countries, addresses and hours."""
    session.prepare(spark)
    return risk.score_logins(select_logins(lake_events(spark, tables_dir)))


def risky_login_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logins with the highest risk scores, with the threshold that the scores set."""
    return risk.risky_logins(login_risk_model(spark, tables_dir))


def failed_login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of failed sign-ins per user and per source address."""
    session.prepare(spark)
    return guessing.failed_login_bursts(guessing.login_attempts(signin_records(spark, tables_dir)))


def guessed_password_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful sign-ins right after a burst of failures of the same user."""
    session.prepare(spark)
    return guessing.guessed_logins(guessing.login_attempts(signin_records(spark, tables_dir)))


def seasonal_login_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an account had unusually many or few sign-in attempts for that hour of the week."""
    session.prepare(spark)
    return seasons.unusual_periods(guessing.login_attempts(signin_records(spark, tables_dir)))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct alerts whose number of copies differs between two states of the lake."""
    found = [
        pair_relation(travel_pairs(lake)).withColumn("_after", F.lit(is_after))
        for lake, is_after in ((before, False), (after, True))
    ]
    return found[0].union(found[1]).groupBy(*PAIR_COLUMNS).agg(
        F.count_if(~F.col("_after")).alias("copies_before"), F.count_if("_after").alias("copies_after")
    ).where("copies_before <> copies_after").select(
        "user_name", "login_time_1", "country_1", "ip_1", "login_time_2", "country_2", "ip_2",
        "minutes_between", "copies_before", "copies_after",
    )


def travel_alert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and withdrawn alerts after loading the delivered batch into the lake."""
    _, lake = refreshed_lake(spark, tables_dir, "changes")
    return alert_changes(lake_events(spark, tables_dir), lake)


def address_activity(events: DataFrame) -> DataFrame:
    """What each user did from an address since it first raised an alert as the later login."""
    alerts = travel_pairs(events).groupBy("user_name", F.col("ip_address_2").alias("ip_address"))
    since = alerts.agg(F.min("event_time_2").alias("alert_time"))
    activity = events.select("user_name", "ip_address", "event_time", "event_name")
    return (
        activity.join(since, ["user_name", "ip_address"])
        .where("event_time >= alert_time")
        .groupBy("user_name", "ip_address", "alert_time")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sort_array(F.collect_set("event_name")).alias("actions"),
            F.max("event_time").alias("last_event"),
        )
    )


def alerted_address_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return address_activity(lake_events(spark, tables_dir))


def action_sequence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins from a new country that led to a change of role or credentials and then to a data read."""
    return sequences.takeovers(refreshed_lake(spark, tables_dir, "sequences")[1])


def guessed_users_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the lake holds on users whose password was probably guessed, found through the user index."""
    users = guessed_password_logins(spark, tables_dir).select("user_name").distinct()
    lake_dir = seed_lake(spark, lake_events(spark, tables_dir), "lookup")
    index_users(spark, lake_dir)
    return events_of_users(spark, lake_dir, users)
