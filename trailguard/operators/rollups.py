"""Roll-ups of labelled alerts and of lake rows.

Every roll-up is a grouped aggregate, planned as a partial aggregate before
the shuffle and a final one after it, so a hot user or country is combined
map-side instead of landing whole in one task. Reports that only count alerts
take them counted (column ``alerts``), as ``travel_counts`` gives them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailguard.operators.travel import LOGIN_EVENT, sort_alerts


def total(counts: DataFrame) -> DataFrame:
    """One row with the number of alerts, 0 without any."""
    return counts.agg(F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts"))


def threat_summary_of(events: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: lake rows, alerts and whether any alert exists."""
    return (
        events.agg(F.count(F.lit(1)).alias("total_logs"))
        .select("total_logs", total(counts).scalar().alias("total_anomalies"))
        .withColumn("has_threats", F.col("total_anomalies") > F.lit(0))
    )


def incidents_by_origin(counts: DataFrame) -> DataFrame:
    """Alerts per country of the earlier login, largest first."""
    return (
        counts.groupBy(F.col("country_1").alias("Country"))
        .agg(F.sum("alerts").alias("Incidents"))
        .orderBy(F.desc("Incidents"), F.asc_nulls_last("Country"))
    )


def active_alerts(alerts: DataFrame) -> DataFrame:
    """The dashboard's alert table: user, both countries and the gap."""
    return sort_alerts(alerts).select(
        F.col("user_name").alias("Target User"),
        F.col("country_1").alias("Location A"),
        F.col("country_2").alias("Location B"),
        F.col("minutes_between").alias("Δ Mins"),
    )


def alerts_per_user(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.size(
            F.array_union(F.collect_set("country_1"), F.collect_set("country_2"))
        ).cast("long").alias("countries"),
        F.min("minutes_between").alias("min_gap"),
        F.max("minutes_between").alias("max_gap"),
        F.min("login_time_1").alias("first_login"),
        F.max("login_time_2").alias("last_login"),
    )


def top_users(counts: DataFrame, k: int = 20) -> DataFrame:
    """Users ranked 1..k by alert count, ties at the cut-off all kept.

    rank = 1 + users with strictly more alerts. The k-th largest count is
    found with a bounded top-k (each task keeps k rows); every user at or
    above it has rank <= k and every user below has rank > k. Ranks are then
    computed over the distinct counts of the kept users, at most k values.
    """
    # Stored once, since the cut-off and the kept users both need it.
    counts = counts.groupBy("user_name").agg(F.sum("alerts").alias("alerts")).checkpoint()
    cutoff = counts.orderBy(F.desc("alerts")).limit(k).select(F.min("alerts")).scalar()
    kept = counts.where(F.col("alerts") >= cutoff)
    levels = kept.groupBy("alerts").agg(F.count(F.lit(1)).alias("_users"))
    ahead = Window.orderBy(F.desc("alerts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "alerts",
        (F.coalesce(F.sum("_users").over(ahead), F.lit(0)) + 1).cast("long").alias("rank"),
    )
    return (
        kept.join(F.broadcast(ranks), "alerts")
        .select("user_name", "alerts", "rank")
        .orderBy(F.desc("alerts"), F.asc("user_name"))
    )


def country_pairs(counts: DataFrame) -> DataFrame:
    return counts.groupBy("country_1", "country_2").agg(
        F.sum("alerts").alias("alerts"),
        F.countDistinct("user_name").alias("users"),
    )


def daily_alerts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(F.col("login_date_1").alias("alert_date")).agg(
        F.sum("alerts").alias("alerts"),
        F.countDistinct("user_name").alias("users"),
    )


def gap_histogram(counts: DataFrame, band_minutes: int = 30, max_minutes: int = 360) -> DataFrame:
    """Alerts per gap band [start, start + band); every band present, empty ones 0.

    One aggregate row with a counter per band, unpivoted: a single pass with
    no join against a band table.
    """
    starts = list(range(0, max_minutes, band_minutes))
    band = F.floor(F.col("minutes_between") / band_minutes) * band_minutes
    counters = [F.sum(F.when(band == s, F.col("alerts"))).alias(f"band_{s}") for s in starts]
    row = counts.agg(*counters)
    cells = F.array(
        *[F.struct(F.lit(s).cast("long").alias("bucket_start"), F.coalesce(f"band_{s}", F.lit(0)).alias("alerts"))
          for s in starts]
    )
    return row.select(F.inline(cells))


def alerted_user_count(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts"),
        F.countDistinct("user_name").alias("alerted_users"),
    )


def is_login() -> F.Column:
    return F.col("event_name") == F.lit(LOGIN_EVENT)


def user_profiles(events: DataFrame, counts: DataFrame) -> DataFrame:
    login = is_login()
    profile = events.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(login, F.lit(1))).alias("logins"),
        F.countDistinct(F.when(login, F.col("country"))).alias("countries"),
        F.countDistinct(F.when(login, F.col("ip_address"))).alias("ips"),
        F.min(F.when(login, F.col("event_time"))).alias("first_login"),
        F.max(F.when(login, F.col("event_time"))).alias("last_login"),
    )
    per_user = counts.groupBy("user_name").agg(F.sum("alerts").alias("_alerts"))
    return profile.join(per_user, "user_name", "left").select(
        "user_name", "events", "logins", "countries", "ips", "first_login", "last_login",
        F.coalesce(F.col("_alerts"), F.lit(0)).cast("long").alias("alerts"),
    )


def user_country_history(events: DataFrame) -> DataFrame:
    logins = events.where(is_login() & F.col("user_name").isNotNull() & F.col("country").isNotNull())
    return logins.groupBy("user_name", "country").agg(
        F.count(F.lit(1)).alias("logins"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("ip_address").alias("ips"),
    )


def partition_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_login(), F.lit(1))).alias("logins"),
        F.countDistinct("user_name").alias("users"),
    )


def hourly_logins(events: DataFrame) -> DataFrame:
    logins = events.where(is_login() & F.col("event_time").isNotNull())
    return logins.groupBy(F.hour("event_time").alias("hour"), "country").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("user_name").alias("users"),
    )


def daily_event_names(events: DataFrame) -> DataFrame:
    timed = events.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("event_date"), "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_name").alias("users"),
    )


def ip_country_conflicts(events: DataFrame) -> DataFrame:
    located = events.where(F.col("ip_address").isNotNull() & F.col("country").isNotNull())
    return (
        located.groupBy("ip_address")
        .agg(
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_name").alias("users"),
        )
        .where(F.size("countries") >= 2)
    )


def alert_participants(pairs: DataFrame) -> DataFrame:
    """The distinct login identities (user, id, time, country) on either side of a pair.

    Whether a login row pairs depends only on these four values, so equal
    rows participate alike.
    """
    keys = ["event_id", "event_time", "country"]
    sides = [F.struct(*[F.col(f"{k}_{i}").alias(k) for k in keys]) for i in (1, 2)]
    return pairs.select("user_name", F.inline(F.array(*sides))).distinct()


def account_exposure(events: DataFrame, pairs: DataFrame) -> DataFrame:
    login = is_login()
    accounts = events.where(F.col("account_id").isNotNull())
    summary = accounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_name").alias("users"),
        F.count(F.when(login, F.lit(1))).alias("logins"),
    )
    keys = ["user_name", "event_id", "event_time", "country"]
    exposed = (
        accounts.where(login)
        .join(alert_participants(pairs), keys, "left_semi")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_alert_logins"))
    )
    return summary.join(exposed, "account_id", "left").select(
        "account_id", "events", "users", "logins",
        F.coalesce(F.col("_alert_logins"), F.lit(0)).cast("long").alias("alert_logins"),
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Events and distinct users for every combination of date, account, country and action, with all subtotals.

    ``grouped_by`` names the dimensions a row is grouped by; the others are
    null. Events shrink to one row for each user and combination before they
    are counted for the 16 groupings.
    """
    dimensions = ["event_date", "account_id", "country", "event_name"]
    dated = events.withColumn("event_date", F.to_date("event_time"))
    combined = dated.groupBy(*dimensions, "user_name").agg(F.count(F.lit(1)).alias("events"))
    sets = [[*kept, "user_name"] for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    by_user = combined.groupingSets(sets, *dimensions, "user_name").agg(F.sum("events").alias("events"), grouped_by.alias("grouped_by"))
    return by_user.groupBy("grouped_by", *dimensions).agg(F.sum("events").alias("events"), F.count("user_name").alias("users"))
