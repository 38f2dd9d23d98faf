"""Journeys: a user's overlapping impossible-travel alerts linked together.

Every alert spans the time from its earlier login to its later one. Alerts
of one user whose spans overlap or touch (the later login of one alert at or
after the earlier login of the next) belong to one journey, so a journey is
an island of the union of the user's alert spans, and a chain A -> B -> C of
successive hops shows up as one journey over three countries.

The union is computed without a window over a user's whole history: all
alerts ending at one login share that login's end, so each (user, end time)
keeps only its earliest start. A span opens a new island when it starts
after the end of every span that started strictly before it, and each span takes
the latest island start at or before its own start. Both steps are running
maxima over time, done in two levels (time bucket, then buckets) so a hot
account is spread over many tasks. The per-journey figures are aggregates
with map-side combining; ``countries`` is a set of country codes, bounded
by the number of countries, whatever the journey's length. The
intermediate spans are stored in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.functions import minute_index
from trailguard.operators.timeline import max_of_earlier

JOURNEY_COLUMNS = (
    "user_name",
    "journey_start",
    "journey_end",
    "span_minutes",
    "alerts",
    "hops",
    "country_count",
    "countries",
    "first_country",
    "last_country",
    "shortest_gap",
)


def arrivals(pairs: DataFrame) -> DataFrame:
    """One row per (user, later login time) of the alert pairs.

    This is the only pass over the pairs; everything after it works on at
    most one row per login. ``span_start`` is the earliest login the arrival
    pairs with, so the arrival's span covers every alert ending at it.
    """
    return pairs.groupBy("user_name", F.col("event_time_2").alias("span_end")).agg(
        F.min("event_time_1").alias("span_start"),
        F.count(F.lit(1)).alias("_alerts"),
        F.min("minutes_between").alias("_gap"),
        F.min_by("country_1", F.struct("event_time_1", "country_1")).alias("_first"),
        F.max("country_2").alias("_last"),
        F.array_union(F.collect_set("country_1"), F.collect_set("country_2")).alias("_countries"),
    )


def journey_of_spans(spans: DataFrame) -> DataFrame:
    """Add ``journey_start`` to each span: the start of the island it lies in."""
    starts = spans.groupBy("user_name", "span_start").agg(F.max("span_end").alias("_reach"))
    # Latest end among spans starting strictly earlier; a span starting after
    # it (not at it) opens a new island.
    starts = max_of_earlier(starts, "span_start", "_reach", "_prev_reach", keys=("user_name",))
    opens = F.col("_prev_reach").isNull() | (F.col("span_start") > F.col("_prev_reach"))
    # The second pass reads this result twice; store it once.
    starts = starts.withColumn("_opens", F.when(opens, F.col("span_start"))).checkpoint(eager=True)
    starts = max_of_earlier(starts, "span_start", "_opens", "_prev_open", keys=("user_name",))
    islands = starts.select(
        "user_name",
        "span_start",
        F.coalesce(F.col("_opens"), F.col("_prev_open")).alias("journey_start"),
    )
    return spans.join(islands, ["user_name", "span_start"])


def travel_journeys(pairs: DataFrame) -> DataFrame:
    """One row per journey of linked alerts.

    ``pairs`` are impossible-travel login pairs with ``user_name``,
    ``event_time_i``, ``country_i`` (i = 1, 2) and ``minutes_between``.
    ``alerts`` counts the pairs of the journey (repeated log rows repeat
    pairs), ``hops`` the distinct times at which a login arrived from a
    country it could not have left in time, ``first_country`` /
    ``last_country`` the countries of its earliest and latest logins (ties
    broken by the smallest and the largest country code), and
    ``span_minutes`` the minute boundaries between its first and last login.
    """
    # The arrivals and the spans are each read several times below; storing
    # them in the checkpoint folder runs the pair join once and cuts the
    # lineage a lost executor would otherwise replay.
    spans = journey_of_spans(arrivals(pairs).checkpoint(eager=True)).checkpoint(eager=True)
    per_journey = spans.groupBy("user_name", "journey_start").agg(
        F.max("span_end").alias("journey_end"),
        F.sum("_alerts").alias("alerts"),
        F.count(F.lit(1)).alias("hops"),
        F.min("_gap").alias("shortest_gap"),
        F.min_by("_first", F.struct("span_start", "_first")).alias("first_country"),
        F.max_by("_last", F.struct("span_end", "_last")).alias("last_country"),
    )
    # The journey's countries: a set of codes gathered from one row per
    # (journey, country), so its size never depends on the journey's length.
    visited = (
        spans.select("user_name", "journey_start", F.explode("_countries").alias("_country"))
        .groupBy("user_name", "journey_start")
        .agg(F.collect_set("_country").alias("_countries"))
    )
    countries = F.array_sort(F.col("_countries"))
    return per_journey.join(visited, ["user_name", "journey_start"]).select(
        "user_name",
        "journey_start",
        "journey_end",
        (minute_index("journey_end") - minute_index("journey_start")).alias("span_minutes"),
        "alerts",
        "hops",
        F.size(countries).alias("country_count"),
        countries.alias("countries"),
        "first_country",
        "last_country",
        "shortest_gap",
    )
