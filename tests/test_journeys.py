"""Journeys of linked impossible-travel alerts against a brute-force interval union."""

from collections import defaultdict

import pytest

from helpers import alert_pairs
from test_detection_rules import lake_rows
from trailguard.operators import journeys, travel
from trailguard.plans import detection
from trailguard.schemas import EVENTS

# Made-up login rows: a three-country chain, two separate trips, a trip whose
# spans only touch, and a user with a single alert.
CHAIN_ROWS = """
c01,chain,2024-01-01 10:00:00,US,ConsoleLogin
c02,chain,2024-01-01 11:00:00,DE,ConsoleLogin
c03,chain,2024-01-01 12:00:00,FR,ConsoleLogin
c04,apart,2024-01-01 00:00:00,US,ConsoleLogin
c05,apart,2024-01-01 01:00:00,DE,ConsoleLogin
c06,apart,2024-01-01 09:00:00,FR,ConsoleLogin
c07,apart,2024-01-01 09:30:00,ES,ConsoleLogin
c08,touch,2024-01-01 00:00:00,US,ConsoleLogin
c09,touch,2024-01-01 05:00:00,DE,ConsoleLogin
c10,touch,2024-01-01 10:59:00,US,ConsoleLogin
c11,single,2024-01-02 08:00:00,JP,ConsoleLogin
c12,single,2024-01-02 08:45:00,KR,ConsoleLogin
"""

def brute_force_journeys(pairs):
    """Sort each user's alert spans by start and merge while they overlap or touch."""
    by_user = defaultdict(list)
    for p in pairs:
        by_user[p[0]].append(p)
    out = []
    for user, ps in by_user.items():
        ps.sort(key=lambda p: (p[1], p[3]))
        groups = []
        for p in ps:
            if groups and p[1] <= groups[-1]["end"]:
                groups[-1]["end"] = max(groups[-1]["end"], p[3])
                groups[-1]["pairs"].append(p)
            else:
                groups.append({"start": p[1], "end": p[3], "pairs": [p]})
        for g in groups:
            gp = g["pairs"]
            countries = sorted({p[2] for p in gp} | {p[4] for p in gp})
            out.append((
                user,
                g["start"].replace(tzinfo=None),
                g["end"].replace(tzinfo=None),
                len(gp),
                len({p[3] for p in gp}),
                len(countries),
                tuple(countries),
                min((p[1], p[2]) for p in gp)[1],
                max((p[3], p[4]) for p in gp)[1],
                int(min(p[5] for p in gp)),
            ))
    return sorted(out)


def as_tuples(rows):
    return sorted(
        (r.user_name, r.journey_start.replace(tzinfo=None), r.journey_end.replace(tzinfo=None),
         r.alerts, r.hops, r.country_count, tuple(r.countries), r.first_country,
         r.last_country, r.shortest_gap)
        for r in rows
    )


def test_hand_made_chains(spark):
    lake = spark.createDataFrame(lake_rows(CHAIN_ROWS), EVENTS)
    got = {r.user_name: [] for r in lake.collect()}
    for r in journeys.travel_journeys(travel.travel_pairs(lake)).collect():
        got[r.user_name].append(r)
    (chain,) = got["chain"]
    assert chain.countries == ["DE", "FR", "US"] and chain.alerts == 3 and chain.hops == 2
    assert (chain.first_country, chain.last_country, chain.span_minutes) == ("US", "FR", 120)
    assert sorted(j.countries for j in got["apart"]) == [["DE", "US"], ["ES", "FR"]]
    (touch,) = got["touch"]
    assert touch.alerts == 2 and touch.span_minutes == 659 and touch.last_country == "US"
    (single,) = got["single"]
    assert single.shortest_gap == 45 and single.country_count == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journeys_match_interval_union(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    expected = brute_force_journeys([(a[0], a[2], a[4], b[2], b[4], gap) for a, b, gap in alert_pairs(tables_dir)])
    got = as_tuples(detection.travel_chains(spark, tables_dir).collect())
    assert got == expected
