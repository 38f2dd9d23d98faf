"""Every operator accepts an empty lake: no rows, or zero counts where it reports counts."""

import pytest

from trailguard.operators import  rollups, travel
from trailguard.schemas import EVENTS


@pytest.fixture(scope="module")
def empty_lake(spark):
    return spark.createDataFrame([], EVENTS)


def test_detection_and_reports_on_an_empty_lake(empty_lake):
    alerts = travel.impossible_travel_alerts(empty_lake)
    assert alerts.count() == 0
    counts = travel.travel_counts(empty_lake)
    (summary,) = rollups.threat_summary_of(empty_lake, counts).collect()
    assert (summary.total_logs, summary.total_anomalies, summary.has_threats) == (0, 0, False)
    assert rollups.incidents_by_origin(counts).count() == 0
    assert rollups.top_users(counts).count() == 0
