"""The lake's copy for outsiders hides identities and keeps everything else."""

import pytest

from helpers import bag
from trailguard.operators.pseudonyms import IDENTIFYING, pseudonymised
from trailguard.operators.travel import impossible_travel_alerts
from trailguard.plans.lake_jobs import pseudonymise_lake
from trailguard.sources.tables import lake_events

SECRET = b"made up for this test"


def names(events, secret=SECRET):
    """For each hidden column, the token of every value."""
    both = pseudonymised(events.selectExpr("*", *(f"{c} AS own_{c}" for c in IDENTIFYING)), secret)
    return {c: dict(both.select(f"own_{c}", c).distinct().collect()) for c in IDENTIFYING}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_copy_keeps_rows_and_alerts(spark, data_root, folder):
    events = lake_events(spark, f"{data_root}/{folder}")
    known = names(events)
    for column, tokens in known.items():
        assert len(set(tokens.values())) == len(tokens) == events.select(column).distinct().count()
        assert all((token is None) == (value is None) for value, token in tokens.items())

    def renamed(rows, columns):
        return bag([known[columns[c]][v] if c in columns else v for c, v in r.asDict().items()] for r in rows)

    own = {c: c for c in IDENTIFYING}
    copy = pseudonymised(events, SECRET)
    assert bag(copy.collect()) == renamed(events.collect(), own)
    hidden = {"user_name": "user_name", "ip_1": "ip_address", "ip_2": "ip_address"}
    assert bag(impossible_travel_alerts(copy).collect()) == renamed(impossible_travel_alerts(events).collect(), hidden)


def test_tokens_depend_on_value_and_secret_alone(spark, data_root):
    events = lake_events(spark, f"{data_root}/odd")
    some, every = names(events.limit(20)), names(events)
    assert all(every[c][value] == token for c in IDENTIFYING for value, token in some[c].items())
    other = names(events, b"another")
    assert not any(other[c][value] == token for c in IDENTIFYING for value, token in every[c].items() if token)
    with pytest.raises(ValueError):
        pseudonymised(events, b"")


def test_job_writes_a_lake(spark, data_root):
    copies = []
    for secret in ("made up", "made up", None):
        spark.conf.unset("spark.trailguard.secret")
        if secret:
            spark.conf.set("spark.trailguard.secret", secret)
        copies.append(bag(pseudonymise_lake(spark, f"{data_root}/odd").collect()))
    assert copies[0] == copies[1] != copies[2]
    assert sum(copies[2].values()) == lake_events(spark, f"{data_root}/odd").count()
