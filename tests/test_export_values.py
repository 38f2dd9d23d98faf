"""The values that exported records take from lake rows, and those they get by default."""

import datetime as dt
import re

from trailguard.operators.normalize import to_audit_records
from trailguard.schemas import EVENTS


def test_exported_values_and_defaults(spark):
    time = dt.datetime(2024, 3, 7, 9, 5, 3, 250_000)
    full = ("1.09", "ann", "000000000042", time, "GetObject", "10.0.0.1", "DE", "cli", "id-1", 2024, 3, 7)
    bare = (None, "bob", None, time, None, None, None, None, None, 2024, 3, 7)
    other = (None, "bob", None, time + dt.timedelta(1), None, None, None, None, None, 2024, 3, 8)
    lake = spark.createDataFrame([full, bare, other], EVENTS)
    one, two, three = to_audit_records(lake).collect()
    assert (one.eventVersion, one.eventName, one.eventID, one.eventTime) == ("1.09", "GetObject", "id-1", "2024-03-07T09:05:03Z")
    assert (one.sourceIPAddress, one.country, one.userAgent, one.requestParameters) == ("10.0.0.1", "DE", "cli", None)
    assert one.userIdentity.arn == "arn:aws:iam::000000000042:user/ann"
    assert (two.eventVersion, two.eventName, two.eventSource) == ("1.08", "ConsoleLogin", "signin.amazonaws.com")
    assert (two.userIdentity.type, two.userIdentity.accountId) == ("IAMUser", "123456789012")
    assert two.userIdentity.arn == "arn:aws:iam::123456789012:user/bob" and two.responseElements.ConsoleLogin == "Success"
    # Derived ids have the usual shape, differ between rows and stay the same when exported again.
    assert re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", two.eventID)
    assert re.fullmatch(r"[0-9A-F]{10}", two.userIdentity.principalId)
    assert two.eventID != three.eventID
    assert [r.eventID for r in to_audit_records(lake.repartition(3)).collect() if r.eventID == two.eventID] == [two.eventID]
