"""Identity and id columns of raw audit records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_arn(account_id: Column, user_name: Column) -> Column:
    """The user's ARN: 'arn:aws:iam::' + account + ':user/' + user."""
    return F.concat(F.lit("arn:aws:iam::"), account_id, F.lit(":user/"), user_name)


def _digest(salt: str, parts: list[Column]) -> Column:
    # Null-safe key: each part is tagged so null and '' differ.
    tagged = [F.coalesce(F.concat(F.lit("v:"), p.cast("string")), F.lit("n")) for p in parts]
    return F.md5(F.concat_ws("\u0001", F.lit(salt), *tagged))


def stable_record_id(parts: list[Column], salt: str = "event") -> Column:
    """A 36-character 8-4-4-4-12 hex id derived from the row, equal on every run."""
    h = _digest(salt, parts)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def principal_id(parts: list[Column]) -> Column:
    """A 10-character upper-case id per record, derived from the row."""
    return F.upper(F.substring(_digest("principal", parts), 1, 10))
