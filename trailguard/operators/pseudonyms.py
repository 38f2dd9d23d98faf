"""Tokens in place of names: equal values stay equal, but nobody can tell whose they are."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns of the lake that point to a person, an account or a machine.
IDENTIFYING = ("user_name", "account_id", "ip_address")


def token(column: str, secret: bytes) -> Column:
    """A 64-digit token of each value; null stays null.

    A plain hash could be looked up by hashing all addresses or a list of
    names, so the hash is keyed. It runs in Python because a key in an SQL
    expression would show in query plans and event logs. Each batch of rows
    hashes a repeated value once.
    """

    @F.pandas_udf("string")
    def tokens(values: pd.Series) -> pd.Series:
        known = {v: hmac.new(secret, f"{column}:{v}".encode(), hashlib.sha256).hexdigest() for v in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return tokens(F.col(column))


def pseudonymised(events: DataFrame, secret: bytes, columns: tuple[str, ...] = IDENTIFYING) -> DataFrame:
    """``events`` with tokens in the given columns.

    Tokens depend on the value, its column and the secret alone, so copies made
    at different times with one secret fit together.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    return events.withColumns({name: token(name, secret) for name in columns})
