"""The address ranges that events come from, each as narrow as its share allows."""

from __future__ import annotations

from collections import Counter
from ipaddress import ip_network

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"^{NUMBER}\.{NUMBER}\.{NUMBER}\.{NUMBER}\z"
BITS = 32
#: Percent of all events that a listed network must have of its own.
SHARE = 1


def address_number(address: str) -> F.Column:
    """An IPv4 address as a number; null for any other text."""
    parts = [F.regexp_extract(address, IPV4, k + 1).try_cast("long") for k in range(4)]
    return parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]


def busiest_networks(totals: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int, int]]:
    """(bits, prefix, own, total) of the networks with ``least`` events of their own.

    ``totals`` has (bits, prefix, events) of every network with that many in
    all. From the narrowest up, a listed network keeps its own events, and the
    wider ones around it go without them.
    """
    listed, taken = [], Counter()
    for bits, prefix, total in sorted(totals, reverse=True):
        own = total - taken[bits, prefix]
        if own >= least:
            listed.append((bits, prefix, own, total))
            taken.update({(wider, prefix >> bits - wider): own for wider in range(bits)})
    return listed


def source_networks(events: DataFrame, share: float = SHARE) -> DataFrame:
    """(network, own_failures, failures, users) of the networks behind ``events`` (user_name, ip_address).

    An event counts as a network's own if no narrower listed network has it.
    At most ``100 / share`` networks reach the share, and at most as many of
    each length are looked at on the Spark driver.
    """
    placed = events.select("user_name", address_number("ip_address").alias("address")).where("address IS NOT NULL")

    def in_networks(rows: DataFrame, lengths: list[int]) -> DataFrame:
        rows = rows.withColumn("bits", F.explode(F.lit(lengths)))
        return rows.withColumn("prefix", F.floor(F.col("address") / F.pow(F.lit(2.0), BITS - F.col("bits"))).cast("long"))

    addresses = placed.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    least = (addresses.agg(F.sum("n")).first()[0] or 0) * share / 100
    totals = in_networks(addresses, [*range(BITS + 1)]).groupBy("bits", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = busiest_networks([tuple(r) for r in totals.collect()], least)
    rows = [(bits, prefix, str(ip_network((prefix << BITS - bits, bits))), own, total) for bits, prefix, own, total in found]
    listed = events.sparkSession.createDataFrame(rows, "bits int, prefix long, network string, own_failures long, failures long")
    people = in_networks(placed.distinct(), sorted({r[0] for r in rows})) if rows else in_networks(placed.limit(0), [0])
    # The listed networks are few by their share, so they travel to the users.
    users = people.join(F.broadcast(listed), ["bits", "prefix"]).groupBy("network", "own_failures", "failures")
    return users.agg(F.countDistinct("user_name").alias("users"))
