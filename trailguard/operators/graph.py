"""Groups of users who share source addresses.

An address used by many users costs one link per user, to the smallest of its
users, rather than one per pair of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.operators.components import connected_components


def user_address_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_name, ip_address) of rows with both present."""
    return (
        events.where(F.col("user_name").isNotNull() & F.col("ip_address").isNotNull())
        .select("user_name", "ip_address")
        .distinct()
    )


def connected_users(edges: DataFrame) -> DataFrame:
    """Per user of ``edges``: ``group_id`` (smallest user name of its component)."""
    edges = edges.checkpoint()
    smallest = edges.groupBy("ip_address").agg(F.min("user_name").alias("b"))
    links = edges.join(smallest, "ip_address").select(F.col("user_name").alias("a"), "b")
    grouped = connected_components(links).withColumnRenamed("node", "user_name")
    users = edges.select("user_name").distinct().join(grouped, "user_name", "left")
    return users.select("user_name", F.coalesce("component", "user_name").alias("group_id"))


def user_groups(events: DataFrame) -> DataFrame:
    """Every user with an address: its component's smallest user name and size."""
    groups = connected_users(user_address_edges(events))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("user_name", "group_id", "group_size")
