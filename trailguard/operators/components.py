"""Connected components of any graph given as a table of links.

Two steps alternate until nothing changes. Each node first passes its smallest
neighbour on to its larger neighbours, then to its smaller ones. Both keep the
components and pull every node toward the smallest one it can reach, so a long
chain folds in about the logarithm of its length, whatever its order. A node
with many links costs one row per link: the minimum is combined before the
shuffle, and the joins can be split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is linked to a smaller one.

    ``links`` has columns ``a`` and ``b``. ``component`` is the smallest node
    of the component; that node itself has no row, nor has one linked only to
    itself. Links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a <> b").select(larger, smaller).distinct().checkpoint()
    known = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(nearest, "a")
        links = (
            joined.select("a", F.col("least").alias("b"))
            .unionByName(joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        # Sums of a hash in two halves, which can't overflow.
        mark = F.xxhash64("a", "b")
        state = links.agg(F.count("*"), F.sum(F.shiftright(mark, 32)), F.sum(mark.bitwiseAND(0xFFFFFFFF))).first()
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        known = state
