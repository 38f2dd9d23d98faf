"""Approximate aggregates: distinct counts, gap quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Registers (log2) of the distinct-count sketches: a relative error of about
# 0.8%, so 5% is six standard deviations. Small sets are stored as they are.
SKETCH_SIZE = 14

GAP_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key``, a HyperLogLog estimate of distinct non-null ``value``s."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE))
    return df.groupBy(key).agg(estimate.cast("double").alias(alias))


def gap_quantiles(counts: DataFrame, quantiles: tuple[float, ...] = GAP_QUANTILES) -> DataFrame:
    """One row per quantile with the gap at that rank; null with no alerts.

    Gaps are whole minutes below the detection window, so the ranks come from
    one small row per gap.
    """
    gaps = counts.groupBy("minutes_between").agg(F.sum("alerts").alias("alerts"))
    running = F.sum("alerts").over(Window.orderBy("minutes_between"))
    ranked = gaps.select("minutes_between", running.alias("rank"), F.sum("alerts").over(Window.partitionBy()).alias("n"))
    cells = [
        F.struct(
            F.lit(q).alias("quantile"),
            F.min(F.when(F.col("rank") >= F.col("n") * q, F.col("minutes_between"))).alias("minutes"),
        )
        for q in quantiles
    ]
    return ranked.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def heavy_hitters(
    counts: DataFrame, key: str = "user_name", support: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Keys holding at least ``support`` of the alerts, with their counts.

    The counts are exact. Keys are kept at the midpoint between
    ``support - error`` and ``support`` of the total.
    """
    # Stored once, since the total and the kept keys both need it.
    per_key = counts.groupBy(key).agg(F.sum("alerts").alias("alerts")).checkpoint()
    threshold = per_key.agg(F.sum("alerts")).scalar() * F.lit(support - error / 2)
    return per_key.where(F.col("alerts") >= threshold).select(
        key, F.col("alerts").cast("double").alias("alerts_estimate")
    )
