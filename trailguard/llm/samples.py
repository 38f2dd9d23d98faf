"""Bounded samples of labelled texts, from which small models are fitted on the Spark driver."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, object]]:
    """About ``rows`` whole (text, label) of each label, picked by a hash of their id.

    A label of no more rows than that gives all it has. ``labels`` has columns
    doc_id and label; there should be few labels. Rows without an id, label or
    text are left out. If an id has two labels, the larger counts.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    taken = [(F.col("label") == label) & (share < rows / n) for label, n in known.groupBy("label").count().collect()]
    if not taken:
        return []
    picked = {r.doc_id: r.label for r in known.where(reduce(or_, taken)).collect()}
    found = docs.where(F.col("doc_id").isin(list(picked)) & F.col("text").isNotNull()).select("doc_id", "text").distinct()
    return [(text, picked[i]) for i, text in sorted((r.doc_id, r.text) for r in found.collect())]
