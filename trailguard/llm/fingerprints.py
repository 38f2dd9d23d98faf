"""Near-duplicate documents by fingerprints of 64 bits.

A fingerprint has a bit for each bit of the hashes of a text's three-word
shingles: the one that more than half of them have. Texts that share most of
their shingles differ in few bits, and those within two bits of each other link.

Such pairs are found without comparing fingerprints: every fingerprint visits
all values within one bit of it, half the radius. Two that link meet at a value
between them, and no value has more than 65 visitors, however many documents
there are. Documents with the same fingerprint are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trailguard.llm.text import LOWER
from trailguard.operators.components import connected_components
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def shingle_hashes(text: bytes) -> np.ndarray:
    """Hashes of all shingles, repeats included; a text of fewer words is one shingle."""
    words = text.translate(LOWER.tobytes()).split()
    n = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*[words[k:] for k in range(n)]))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - n + 1 if n else 0)


def fingerprint(text: bytes) -> int:
    """The majority of each bit, as a signed number; 0 for a text without words."""
    hashes, counts = shingle_hashes(text).astype("<u8"), np.zeros(64, np.int64)
    for begin in range(0, len(hashes), COUNTED):
        own = hashes[begin : begin + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(own, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``; a null text counts as empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(find, f"doc_id {kind}, fingerprint long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the ``distinct`` fingerprints within the radius of each other.

    Visitors of one value are within the radius of each other, so linking each
    to the smallest connects what all their pairs would.
    """
    flips = F.lit([0, *[1 << k for k in range(63)], -(1 << 63)])
    visits = distinct.select("fingerprint", F.explode(flips).alias("flip"))
    visits = visits.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    met = visits.withColumn("least", F.min("fingerprint").over(Window.partitionBy("value")))
    links = met.where("fingerprint <> least").select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links, its
    own included. Texts without words all have fingerprint 0 and link like any
    other. Rows that repeat an id are each reported; a row without an id takes
    the smallest id it reaches, or null if there is none.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")
    with_fingerprints(docs).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    components = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of near duplicates of every document."""
    found = similar_fingerprints(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
