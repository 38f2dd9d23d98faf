"""Draw the documents that look most like a target collection, by importance weights.

Every run of one to three words is a feature, hashed into a bucket by its CRC.
A bucket that is fuller among the target's texts than among the documents has a
gain, and a document's weight is the sum over its features. Noise added to the
weights (Gumbel's) makes the highest scores a weighted draw without replacement.

Features are never written out as text. The distinct words of some texts go into an
Aho-Corasick automaton, each between its delimiters and with its CRC and length
as payload. One scan of a text gives the payloads of its words in order, and the
CRC of a run follows from those of its words and their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.llm.text import Texts, texts
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

BUCKETS = 10_000
PERCENT, LEAST_WORDS, SEED = 5, 20, 42

#: Texts scanned with one automaton, in bytes.
SCANNED = 8 << 20
#: The CRC-32 polynomial, lowest bit first.
POLYNOMIAL = 0xEDB88320
#: Bits of a payload that hold the CRC; the word's length is above them.
CRC_BITS = np.uint64(32)

#: Bytes of words, A-Z lower-cased; all others become a blank.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Words of more characters are scanned under a short name that no word has, so that the automaton stays small.
LONG = 64


def followed_by_zeros() -> np.ndarray:
    """Tables that tell how a CRC changes when 1, 2, 4, 8 ... zero bytes follow: [power, byte of the CRC, its value]."""
    values = np.arange(256, dtype=np.uint32)
    one = np.stack([values << np.uint32(8 * k) for k in range(4)])
    for _ in range(8):
        one = one >> np.uint32(1) ^ np.where(one & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    tables = [one]
    while len(tables) < 32:
        tables.append(changed(changed(np.stack([values << np.uint32(8 * k) for k in range(4)]), tables[-1]), tables[-1]))
    return np.stack(tables)


def changed(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


ZEROS = followed_by_zeros()


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC of two strings end to end, from the CRC of each and the second one's length."""
    first = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        held = np.flatnonzero(length >> k & 1)
        first[held] = changed(first[held], ZEROS[k])
    return first ^ second


def word_payloads(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the texts in order, and the number of words in each text."""
    plain = [f" {part.text(row).translate(WORD_BYTES).decode()} " for row in range(len(part))]
    words = set(chain.from_iterable(text.split(" ") for text in plain)) - {""}
    names = {word: f"\0{k}" for k, word in enumerate(words) if len(word) > LONG}
    if names:
        plain = [" ".join(names.get(word, word) for word in text.split(" ")) for text in plain]
    automaton = ahocorasick.Automaton()
    for word in words:
        own = word.encode()
        automaton.add_word(f" {names.get(word, word)} ", len(own) << int(CRC_BITS) | crc32(own))
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64), np.zeros(len(part), np.int64)
    automaton.make_automaton()
    found = [np.array([payload for _, payload in automaton.iter(text)], np.uint64) for text in plain]
    payloads = np.concatenate(found)
    return payloads.astype(np.uint32), (payloads >> CRC_BITS).astype(np.int64), np.array(list(map(len, found)))


def features(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, text by text, the number of features of each text, and that of its words."""
    crc, length, words = word_payloads(part)
    row = np.repeat(np.arange(len(part)), words)
    spaced = joined(crc, np.uint32(crc32(b" ")), np.ones(len(crc), np.int64))
    runs, whole = np.zeros((len(crc), 3), np.uint32), np.ones((len(crc), 3), bool)
    runs[:, 0] = crc
    runs[1:, 1] = joined(spaced[:-1], crc[1:], length[1:])
    runs[2:, 2] = joined(spaced[:-2], runs[2:, 1], length[1:-1] + 1 + length[2:])
    for n in (1, 2):
        whole[:n, n] = False
        whole[n:, n] = row[n:] == row[:-n]
    return (runs[whole] % np.uint32(BUCKETS)).astype(np.uint16), words * 3 - 2 * (words > 0) - (words > 1), words


def with_buckets(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` with n_words and ``buckets``, those of a text's features as two bytes each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"], SCANNED):
                buckets, sizes, words = features(part)
                own = [x.tobytes() for x in np.split(buckets, np.cumsum(sizes[:-1]))]
                rows = batch.slice(part.first_row, len(part)).select(kept)
                columns = [*rows.columns, pa.array(words.astype(np.int64)), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_words", "buckets"])

    fields = T.StructType([*docs.select(*kept).schema.fields]).add("n_words", "long").add("buckets", "binary")
    return docs.select(*kept, "text").mapInArrow(find, fields)


def bucket_counts(found: DataFrame) -> np.ndarray:
    """Number of features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for own in batch["buckets"]:
                counts += np.bincount(np.frombuffer(own.as_buffer(), np.uint16), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is fuller in the target than in the documents: thousandths of a natural logarithm."""
    in_docs, in_target = docs.astype(float), target.astype(float)
    return np.floor(1000 * np.log((in_target + 1) * (in_docs.sum() + BUCKETS) / ((in_docs + 1) * (in_target.sum() + BUCKETS)))).astype(np.int64)


def importance_weights(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row of ``found``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(own.as_buffer(), np.uint16) for own in batch["buckets"]]
            columns = [batch["doc_id"], batch["n_words"], *(pa.array(x, pa.int64()) for x in (map(len, buckets), [int(gains[x].sum()) for x in buckets]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of each row of ``docs``.

    Of the documents with at least ``least_words`` words, the ``percent`` with
    the highest scores are drawn and ranked from 1; equal scores go by the
    smaller doc_id, a null one first. All others have no rank. A null or empty
    text has no features and weight 0. Rows that repeat an id share its noise
    and are drawn one by one. An empty target gives all buckets gains by the
    documents alone.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "resampling")
    with_buckets(docs, "doc_id").write.parquet(f"{path}/buckets")
    found = spark.read.parquet(f"{path}/buckets")
    gains = bucket_gains(bucket_counts(found), bucket_counts(with_buckets(target)))
    importance_weights(found, gains).withColumn("score", F.col("weight") + noise(seed)).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores").withColumn("few", F.col("n_words") < least_words)

    # Sorted over all tasks, a row's place is its place in its own task after all rows of the tasks before.
    order = [F.col("few"), F.col("score").desc(), F.col("doc_id")]
    placed = scores.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed.withColumn("task", F.shiftright("at", 33)).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    sizes = placed.groupBy("task").agg(F.count("*").alias("n"), F.count_if(~F.col("few")).alias("eligible")).orderBy("task").collect()
    drawn = sum(r.eligible for r in sizes) * percent // 100
    before = np.cumsum([0, *[r.n for r in sizes]]).tolist()
    starts = spark.createDataFrame([(r.task, n) for r, n in zip(sizes, before)], "task long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "task").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw toward the benchmark's texts."""
    drawn = draw_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
