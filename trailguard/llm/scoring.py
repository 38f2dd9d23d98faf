"""Log probability of texts under a word model with deleted interpolation.

The model mixes two estimates of each word: its share of all words, and how
often it follows the word before. How far the second is trusted depends on how
often that word before occurs; expectation-maximisation learns one weight for
each bucket of its frequency from texts held out of the estimates.

Every word and every pair of neighbours is counted, however many there are.
Texts are dealt into blocks. A block sends each of its words and pairs once,
with their number, to the range of hashes they fall in, and gets their counts in
the whole corpus back in the same order, so the hashes travel only one way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.llm.text import BASE, LOWER, mixed, texts
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

#: Text of a block, and text whose words and pairs share a range of hashes: what one task holds at a time.
BLOCK_BYTES, RANGE_BYTES = 6 << 20, 8 << 20
#: Of the training texts, those in one of so many folds are held out to learn the weights.
FOLDS = 4
#: What the texts of a block are for; the block's number modulo ROLES tells.
ESTIMATE, HELD, SCORED = range(ROLES := 3)
#: Hashes of words are even and those of pairs odd. The end of a text also stands before the next one's first word.
ODD, END = np.uint64(1), np.uint64(0)
#: Ratios of the two estimates are added up in so many steps for each doubling.
STEPS = 32


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: small or sorted numbers compress well that way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def grams(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of all words and pairs; the place in them of each token and of its pair with the one before; its row.

    Words are lower-cased, and each text is closed by one end token.
    """
    words, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in texts(column):
        closing = part.first_word[1:]
        words.append(np.insert(part.word_hashes(LOWER) & ~ODD, closing, END))
        rows.append(np.insert(part.word_row, closing, np.arange(len(part))) + part.first_row)
    tokens = np.concatenate(words)
    pairs = mixed(np.append(END, tokens[:-1]) * BASE + tokens) | ODD
    keys, at = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    return keys, at[: len(tokens)], at[len(tokens) :], np.concatenate(rows)


def gram_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """(block, range, total, estimate, sizes): training counts of each block's words and pairs, in the order of their hashes.

    ``estimate`` leaves out held texts and is there for their blocks only.
    Over all rows, ``sizes`` add up to the tokens, distinct words and words met
    once, of all training texts and then of those for estimates.
    """

    def sent(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        keys, word, pair, _ = grams(rows["text"])
        n = np.bincount(word, minlength=len(keys)) + np.bincount(pair, minlength=len(keys))
        n = n.astype(np.int64) * (block % ROLES != SCORED)
        range_of = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, range_of[1:] != range_of[:-1]))
        ends = np.append(starts[1:], len(keys))
        pieces = [[packed(x[a:b]) for a, b in zip(starts, ends)] for x in (keys, n)]
        arrays = [pa.array(np.full(len(starts), block)), pa.array(range_of[starts].astype(np.int64)), *(pa.array(x, pa.binary()) for x in pieces)]
        return pa.Table.from_arrays(arrays, names=["block", "range", "keys", "n"])

    def added(rows: pa.Table) -> pa.Table:
        blocks = rows["block"].to_numpy()
        keys = [unpacked(x, np.uint64) for x in rows["keys"].to_pylist()]
        n = np.concatenate([unpacked(x, np.int64) for x in rows["n"].to_pylist()])
        ends = np.cumsum(list(map(len, keys)))
        unique, at = np.unique(np.concatenate(keys), return_inverse=True)
        for_estimate = np.repeat(blocks % ROLES == ESTIMATE, np.diff(ends, prepend=0))
        total, estimate = (np.bincount(at, x, len(unique)).astype(np.int64) for x in (n, n * for_estimate))
        words = unique & ODD == 0
        sizes = [int(x) for c in (total[words], estimate[words]) for x in (c.sum(), (c > 0).sum(), (c == 1).sum())]
        own = np.split(at, ends[:-1])
        arrays = [
            rows["block"],
            rows["range"],
            pa.array([packed(total[x]) for x in own], pa.binary()),
            pa.array([packed(estimate[x]) if b % ROLES == HELD else None for b, x in zip(blocks, own)], pa.binary()),
            pa.array([sizes] + [None] * (len(own) - 1), pa.list_(pa.int64())),
        ]
        return pa.Table.from_arrays(arrays, names=["block", "range", "total", "estimate", "sizes"])

    found = docs.select("block", "text").groupBy("block").applyInArrow(sent, "block long, range long, keys binary, n binary")
    return found.groupBy("range").applyInArrow(added, "block long, range long, total binary, estimate binary, sizes array<long>")


def in_order(counts: pa.Table, column: str) -> np.ndarray:
    """A block's counts, from all ranges."""
    return np.concatenate([unpacked(x, np.int64) for x in counts.sort_by("range")[column].to_pylist()])


def alone(c: np.ndarray, tokens: int, distinct: int, once: int) -> np.ndarray:
    """Probability of words by their own count. Words met once stand for those never met: that share goes to all alike."""
    unseen = max(once, 1) / tokens if tokens else 1.0
    return (1 - unseen) * c / max(tokens, 1) + unseen / (distinct + 1)


def bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64)


def before(word: np.ndarray, end: int) -> np.ndarray:
    return np.append(end, word[:-1])


def learned_weights(docs: DataFrame, counts: DataFrame, sizes: list[int], rounds: int = 100) -> np.ndarray:
    """Weight of the pair estimate for each bucket of context frequency, by expectation-maximisation over all held texts.

    The weight depends only on how the two estimates of each held token relate.
    Tokens of nearly the same ratio are added up, and their mean ratio is used.
    """

    def ratios(rows: pa.Table, counts_of: pa.Table) -> pa.Table:
        _, word, pair, _ = grams(rows["text"])
        c = in_order(counts_of, "estimate")
        context = c[before(word, 0)]
        seen = context > 0
        ratio = c[pair][seen] / context[seen] / alone(c[word][seen], *sizes)
        step = np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-300)) * STEPS), -(1 << 20)).astype(np.int64)
        cells, at = np.unique(bucket(context[seen]) << 32 | step + (1 << 21), return_inverse=True)
        arrays = [cells, np.bincount(at, minlength=len(cells)).astype(np.int64), np.bincount(at, ratio, len(cells))]
        return pa.Table.from_arrays(list(map(pa.array, arrays)), names=["cell", "n", "ratio"])

    held = F.col("block") % ROLES == HELD
    texts_by_block = docs.where(held).select("block", "text").groupBy("block")
    found = texts_by_block.cogroup(counts.where(held).select("block", "range", "estimate").groupBy("block")).applyInArrow(ratios, "cell long, n long, ratio double")
    cells = np.array([tuple(r) for r in found.groupBy("cell").agg(F.sum("n"), F.sum("ratio")).collect()]).reshape(-1, 3)
    buckets, n, ratio = cells[:, 0].astype(np.int64) >> 32, cells[:, 1], cells[:, 2] / cells[:, 1]
    weights, weight = np.zeros(64), 0.5
    for k in range(64):
        # A bucket that no held text meets takes the weight of the one below.
        if (own := buckets == k).any():
            weight = 0.5
            for _ in range(rounds):
                weight = (n[own] * weight * ratio[own] / (weight * ratio[own] + 1 - weight)).sum() / n[own].sum()
                weight = min(weight, 0.999)
        weights[k] = weight
    return weights


def text_scores(docs: DataFrame, training: Column, held: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    ``training`` marks the rows the model learns from, ``held`` those of them
    kept for the weights. ``base_score`` is the same text's log probability by
    single words with half a count added to each. A null or empty text is one
    end token. Without training texts both scores are those of an empty model.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "scores")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = size // BLOCK_BYTES + 1, size // RANGE_BYTES + 1
    role = F.when(training, F.when(held, HELD).otherwise(ESTIMATE)).otherwise(SCORED)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) * ROLES + role
    docs = docs.select("doc_id", "text", block.cast("long").alias("block"))

    gram_counts(docs, ranges).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    sizes = [x or 0 for x in counts.agg(*[F.sum(F.col("sizes")[k]) for k in range(6)]).first()]
    total, distinct, _ = sizes[:3]
    weights = learned_weights(docs, counts, sizes[3:])

    def score(rows: pa.Table, counts_of: pa.Table) -> pa.Table:
        _, word, pair, row = grams(rows["text"])
        counted = in_order(counts_of, "total")
        c, context = counted[word], counted[before(word, 0)]
        weight = np.where(context > 0, weights[bucket(context)], 0)
        value = np.log10(weight * counted[pair] / np.maximum(context, 1) + (1 - weight) * alone(c, *sizes[:3]))
        base = np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
        n, n_known, base, value = (np.bincount(row, x, len(rows)) for x in (None, c > 0, base, value))
        fixed = pa.array(np.full(len(n), total, np.int64))
        arrays = [rows["doc_id"], pa.array(n), pa.array(n_known.astype(np.int64)), fixed, pa.array(base), pa.array(value)]
        return pa.Table.from_arrays(arrays, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts_by_block = docs.groupBy("block")
    return texts_by_block.cogroup(counts.select("block", "range", "total").groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0))
    scored = text_scores(read_table(spark, tables_dir, "documents"), fold % 5 != 1, F.floor(fold / 5) % FOLDS == 0)
    return scored.withColumn("held_out", fold % 5 == 1)
