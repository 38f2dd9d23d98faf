"""Find test items inside training documents, also when they were edited.

Rare word n-grams of the items are joined with those of the documents. Around
each hit, Smith-Waterman alignment scores how much of the item stands there, so
replaced, dropped and added words cost a little and don't hide a copy.

Words are compared without case and punctuation. An n-gram is rare if, going by
how often its single words occur in the corpus, it would turn up less than once
by chance. Counting the n-gram itself would call an item common because it has
leaked into many documents.

Documents and items are both distributed rows. What a text holds depends on the
text alone, so copies are aligned once, whatever their number. Tasks hold the
words or n-grams of the items only as a bit table of fixed size, which keeps
most n-grams of the documents out of the shuffle; the joins are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.llm.text import LOWER, Texts, ngram_hashes, texts
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

SEED_WORDS = 3
#: An item keeps so many of its rarest n-grams even if none of them is rare.
LEAST_SEEDS = 8
SIMILAR = 0.5

MATCH, MISMATCH, GAP = 2, -1, -1
#: Passages are cut out and aligned in groups of about so many words.
WORDS_AT_ONCE = 1 << 17

#: A bit table has 2**TABLE_BITS bits (8 MB), whatever the number of keys.
TABLE_BITS = 26

PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")


def plain_words(part: Texts) -> tuple[Texts, np.ndarray]:
    """The texts without case and punctuation, and the hashes of their words."""
    plain = Texts(part.first_row, PLAIN[part.data], part.offsets)
    return plain, plain.word_hashes()


def bit_table(keys: DataFrame, key: str) -> np.ndarray:
    """A table with a bit for every 64-bit key, for `maybe_in`."""
    bit = F.shiftrightunsigned(key, 64 - TABLE_BITS) + 1
    pieces = keys.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for piece, bits in pieces.collect():
        table[(piece - 1) * len(bits) : piece * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Indexes of the keys that may be in the table; no key of the table is missed."""
    bit = keys >> np.uint64(64 - TABLE_BITS)
    return np.flatnonzero((table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indexes of the ranges that start at ``begin``, one range after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


def sizes_of(column: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)


def text_key(text: str = "text") -> Column:
    """Names a text; a null text has no name and equals no other."""
    return F.md5(text)


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of every item that has a word."""
    for batch in batches:
        for part in texts(batch["text"]):
            plain, words = plain_words(part)
            sizes = np.diff(plain.first_word)
            items = batch["item"].slice(part.first_row, len(part))
            found = pa.RecordBatch.from_arrays([items, lists(words, sizes)], names=["item", "words"])
            yield found.filter(pa.array(sizes > 0))


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(word, n): how often the words of a bit table occur in the documents; all words together under null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                words = plain_words(part)[1]
                held, n = np.unique(words[maybe_in(vocabulary, words)], return_counts=True)
                word = pa.concat_arrays([pa.array(held.view(np.int64)), pa.nulls(1, pa.int64())])
                yield pa.RecordBatch.from_arrays([word, pa.array(np.append(n, len(words)))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rare_ngrams(items: DataFrame, counts: DataFrame) -> DataFrame:
    """(ngram, n_words, item, length, offset) of the n-grams by which each item is looked up.

    An item shorter than `SEED_WORDS` is looked up as a whole.
    """
    total = counts.where(F.col("word").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = items.select("item", F.posexplode("words").alias("at", "word")).join(counts, "word", "left")
    counted = words.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", "word", F.coalesce("n", F.lit(0)).alias("n")))).alias("words"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words, counts in zip(*batch.columns):
                words = words.values.to_numpy().view(np.uint64)
                chance = np.log((counts.values.to_numpy() + 1.0) / (total + 1.0))
                n = min(SEED_WORDS, len(words))
                expected = np.log(total + 1.0) + np.convolve(chance, np.ones(n), "valid")
                kept = np.argsort(expected, kind="stable")[: max(LEAST_SEEDS, int((expected < 0).sum()))]
                same = [pa.repeat(value, len(kept)) for value in (pa.scalar(n, pa.int64()), item, pa.scalar(len(words), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngram_hashes(words, n)[kept].view(np.int64)), *same, pa.array(kept)],
                    names=["ngram", "n_words", "item", "length", "offset"],
                )

    return counted.select("item", "words.word", "words.n").mapInArrow(choose, "ngram long, n_words long, item string, length long, offset long")


def places(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(key, doc_id, places) of the texts that share a rare n-gram with an item, and where.

    A place is an item and a band: hits whose copies would start within one
    item's length share an alignment. Of all copies of a text, the one with the
    smallest id is named.
    """
    table = bit_table(seeds, "ngram")
    lengths = [n for (n,) in seeds.select("n_words").distinct().collect()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                plain, words = plain_words(part)
                rows = plain.word_row
                for n in lengths:
                    ngrams = ngram_hashes(words, n)
                    at = maybe_in(table, ngrams)
                    at = at[rows[at] == rows[at + n - 1]]
                    row = rows[at]
                    whose = pa.array(row + part.first_row)
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"].take(whose), batch["doc_id"].take(whose), pa.array(ngrams[at].view(np.int64)), pa.array(at - plain.first_word[row])],
                        names=["key", "doc_id", "ngram", "at"],
                    )

    found = T.StructType([docs.schema["key"], docs.schema["doc_id"], T.StructField("ngram", T.LongType()), T.StructField("at", T.LongType())])
    hits = docs.mapInArrow(find, found).join(seeds, "ngram")
    band = F.floor((F.col("at") - F.col("offset")) / F.col("length")).alias("band")
    hits = hits.groupBy("key", "item", "length", band).agg(F.min("doc_id").alias("doc_id"))
    return hits.groupBy("key", "doc_id").agg(F.collect_list(F.struct("item", "length", "band")).alias("places"))


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each place of a text: up to three times the item's length."""
    for batch in batches:
        sizes = sizes_of(batch["places"])
        first = np.append(0, np.cumsum(sizes))
        item, *numbers = batch["places"].flatten().flatten()
        lengths, bands = (x.to_numpy() for x in numbers)
        for part in texts(batch["text"]):
            plain, words = plain_words(part)
            rows = slice(part.first_row, part.first_row + len(part))
            own = slice(first[rows.start], first[rows.stop])
            row, length, band = np.repeat(np.arange(len(part)), sizes[rows]), lengths[own], bands[own]
            begin = np.maximum(band * length - length // 2, 0) + plain.first_word[row]
            end = np.minimum((band + 2) * length + length // 2 + plain.first_word[row], plain.first_word[row + 1])
            groups = np.flatnonzero(np.diff(np.cumsum(end - begin) // WORDS_AT_ONCE)) + 1
            for k in np.split(np.arange(len(row)), groups):
                size = (end - begin)[k]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(row[k] + part.first_row)), item.take(pa.array(k + own.start)), lists(words[spans(begin[k], size)], size)],
                    names=["key", "item", "passage"],
                )


def alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each row of ``items`` against the same row of ``passages``.

    Both hold word hashes. The row of the score matrix for one item word is
    computed at once: a gap along the passage is a running maximum.
    """
    slope = -GAP * np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        step = np.where(passages == word[:, None], MATCH, MISMATCH)
        following = np.maximum(row + GAP, 0)
        np.maximum(following[:, 1:], row[:, :-1] + step, out=following[:, 1:])
        row = np.maximum.accumulate(following + slope, axis=1) - slope
        np.maximum(best, row.max(1), out=best)
    return best


def padded(words: np.ndarray, begin: np.ndarray, size: np.ndarray, filler: int) -> np.ndarray:
    """One row for each range of words, filled up to the longest."""
    table = np.full((len(size), max(size.max(), 1)), filler, np.int64)
    table[np.arange(table.shape[1]) < size[:, None]] = words[spans(begin, size)]
    return table


def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much of the item each passage holds: the alignment's score over that of the unchanged item."""
    for batch in batches:
        columns = [(batch[name].flatten().to_numpy(), sizes_of(batch[name])) for name in ("words", "passage")]
        (item, length), (passage, width) = columns
        item_at, passage_at = np.cumsum(length) - length, np.cumsum(width) - width
        scores = np.zeros(len(batch))
        order = np.argsort(-length, kind="stable")
        k = 0
        while k < len(order):
            # A passage is at most three times as long as its item.
            picked = order[k : k + max(WORDS_AT_ONCE // (3 * int(length[order[k]])), 1)]
            # The fillers of an item (0) and of a passage (1) match nothing.
            down = padded(item, item_at[picked], length[picked], 0)
            across = padded(passage, passage_at[picked], width[picked], 1)
            scores[picked] = alignment_scores(down, across) / (MATCH * length[picked])
            k += len(picked)
        found = pa.RecordBatch.from_arrays([batch["key"], batch["item"], pa.array(scores)], names=["key", "item", "similarity"])
        yield found.filter(pa.array(scores >= SIMILAR))


def items_in_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item, similarity) of each text of the documents and each item it holds, both named by `text_key`.

    Reads the documents three times, whatever the number of items.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "test-items")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select("doc_id", "text", text_key().alias("key")).where(F.col("text").isNotNull())
    benchmark = benchmark.where(F.col("text").isNotNull()).select(text_key().alias("item"), "text").distinct()
    items = stored(benchmark.mapInArrow(item_words, "item string, words array<long>"), "items")
    vocabulary = bit_table(items.select(F.explode("words").alias("word")), "word")
    counts = stored(word_counts(docs, vocabulary), "counts")
    found = places(docs, stored(rare_ngrams(items, counts), "seeds")).withColumnRenamed("doc_id", "first_id")
    around = docs.join(found, "key").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text", "places")
    aligned = around.mapInArrow(passages, "key string, item string, passage array<long>").join(items, "item")
    scored = aligned.mapInArrow(similarities, "key string, item string, similarity double")
    return scored.groupBy("key", "item").agg(F.max("similarity").alias("similarity"))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity) of each document and each test item it holds.

    A null or empty text holds none, and an item without a word is in no text.
    A repeated document is reported again, a repeated item isn't.
    """
    items = benchmark.select("item_id", text_key().alias("item")).distinct()
    found = items_in_texts(docs, benchmark).join(items, "item")
    return docs.select("doc_id", text_key().alias("key")).join(found, "key").select("doc_id", "item_id", "similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the rows whose text holds a test item."""
    # Longer than the name of any column, so that it replaces none.
    key = max(docs.columns, key=len) + "_key"
    leaked = items_in_texts(docs, benchmark).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, text_key()).join(leaked, key, "left_anti").select(*(F.col(f"`{name}`") for name in docs.columns))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exact or edited."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
