"""Language of a text by prediction by partial matching.

For each language, a tree of byte contexts of up to four bytes counts which
byte follows. A text's code length under a language is exact: every byte costs
its share in the longest context that the language knows; if it never followed
there, the context's escape is paid and the next shorter context asked. The
counts are frozen after training, and the language with the shortest code wins.

As the counts don't change, the costs of every byte sequence seen in training
are worked out once for all languages, so scoring is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.llm.samples import labelled_texts
from trailguard.llm.text import LOWER, MIX, Texts, texts
from trailguard.sources.tables import read_table

ORDER = 4
FIT_ROWS = 300
UNKNOWN = "und"

# Languages differ in their letters; everything else counts as a blank.
IS_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)
LETTERS = np.where(IS_LETTER, LOWER, ord(" ")).astype(np.uint8)


def contexts(part: Texts) -> np.ndarray:
    """For each byte, itself and the ORDER bytes before it as one number; blanks precede a text."""
    data = LETTERS[part.data]
    starts = part.offsets[:-1]
    key = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        before = np.full(len(data), ord(" "), np.uint64)
        before[back:] = data[:-back] if len(data) > back else 0
        for k in range(back):
            before[(starts + k)[starts + k < part.offsets[1:]]] = ord(" ")
        key |= before << np.uint64(8 * back)
    return key


class Rows:
    """Finds the row of a key among sorted keys, mostly with one look into a hashed table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(12, int(4 * len(keys)).bit_length()))
        self.table = np.zeros(1 << int(64 - self.shift), np.int32)
        self.table[(keys * MIX) >> self.shift] = np.arange(len(keys))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The row of each wanted key, -1 where there is none."""
        rows = self.table[(wanted * MIX) >> self.shift]
        missed = np.flatnonzero(self.keys[rows] != wanted)
        at = np.minimum(np.searchsorted(self.keys, wanted[missed]), len(self.keys) - 1)
        rows[missed] = np.where(self.keys[at] == wanted[missed], at, -1)
        return rows


@dataclass
class Trees:
    """Costs in bits, a column per language, for the sequences and contexts of each order."""

    languages: list[str]
    sequences: list[Rows]
    costs: list[np.ndarray]
    known_contexts: list[Rows]
    escapes: list[np.ndarray]

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Cost of each byte, given with its context, under every language."""
        return self._bits(keys, ORDER)

    def _bits(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(keys), len(self.languages)), 8, np.float32)
        keys = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        rows = self.sequences[order].find(keys)
        found = self.costs[order][rows]
        missed = np.flatnonzero(rows < 0)
        if len(missed):
            at = self.known_contexts[order].find(keys[missed] >> np.uint64(8))
            found[missed] = np.where(at[:, None] < 0, 0, self.escapes[order][at]) + self._bits(keys[missed], order - 1)
        return found


def grow_trees(samples: list[tuple[str, str]]) -> Trees | None:
    """Count the contexts of (text, language) samples; None without any."""
    languages = sorted({language for _, language in samples})
    if not languages:
        return None
    keys = []
    for language in languages:
        own = pa.array([text for text, of in samples if of == language], pa.large_string())
        keys.append(np.concatenate([np.empty(0, np.uint64), *[contexts(part) for part in texts(own)]]))
    trees = Trees(languages, [], [], [], [])
    for order in range(ORDER + 1):
        seen = [np.unique(k & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True) for k in keys]
        sequences = np.unique(np.concatenate([s for s, _ in seen]))
        before = sequences >> np.uint64(8)
        known, context = np.unique(before, return_inverse=True)
        counts = np.zeros((len(sequences), len(languages)))
        for k, (s, n) in enumerate(seen):
            counts[np.searchsorted(sequences, s), k] = n
        total, distinct = np.zeros((2, len(known), len(languages)))
        np.add.at(total, context, counts)
        np.add.at(distinct, context, counts > 0)
        # Each byte that a context has shown adds one escape to its count.
        share = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / share), 0).astype(np.float32)
        shorter = trees._bits(sequences, order - 1)
        direct = -np.log2(np.maximum(counts, 1) / share[context])
        trees.sequences.append(Rows(sequences))
        trees.costs.append(np.where(counts > 0, direct, escape[context] + shorter).astype(np.float32))
        trees.known_contexts.append(Rows(known))
        trees.escapes.append(escape)
    return trees


def has_letter(part: Texts) -> np.ndarray:
    plain = part.sums(IS_LETTER[part.data] & (part.data < 128)) > 0
    for row in np.flatnonzero(~plain):
        plain[row] = any(map(str.isalpha, part.text(row).decode()))
    return plain


def with_language(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """(doc_id, lang_pred, score) of each row of ``docs``.

    The score is the language's probability if all were equally likely before.
    A text that is null or has no letter, and any text without trained trees,
    is ``und`` with score 0. Of equally good languages the first by name wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for part in texts(batch["text"]) if trees else ():
                bits = trees.bits(contexts(part))
                lengths = np.stack([part.sums_of(bits[:, k]) for k in range(len(trees.languages))], 1)
                best = lengths.argmin(1)
                share = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
                for row in np.flatnonzero(has_letter(part)):
                    names[part.first_row + row] = trees.languages[best[row]]
                    scores[part.first_row + row] = share[row]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    trees = grow_trees(labelled_texts(docs.where(~held_out), known, FIT_ROWS))
    return with_language(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
