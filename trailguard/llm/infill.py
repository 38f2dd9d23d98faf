"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two drawn places into prefix, middle and suffix, and written
with the middle last, behind markers. It is only ever cut between units: a word
with the white space before it, or white space at the very end of the text.

Cuts are found eight bytes at a time. The UTF-8 bytes are viewed as 64-bit
words, and arithmetic on a whole word marks the bytes that end a unit. Counting
the marks of each word tells which one holds the k-th unit's end, and clearing
marks from below finds the byte in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.llm.text import Texts, texts
from trailguard.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and of those, percent whose suffix comes first.
RATE, SUFFIX_FIRST = 50, 80
SEED = 42

REARRANGED = "struct<text:string,form:string,n_units:bigint,prefix_chars:bigint,middle_chars:bigint>"

EACH, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
BYTE = np.uint64(8)


def above(low: np.ndarray, limit: int) -> np.ndarray:
    """High bits of the bytes that exceed ``limit``; the bytes themselves have no high bit."""
    return low + EACH * np.uint64(127 - limit)


class Units:
    """Where the units of some texts end: one mark, the high bit, for each last byte."""

    def __init__(self, part: Texts):
        data = np.zeros(len(part.data) // 8 * 8 + 8, np.uint8)
        data[: len(part.data)] = part.data
        words = data.view("<u8")
        low = words & ~HIGH
        space = (above(low, 0x08) & ~above(low, 0x0D)) | (above(low, 0x1F) & ~above(low, 0x20))
        space &= ~words & HIGH
        before_space = (space >> BYTE) | (np.append(space[1:], np.uint64(0)) << np.uint64(56))
        last = np.zeros(len(data), np.uint8)
        last[part.offsets[1:][np.diff(part.offsets) > 0] - 1] = 0x80
        self.ends = (~space & HIGH & before_space) | last.view("<u8")
        self.so_far = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))
        self.offsets = part.offsets
        self.first = self.rank(part.offsets)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of units that end before each byte position."""
        below = (np.uint64(1) << (at % 8).astype(np.uint64) * BYTE) - np.uint64(1)
        return self.so_far[at // 8] + np.bitwise_count(self.ends[at // 8] & below)

    def cut(self, n: np.ndarray) -> np.ndarray:
        """The place in each text, in bytes, behind its first ``n`` units."""
        wanted = self.first[:-1] + n
        word = np.searchsorted(self.so_far, wanted) - 1
        marks = self.ends[word]
        skipped = wanted - self.so_far[word] - 1
        for k in range(7):
            marks = np.where(skipped > k, marks & (marks - np.uint64(1)), marks)
        lowest = np.bitwise_count((marks & -marks) - np.uint64(1)) // 8
        return np.where(n > 0, word * 8 + lowest + 1 - self.offsets[:-1], 0)


def rearranged(text: bytes, begin: int, end: int, suffix_first: bool) -> dict[str, object]:
    prefix, middle, suffix = text[:begin].decode(), text[begin:end].decode(), text[end:].decode()
    front = SUFFIX + suffix + PREFIX + prefix if suffix_first else PREFIX + prefix + SUFFIX + suffix
    form = "spm" if suffix_first else "psm"
    return {"text": front + MIDDLE + middle, "form": form, "prefix_chars": len(prefix), "middle_chars": len(middle)}


def with_middle_last(docs: DataFrame, column: str = "infill", seed: int = SEED) -> DataFrame:
    """``docs`` with a struct ``column``: text, form, n_units, prefix_chars, middle_chars.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for a text left as it is. Those are the texts not drawn, empty or
    null ones, and texts that hold a marker already; they have no prefix_chars
    and middle_chars. The draw depends on the seed and doc_id alone, so rows
    that repeat an id are cut by the same numbers, as are all rows without one.
    A column that already has the struct's name is replaced.
    """
    docs = docs.drop(column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                rows = batch.slice(part.first_row, len(part))
                draws = np.array([[int(d[k : k + 8], 16) for k in (0, 8, 16, 24)] for d in rows[column].to_pylist()])
                units = Units(part)
                n = np.diff(units.first)
                begin, end = np.sort(draws[:, :2] % (n[:, None] + 1), 1).T
                found = []
                for row, a, b in zip(range(len(part)), units.cut(begin).tolist(), units.cut(end).tolist()):
                    text = part.text(row)
                    marked = any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE))
                    if not text or marked or draws[row, 2] % 100 >= RATE:
                        own = {"text": text.decode(), "form": "plain"}
                    else:
                        own = rearranged(text, a, b, bool(draws[row, 3] % 100 < SUFFIX_FIRST))
                    found.append(own | {"n_units": int(n[row])})
                columns = [*[rows[k] for k in range(rows.num_columns - 1)], pa.array(found, struct)]
                yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names)

    kind = T.StructType.fromDDL(f"x {REARRANGED}")
    struct = pa.struct([(f.name, pa.string() if f.dataType == T.StringType() else pa.int64()) for f in kind[0].dataType])
    return docs.withColumn(column, digest).mapInArrow(rearrange, T.StructType([*docs.schema.fields, T.StructField(column, kind[0].dataType)]))


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``with_middle_last``."""
    piece = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(piece[1], piece[3], piece[2]))
        .when(form == "spm", F.concat(piece[2], piece[3], piece[1]))
        .otherwise(text)
    )


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of the rearranged and the restored text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_middle_last(docs).select(
        "doc_id",
        F.col("infill.n_units").alias("n"),
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2("infill.text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("infill.text"), F.col("infill.form")), 256).alias("restored_sha256"),
    )
