"""Whole columns of text as numpy arrays.

The operators that run numpy inside Spark tasks share these helpers. A text
column is taken in slices of whole texts, so a task's memory follows the slice
size (or the longest single text), not the number of rows it is given.

A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32

# An odd base has an inverse modulo 2**64, so the hash of any byte range is a
# difference of two prefix sums.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9)

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _powers[int(base)] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(29))


@dataclass
class Texts:
    """Some whole texts: their bytes end to end, and where each starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; no word crosses from one text to the next."""
        if not len(self.data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        edge[1:-1] |= inside[1:] != inside[:-1]
        edges = np.flatnonzero(edge)
        starts = edges[:-1]
        held = inside[starts]
        return starts[held], edges[1:][held]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_row(self) -> np.ndarray:
        """The text, by position in this slice, that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    def word_hashes(self, table: np.ndarray = AS_IS) -> np.ndarray:
        """64-bit hash of every word, its bytes first replaced through ``table``."""
        return self.range_hashes(*self.words, table)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = AS_IS) -> np.ndarray:
        """64-bit hash of every byte range [start, end)."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        values = (table.astype(np.uint64) + np.uint64(1))[self.data]
        values *= powers(BASE, n)
        np.cumsum(values, out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, n + 1)[starts])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of one value per byte."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.offsets])

    def sums_of(self, values: np.ndarray) -> np.ndarray:
        """The same for fractions."""
        total = np.zeros(len(self.data) + 1)
        np.cumsum(values, out=total[1:], dtype=np.float64)
        return np.diff(total[self.offsets])

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def texts(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that start at each position; the last n-1 positions have none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    last = len(words) - n + 1
    total = words[:last].copy()
    for k in range(1, n):
        total = total * BASE + words[k : k + last]
    return mixed(total)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that don't cut a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last > 0 or held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
