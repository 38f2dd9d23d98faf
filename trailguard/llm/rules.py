"""Quality rules: counts that fail a text outright, and its share of content lines.

Each line of a text is content or boilerplate. A linear-chain conditional
random field weighs a few features of every line and how its label goes with
that of the line before; Viterbi decoding finds the best labels of all lines
together. A text stays if most of its words stand in content lines.

The weights are learned from texts labelled good or bad as a whole: their
lines, in runs of good and bad texts one after another, show both what the two
look like and how seldom they change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.llm.samples import labelled_texts
from trailguard.llm.text import BASE, IS_SPACE, Texts, mixed, ngram_hashes, texts
from trailguard.sources.tables import read_table

LEAST_WORDS = 50
#: Percent of the words that may stand in repeated three-word windows.
MOST_REPEATED = 50
CONTENT_SHARE = 0.5

FIT_ROWS = 300
FIT_STEPS = 300
CHAIN = 50

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_UPPER = np.array([65 <= b <= 90 for b in range(256)])
IS_MARK = np.array([b < 128 and not chr(b).isalnum() and not IS_SPACE[b] for b in range(256)])
IS_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
BEGINS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def by_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mixed(hashes + rows.astype(np.uint64) * BASE)


def line_features(part: Texts) -> dict[str, np.ndarray]:
    """Row, number of words, whether seen before, and features of every line with a word."""
    starts = np.unique(np.concatenate([part.offsets[:-1], np.flatnonzero(part.data == ord("\n")) + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    first = np.searchsorted(part.words[0], np.append(starts, len(part.data)))
    held = np.diff(first) > 0
    starts, ends, n_words = starts[held], ends[held], np.diff(first)[held]
    rows = np.searchsorted(part.offsets, starts, "right") - 1
    # A line's text ends before its line feed, which the next text's first line doesn't follow.
    closed = part.data[ends - 1] == ord("\n") if len(ends) else np.zeros(0, bool)
    keys = by_row(rows, part.range_hashes(starts, ends - closed))
    _, earliest = np.unique(keys, return_index=True)
    seen = np.ones(len(keys), bool)
    seen[earliest] = False

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[part.data]))
        return (total[ends] - total[starts]) / np.maximum(ends - starts, 1)

    words = part.word_hashes()
    same = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1]))) if len(words) else np.zeros(1)
    begin = first[:-1][held]
    stutter = (same[begin + n_words] - same[np.minimum(begin + 1, len(words))]) / n_words
    features = [
        np.ones(len(starts)),
        10 * share(IS_SYMBOL),
        5 * share(IS_UPPER),
        10 * share(IS_MARK),
        5 * share(IS_DIGIT),
        5 * stutter,
        np.log1p(n_words) / 3,
        seen.astype(float),
    ]
    return {"row": rows, "n_words": n_words, "seen": seen, "features": np.stack(features, 1)}


def fit_chain(samples: list[tuple[str, int]], steps: int = FIT_STEPS, seed: int = 1) -> dict[str, np.ndarray] | None:
    """Weights of the field by gradient ascent on the likelihood; None unless both labels occur."""
    if len({label for _, label in samples}) < 2:
        return None
    order = np.random.default_rng(seed).permutation(len(samples))
    (part,) = texts(pa.array([samples[i][0] for i in order], pa.large_string()), 1 << 62)
    lines = line_features(part)
    n = len(lines["row"]) // CHAIN * CHAIN or len(lines["row"])
    width = min(CHAIN, n)
    x = lines["features"][:n].reshape(-1, width, lines["features"].shape[1])
    y = np.array([samples[i][1] for i in order])[lines["row"][:n]].reshape(-1, width)
    weights, change = np.zeros(x.shape[2]), np.zeros((2, 2))
    seen_pairs = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    momentum = [np.zeros_like(weights), np.zeros_like(change)]
    for _ in range(steps):
        score = np.stack([np.zeros(y.shape), x @ weights], 2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, width):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
            s = width - 1 - t
            backward[:, s] = np.logaddexp.reduce(change + (score[:, s + 1] + backward[:, s + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        pairs = np.exp(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        # A weak pull to zero keeps the weights finite where the labels separate cleanly.
        steps_up = [np.einsum("st,stf->f", y - content, x) / n - 1e-3 * weights, (seen_pairs - pairs) / n - 1e-3 * change]
        momentum = [0.9 * m + g for m, g in zip(momentum, steps_up)]
        weights, change = weights + 0.5 * momentum[0], change + 0.5 * momentum[1]
    return {"weights": weights, "change": change}


def content_lines(scores: list[float], change: list[list[float]]) -> list[int]:
    """Viterbi decoding: the best label, 1 for content, of every line of one text."""
    junk, content, back = 0.0, scores[0], []
    for score in scores[1:]:
        to_junk = (junk + change[0][0], content + change[1][0])
        to_content = (junk + change[0][1], content + change[1][1])
        back.append((to_junk[1] > to_junk[0], to_content[1] >= to_content[0]))
        junk, content = max(to_junk), max(to_content) + score
    label = int(content >= junk)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return labels[::-1]


def text_counts(part: Texts, chain: dict[str, np.ndarray] | None) -> dict[str, np.ndarray]:
    """Every count of the rules, and the share of words in content lines, by text."""
    n, n_words = len(part), np.diff(part.first_word)
    lines, rows = line_features(part), part.word_row
    windows = ngram_hashes(part.word_hashes(), 3)
    inside = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.empty(0, np.int64)
    _, which, times = np.unique(by_row(rows[inside], windows[inside]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(rows), bool)
    for k in range(3):
        repeated[inside[times[which] > 1] + k] = True
    content = n_words.astype(float)
    if chain is not None:
        scores, change = (lines["features"] @ chain["weights"]).tolist(), chain["change"].tolist()
        edges = np.searchsorted(lines["row"], np.arange(n + 1))
        labels = [label for a, b in zip(edges, edges[1:]) if b > a for label in content_lines(scores[a:b], change)]
        content = np.bincount(lines["row"], lines["n_words"] * np.array(labels, float), n)
    return {
        "n_words": n_words,
        "word_chars": part.sums(BEGINS_CHARACTER[part.data] & ~IS_SPACE[part.data]),
        "n_symbols": part.sums(IS_SYMBOL[part.data]),
        "n_dup_lines": np.bincount(lines["row"][lines["seen"]], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "content_share": content / np.maximum(n_words, 1),
    }


def with_rules(docs: DataFrame, chain: dict[str, np.ndarray] | None) -> DataFrame:
    """(doc_id, counts, content_share, base_failed, kept) of each row of ``docs``.

    A null or empty text has no words and fails. Without learned weights all
    lines are content, so that the counts alone decide.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                found = text_counts(part, chain)
                ids = batch["doc_id"].slice(part.first_row, len(part))
                columns = [pa.array(found[c], pa.int64()) for c in counts]
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(found["content_share"])], names=["doc_id", *counts, "content_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"{c} long" for c in counts], "content_share double"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE))


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    return with_rules(docs, fit_chain(labelled_texts(docs, labels, FIT_ROWS)))
