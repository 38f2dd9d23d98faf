"""Text quality from a byte-level convolutional network in numpy.

Learned filters slide over the bytes of a whole document. Their responses are
max-pooled in overlapping chunks of 256 bytes, each chunk's pooled responses
pass through a hidden layer, and the strongest hidden responses of all chunks
combine into one probability that the text is good. The network sees nothing
but the bytes.

It is trained on the Spark driver from a bounded sample of labelled texts, and
is a few thousand numbers, which travel to the tasks with the scoring code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.llm.samples import labelled_texts
from trailguard.llm.text import Texts, texts
from trailguard.sources.tables import read_table

#: The fit takes about so many texts of each label.
FIT_ROWS = 600
EPOCHS = 12
GOOD = 0.7

EMBEDDING, WIDTH, STEP, FILTERS, HIDDEN = 8, 8, 2, 32, 16
BLOCK = 128  # a chunk is two adjacent blocks

Model = dict[str, np.ndarray]


def initial_model(seed: int = 1) -> Model:
    draw = np.random.default_rng(seed).normal
    return {
        "embedding": draw(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        "filters": draw(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "hidden": draw(0, FILTERS**-0.5, (FILTERS, HIDDEN)).astype(np.float32),
        "hidden_bias": np.full(HIDDEN, 0.1, np.float32),
        "out": draw(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
        "out_bias": np.zeros(1, np.float32),
    }


def blocks(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text padded with zeros to whole blocks, and each text's first block.

    At least one filter width of zeros ends a text, so no filter sees two texts.
    """
    lengths = np.diff(part.offsets)
    first = np.concatenate([[0], np.cumsum((lengths + WIDTH + BLOCK - 1) // BLOCK)])
    padded = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
    padded[np.arange(len(part.data)) + np.repeat(first[:-1] * BLOCK - part.offsets[:-1], lengths)] = part.data
    return padded, first


def windows(padded: np.ndarray, starts: np.ndarray | slice, model: Model) -> np.ndarray:
    """The embedded bytes under a filter at each start."""
    under = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[starts]
    return model["embedding"][under].reshape(len(under), -1)


def forward(part: Texts, model: Model) -> dict[str, np.ndarray]:
    """Every layer's output for some whole texts."""
    padded, first = blocks(part)
    n, per_block = int(first[-1]), BLOCK // STEP
    best = np.empty((n, FILTERS), np.float32)
    at = np.empty((n, FILTERS), np.int64)
    last = np.zeros(n, bool)
    last[first[1:] - 1] = True
    for begin in range(0, n, 256):
        end = min(n, begin + 256)
        under = windows(padded, slice(begin * BLOCK, end * BLOCK, STEP), model)
        seen = (under @ model["filters"]).reshape(end - begin, per_block, FILTERS)
        # The last starts of a text's last block lie in its padding and reach into the next text.
        seen[last[begin:end], -(WIDTH // STEP) :] = -np.inf
        best[begin:end] = seen.max(1)
        if "fit" in model:
            at[begin:end] = seen.argmax(1) * STEP + np.arange(begin, end)[:, None] * BLOCK
    following = np.where(last, np.arange(n), np.arange(n) + 1)
    chunk = np.maximum(best, best[following]) + model["filter_bias"]
    hidden = np.maximum(chunk, 0) @ model["hidden"] + model["hidden_bias"]
    pooled = np.maximum.reduceat(hidden, first[:-1])
    logit = np.maximum(pooled, 0) @ model["out"] + model["out_bias"]
    return {
        "padded": padded,
        "first": first,
        "at": np.where(best >= best[following], at, at[following]),
        "chunk": chunk,
        "hidden": hidden,
        "pooled": pooled,
        "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30))),
    }


def gradients(part: Texts, labels: np.ndarray, model: Model) -> Model:
    """Gradients of the mean log loss. Only the windows that won a pooling get any."""
    out = forward(part, model)
    error = ((out["score"] - labels) / len(labels)).astype(np.float32)
    active = np.maximum(out["pooled"], 0)
    to_hidden = error[:, None] * model["out"] * (out["pooled"] > 0)
    winners = np.stack([out["first"][i] + out["hidden"][out["first"][i] : out["first"][i + 1]].argmax(0) for i in range(len(labels))])
    rows, units = winners.ravel(), np.tile(np.arange(HIDDEN), len(labels))
    chunk = out["chunk"][rows]
    back = to_hidden.ravel()
    to_chunk = back[:, None] * model["hidden"][:, units].T * (chunk > 0)
    hidden = np.zeros_like(model["hidden"])
    np.add.at(hidden.T, units, back[:, None] * np.maximum(chunk, 0))
    starts = out["at"][rows]
    under = np.lib.stride_tricks.sliding_window_view(out["padded"], WIDTH)[starts.ravel()]
    seen = model["embedding"][under].reshape(*starts.shape, -1)
    to_embedding = (to_chunk[..., None] * model["filters"].T[None]).reshape(-1, EMBEDDING)
    codes = under.ravel()
    embedding = np.stack([np.bincount(codes, to_embedding[:, k], 256) for k in range(EMBEDDING)], 1)
    return {
        "embedding": embedding,
        "filters": np.einsum("rf,rfw->wf", to_chunk, seen),
        "filter_bias": to_chunk.sum(0),
        "hidden": hidden,
        "hidden_bias": to_hidden.sum(0),
        "out": error @ active,
        "out_bias": error.sum(keepdims=True),
    }


def fit(samples: list[str], labels: list[int], epochs: int = EPOCHS, batch: int = 24, rate: float = 0.004, seed: int = 1) -> Model | None:
    """A network trained with Adam; None unless both labels occur.

    Good texts of a few words are rare among the labels and pool as little as
    repetitive ones, so half of the good texts also lend a short piece.
    """
    if len(set(labels)) < 2:
        return None
    cut = np.random.default_rng(seed)
    pieces = [t[(at := int(cut.integers(0, len(t)))) : at + int(cut.integers(10, 160))] for t, label in zip(samples[::2], labels[::2]) if label and t]
    samples, labels = [*samples, *pieces], [*labels, *[1] * len(pieces)]
    model = initial_model(seed) | {"fit": np.ones(1)}
    names = [k for k in model if k != "fit"]
    mean, square = ({k: np.zeros_like(model[k]) for k in names} for _ in range(2))
    order, step = np.random.default_rng(seed), 0
    targets = np.array(labels, np.float32)
    for _ in range(epochs):
        shuffled = order.permutation(len(samples))
        for begin in range(0, len(shuffled), batch):
            picked = shuffled[begin : begin + batch]
            (part,) = texts(pa.array([samples[i] for i in picked], pa.large_string()), 1 << 62)
            found, step = gradients(part, targets[picked], model), step + 1
            for k in names:
                mean[k] += 0.1 * (found[k] - mean[k])
                square[k] += 0.01 * (found[k] ** 2 - square[k])
                scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                model[k] = (model[k] - rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return {k: model[k] for k in names}


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model | None:
    """Fit the network to about ``rows`` labelled texts of each label."""
    sample = labelled_texts(docs, labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label")), rows)
    return fit([text for text, _ in sample], [label for _, label in sample])


def with_quality(docs: DataFrame, model: Model | None, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    A null text scores as an empty one. Without a model every text scores 1.
    A column that already has the score's name is replaced.
    """
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.ones(len(batch))
            if model is not None:
                for part in texts(batch["text"]):
                    scores[part.first_row : part.first_row + len(part)] = forward(part, model)["score"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document, the network learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return with_quality(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
