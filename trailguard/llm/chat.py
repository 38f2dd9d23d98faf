"""Format conversations as training text with a loss mask.

Each turn becomes ``<|im_start|>role``, a line feed, its text and
``<|im_end|>``. The texts of a batch are assembled at once: segment lengths
give every segment's place in one output buffer, into which headers and contents
are copied, all of a kind together.

A text may itself hold control strings of this or other common templates. They
get a backslash after their first character, and strings that already look so
get one more, which makes the change reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailguard.llm.text import texts, whole_groups

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
CONTROL = r"([<\[])(\\*)(\||/?INST\]|/?s>)"
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?INST\]|/?s>)")
LEARNED = "assistant"

FORMATTED = "text string, loss array<struct<start:int,end:int>>"


def escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(column: pa.Array) -> pa.Array:
    """A role stands on one line, so a line feed in it is written as a backslash and n."""
    slashed = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), "\\", "\\\\")
    return escape(pc.replace_substring(slashed, "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, contents: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """Bytes of all turns end to end, where each turn starts, and where its content starts and ends."""
    (role,), (content,) = ([*texts(column, 1 << 62)] for column in (roles, contents))
    start, feed, end = (np.frombuffer(s.encode(), np.uint8) for s in (START, "\n", END))
    n = len(roles)
    lengths = np.stack([np.full(n, len(start)), np.diff(role.offsets), np.full(n, 1), np.diff(content.offsets), np.full(n, len(end))], 1)
    places = np.append(0, np.cumsum(lengths))
    buffer = pa.allocate_buffer(int(places[-1]))
    out, segment = np.frombuffer(buffer, np.uint8), np.repeat(np.tile(np.arange(5, dtype=np.uint8), n), lengths.ravel())
    for k, data in enumerate((np.tile(start, n), role.data, np.tile(feed, n), content.data, np.tile(end, n))):
        out[segment == k] = data
    own = places[:-1].reshape(n, 5)
    return buffer, np.append(own[:, 0], places[-1]), np.stack([own[:, 3], own[:, 4]], 1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, text, loss) of every conversation in ``turns`` (conv_id, turn, role, text).

    ``loss`` lists where the assistant's words are, in characters of ``text``.
    A null text or role is empty, and rows without conv_id are one
    conversation. Turns with the same number go by role, then text, and
    repeated turns stay. However long, a conversation is one row.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            buffer, starts, contents = assemble(*[escaped.combine_chunks() for escaped in (escape_role(table["role"]), escape(table["text"]))])
            group = table["group"].to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            characters = np.append(0, np.cumsum(np.frombuffer(buffer, np.uint8) & 0xC0 != 0x80))
            offsets = starts[edges]
            learned = pc.equal(table["role"], LEARNED).fill_null(False).to_numpy()
            spans = characters[contents] - np.repeat(characters[offsets[:-1]], np.diff(edges))[:, None]
            loss = [
                [{"start": a, "end": b} for a, b in spans[begin:end][learned[begin:end]].tolist()] for begin, end in zip(edges, edges[1:])
            ]
            text = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), buffer])
            ids = table["conv_id"].combine_chunks().take(pa.array(edges[:-1]))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([ids, text.cast(pa.string()), pa.array(loss, spans_type)], names=["conv_id", "text", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(F.xxhash64("conv_id").alias("group"), "conv_id", "turn", "role", "text")
    ordered = rows.repartition("group").sortWithinPartitions("group", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(form, f"conv_id {kind}, {FORMATTED}")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say: digests of all turns and of the text under the loss mask."""
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, loss in zip(batch["text"].to_pylist(), batch["loss"].to_pylist()):
                turns = TURN.findall(text)
                said = "".join(f"{unescape_role(role)}\n{unescape(content)}\n" for role, content in turns)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                found.append((len(turns), digests[0], len(learned), digests[1], len(text)))
            columns = [list(x) for x in zip(*found)] or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, columns, kinds)], names=fields)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
