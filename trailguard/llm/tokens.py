"""Token counts of texts under a word-piece vocabulary, without making the pieces.

A word is cut greedily into the longest pieces of the vocabulary. A trie of
the pieces with failure links does that in one pass over the characters: where
no piece goes on, the link leads to the place in the trie that the rest of what
was read has, and a number worked out beforehand says how many pieces that
finishes.

Characters that no piece begins with cost one token per byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from trailguard.llm.text import texts
from trailguard.sources.tables import read_table

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: A task remembers the lengths of so many words.
REMEMBERED = 500_000


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a vocabulary file, without control, unknown and single-byte tokens."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """The trie: ``follow`` by node and character, ``link`` and ``finished`` by node."""

    def __init__(self, pieces: Iterable[str]):
        self.follow: list[dict[str, int]] = [{}]
        cost = {0: 0}
        for piece in pieces:
            node = 0
            for character in piece:
                if character not in self.follow[node]:
                    self.follow[node][character] = len(self.follow)
                    self.follow.append({})
                node = self.follow[node][character]
            cost[node] = 1
        for character, node in self.follow[0].items():
            cost.setdefault(node, len(character.encode()))
        self.link, self.finished = [0] * len(self.follow), [0] * len(self.follow)
        level = [0]
        while level:
            below = []
            for parent in level:
                for character, node in self.follow[parent].items():
                    below.append(node)
                    if node in cost:
                        self.finished[node] = cost[node]
                    else:
                        place, done = self.link[parent], self.finished[parent]
                        while place and character not in self.follow[place]:
                            done += self.finished[place]
                            place = self.link[place]
                        if character in self.follow[place]:
                            self.link[node], self.finished[node] = self.follow[place][character], done
                        else:
                            self.link[node], self.finished[node] = 0, done + len(character.encode())
            level = below

    def count(self, word: str) -> int:
        """Number of pieces of one word."""
        node = total = 0
        for character in word:
            while node and character not in self.follow[node]:
                total += self.finished[node]
                node = self.link[node]
            if character in self.follow[node]:
                node = self.follow[node][character]
            else:
                total += len(character.encode())
        while node:
            total += self.finished[node]
            node = self.link[node]
        return total


class WordLengths(dict):
    """Number of pieces of each word met so far."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.counter.count(WORD_START + word.decode())
        return found


def with_token_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """(doc_id, n_words, n_tokens) of each row of ``docs``; a null or empty text has none of either."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(counter)
        for batch in batches:
            words, tokens = np.zeros((2, len(batch)), np.int64)
            for part in texts(batch["text"]):
                for row in range(len(part)):
                    found = part.text(row).split()
                    words[part.first_row + row] = len(found)
                    tokens[part.first_row + row] = sum(map(lengths.__getitem__, found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(tokens)], names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, under the vocabulary file or that in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_counts(read_table(spark, tables_dir, "documents"), PieceCounter(vocabulary_pieces(path)))
