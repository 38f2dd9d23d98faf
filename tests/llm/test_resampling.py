"""Importance resampling against a plain version that writes every feature out."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from trailguard.llm.resampling import draw_like, joined, texts, word_payloads

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def buckets(text):
    words = WORD.findall(lowered(text))
    runs = [words[k : k + n] for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return [crc32(" ".join(run).encode()) % 10_000 for run in runs]


def plain_draw(docs, target, percent):
    found = [(i, len(WORD.findall(lowered(t))), buckets(t)) for i, t in docs]
    in_docs, in_target = Counter(b for *_, own in found for b in own), Counter(b for t in target for b in buckets(t))
    s, t = in_docs.total(), in_target.total()
    rows = []
    for doc_id, n_words, own in found:
        weight = sum(math.floor(1000 * math.log((in_target[b] + 1) * (s + 10_000) / ((in_docs[b] + 1) * (t + 10_000)))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    ranks = dict(enumerate(fit[: len(fit) * percent // 100], 1))
    drawn = Counter((*r, n) for n, r in ranks.items())
    return drawn + (Counter((*r, None) for r in rows) - Counter((*r, None) for r in ranks.values()))


def test_draw_equals_the_plain_version(spark):
    pick = random.Random(8)
    names = ["".join(pick.choices("abcXYZ09é漢_-'", k=pick.randrange(1, 9))) for _ in range(300)]
    rows = [(k, pick.choice(" \n,").join(pick.choices(names, k=pick.randrange(90))), None, None) for k in range(800)]
    # Made-up odd rows: nulls, no words, repeated rows and ids, a very long word, a very long text.
    rows += [(-1, None, "x", 1), (-2, "", None, 1), (-3, "?! \0", None, 1), (None, "no id " * 30, None, 1)] + [(-4, "twice the same row " * 9, None, 1)] * 2
    rows += [(-5, f"{'long' * 100_000} a b {'long' * 100_000} c", None, 1), (-6, "so many words " * 200_000, None, 1)]
    target = [" ".join(pick.choices(names[:40], k=50)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=25)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == plain_draw([r[:2] for r in rows], target, 25)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows_and_no_target(spark, n):
    docs = spark.createDataFrame([(k, f"word{k} " * 25, None, None) for k in range(n)], SCHEMA)
    none = spark.createDataFrame([], "text string")
    assert Counter(map(tuple, draw_like(docs, none, percent=50).collect())) == plain_draw([(k, f"word{k} " * 25) for k in range(n)], [], 50)


def test_checksums_of_joined_strings():
    pick = random.Random(1)
    pairs = [(pick.randbytes(pick.randrange(40)), pick.randbytes(pick.choice([0, 1, 7, 300, 70_000]))) for _ in range(200)]
    first, second = (np.array([crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    assert joined(first, second, np.array([len(b) for _, b in pairs])).tolist() == [crc32(a + b) for a, b in pairs]


def test_payloads_come_in_the_order_of_the_words():
    texts_of = ["One two one", None, "--", "é" * 70 + " tWo"]
    (part,) = texts(pa.array(texts_of))
    crc, length, words = word_payloads(part)
    wanted = [w.encode() for t in texts_of for w in WORD.findall(lowered(t))]
    assert (crc.tolist(), length.tolist(), words.tolist()) == ([crc32(w) for w in wanted], [len(w) for w in wanted], [3, 0, 0, 2])
