"""Test items in documents against a plain Smith-Waterman alignment, on made-up texts."""

import random
import re

import numpy as np
import pytest

from trailguard.llm.decontamination import alignment_scores, leaked_items, without_leaks

VOCABULARY = ["".join(random.Random(k).choices("abcdefghij", k=5)) for k in range(3000)]


def prose(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def edited(words, seed, every):
    """The words with about one in ``every`` replaced, dropped or followed by another."""
    pick = random.Random(seed)
    out = []
    for word in words:
        change = pick.choice("rda") if pick.random() < 1 / every else ""
        out += {"": [word], "r": ["other"], "d": [], "a": [word, "more"]}[change]
    return out


def plain_score(item, passage):
    row, best = [0] * (len(passage) + 1), 0
    for word in item:
        above, row = row, [0]
        for k, other in enumerate(passage):
            row.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        best = max(best, *row)
    return best


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())


def test_alignment_is_smith_waterman():
    pick = np.random.default_rng(1)
    items, passages = pick.integers(0, 4, (50, 9)), pick.integers(0, 4, (50, 20))
    assert alignment_scores(items, passages).tolist() == [plain_score(*pair) for pair in zip(items.tolist(), passages.tolist())]


@pytest.fixture(scope="module")
def tables(spark):
    items = {k: prose(k, 12 + 9 * k) for k in range(6)}
    texts = [[*prose(100 + k, 70), *edited(items[k % 6], k, 3 + k % 9), *prose(200 + k, 40)] for k in range(40)]
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    rows += [(50, ", ".join(w for k in items for w in items[k]).upper()), (None, " ".join(items[2])), (51, None), (51, ""), (52, " ".join(prose(9, 20_000) + items[3]))]
    rows += [(60 + k % 3, " ".join(items[1])) for k in range(300)]
    tests = [(k, " ".join(words)) for k, words in items.items()] + [(2, " ".join(items[2])), (8, "Unheard-of!"), (9, None), (10, "?!"), (None, "lone words")]
    rows += [(70, "nothing unheard of here"), (71, "what lone words")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(7), spark.createDataFrame(tests, "item_id long, text string")


def test_items_found_are_those_that_align(tables):
    docs, benchmark = tables
    items = {(r.item_id, r.text) for r in benchmark.collect() if plain_words(r.text)}
    want = []
    for doc_id, text in docs.collect():
        words = plain_words(text)
        for item_id, item in items:
            item = plain_words(item)
            # Texts that share no word with the item need no alignment.
            score = plain_score(item, words) / (2 * len(item)) if len(words) < 500 or item_id == 3 else 0
            if score >= 0.5:
                want.append((str(doc_id), str(item_id), score))
    found = leaked_items(docs, benchmark).collect()
    assert sorted((str(r.doc_id), str(r.item_id), r.similarity) for r in found) == sorted(want)
    assert 300 < len(want) and any(score < 0.7 for *_, score in want)


def test_documents_without_items_keep_all_columns(spark, tables):
    docs, benchmark = tables
    wide = docs.selectExpr("*", "1 AS key", "2 AS item", "text AS `a.b`", "doc_id AS places")
    leaked = {r.doc_id for r in leaked_items(docs, benchmark).collect()}
    kept = without_leaks(wide, benchmark)
    assert kept.schema == wide.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in wide.collect() if r.doc_id not in leaked)
    assert without_leaks(docs, benchmark.limit(0)).count() == docs.count()
    assert leaked_items(docs.limit(0), benchmark).count() == 0
