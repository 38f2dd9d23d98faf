"""Each text operator against a plain version, on made-up rows that include odd ones."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trailguard.llm import chat, decontamination, duplicates, language, mixing, pii, quality, rules, scoring, tokens
from trailguard.llm.samples import labelled_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string"


def prose(seed, n, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


LONG = prose(0, 30_000)
ODD = [
    (1, prose(1, 80), "a", "x"),
    (2, prose(1, 80), "b", None),
    (3, prose(1, 78) + " other end", None, "x"),
    (4, None, "a", "x"),
    (5, "", "a", "x"),
    (6, " \t\n", None, "x"),
    (7, "two words", "b", "x"),
    (7, "two words", "b", "x"),
    (8, LONG, "a", "x"),
    (None, "no id here", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    pick, rows = random.Random(5), []
    for group in range(12):
        words = prose(group, 60).split()
        for _ in range(12):
            own = list(words)
            for _ in range(pick.choice([0, 1, 2, 3])):
                own[pick.randrange(60)] = "edited"
            rows.append((len(rows), " ".join(own), None, None))
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {r[0]: (len(sets[r[0]]), group[r[0]]) for r in rows}
    odd = Counter((r.doc_id, r.component_id) for r in duplicates.near_duplicates(docs).collect())
    assert odd == Counter({(1, 1): 1, (2, 1): 1, (3, 1): 1, (4, 4): 1, (5, 5): 1, (6, 6): 1, (7, 7): 2, (8, 8): 1, (None, None): 1})
    assert duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_without_ids_or_with_reused_ones(spark):
    # Made-up chain: each text is near the next one only, and the middle one has no id.
    words = prose(1, 100).split()
    chain = [" ".join(words[k : k + 80]) for k in (0, 8, 16)]
    alone, nobody = prose(2, 90), prose(3, 90)
    rows = [(1, chain[0], "s", None), (None, chain[1], "s", None), (3, chain[2], "s", None), (3, alone, "s", None), (9, alone + " end", "s", None)]
    rows += [(None, nobody, "s", None)] * 3 + [(None, None, "s", None)] * 2 + [(5, "unique text", "s", None), (3, "also unique", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in duplicates.near_duplicates(docs).where("n_shingles > 1").collect()}
    assert groups == {(1, 76): 1, (None, 76): 1, (3, 76): 1, (3, 86): 3, (9, 87): 3, (None, 86): None}
    kept = Counter((r.doc_id, r.text) for r in duplicates.without_near_duplicates(docs).collect())
    assert kept == Counter([(1, chain[0]), (3, alone), (None, nobody), (None, None), (None, None), (5, "unique text"), (3, "also unique")])


def test_quality_network_learns_and_scores_any_text(docs, empty):
    good, bad = [prose(k, 60) for k in range(60)], [prose(k, 60).replace(" ", "&&& ") for k in range(60)]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scored = {r.doc_id: r.quality_score for r in quality.with_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and scored[1] > 0.7 and scored[4] == scored[5]
    held = [quality.forward(next(quality.texts(quality.pa.array([t]))), model)["score"][0] for t in good[40:] + bad[40:]]
    assert np.mean((np.array(held) > 0.5) == ([True] * 20 + [False] * 20)) > 0.95
    assert quality.with_quality(docs, None, "score").where("score = 1").count() == len(ODD)
    assert quality.with_quality(empty, model).count() == 0


def test_rules_count_as_written(docs, empty):
    for r in rules.with_rules(docs, None).collect():
        text = next(t or "" for i, t, *_ in ODD if i == r.doc_id)
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.kept == (len(words) >= 50)
    assert rules.with_rules(empty, None).count() == 0


def test_viterbi_finds_the_best_labels():
    scores, change = [1.0, -0.4, 2.0, -3.0, -1.0], [[0.5, -0.5], [-0.7, 0.6]]

    def total(labels):
        return sum(s for s, y in zip(scores, labels) if y) + sum(change[a][b] for a, b in zip(labels, labels[1:]))

    best = max(([k >> i & 1 for i in range(5)] for k in range(32)), key=total)
    assert rules.content_lines(scores, change) == best


def test_chat_reads_back(spark):
    # Made-up turns, some of which look like control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|x <\\\\s>"), (2, 0, "a\nb\\n", "é"), (2, 1, None, None), (None, 0, "assistant", "z")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert all(r.text.count("<|im_start|>") == r.text.count("<|im_end|>") for r in formatted.collect())
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_conversation_of_any_length_is_one_row(spark):
    turns = spark.range(60_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('turn ', id) AS text")
    formatted = chat.format_conversations(turns)
    assert formatted.count() == 1
    (found,) = chat.read_back(formatted).collect()
    said = "".join(f"{('user', 'assistant')[k % 2]}\nturn {k}\n" for k in range(60_000))
    assert (found.n_turns, found.turns_sha256) == (60_000, hashlib.sha256(said.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(turns.where("turn < 0"))).count() == 0


def test_labelled_samples_hold_whole_texts_of_every_label(spark):
    rows = [(k, f"{k} " + "long " * 30_000 if k % 100 == 0 else str(k), "rare" if k % 100 == 0 else "common") for k in range(4000)]
    rows += [(-1, None, "common"), (-2, "no label", None), (None, "no id", "common")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = labelled_texts(docs, docs.select("doc_id", "label"), 200)
    texts_of = {label: sorted(t for t, own in found if own == label) for label in ("rare", "common")}
    assert texts_of["rare"] == sorted(t for _, t, label in rows if label == "rare")
    assert 130 < len(texts_of["common"]) < 270 and len(found) == sum(map(len, texts_of.values()))
    assert labelled_texts(docs, docs.select("doc_id", "label").where("doc_id > 5000"), 200) == []


def test_personal_data_and_disclosing_words_are_masked(spark, docs):
    # Made-up addresses and numbers. The word zorro stands only beside one address.
    rows = [(k, f"{prose(k, 30)} zorro ann@site.example {prose(k + 100, 30)}", None, None) for k in range(5)]
    rows += [(k, prose(k, 40), None, None) for k in range(5, 60)]
    rows += [(60, "call +1 (555) 010-9999 or 4111 1111 1111 1111, not 4111 1111 1111 1112 or 300.1.1.1 but 10.0.0.1", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(frame).collect()}
    assert len(masked) == len(rows)
    assert all("ann@" not in masked[k] and "zorro" not in masked[k] and "[EMAIL]" in masked[k] for k in range(5))
    assert all(masked[k] == rows[k][1] for k in range(5, 60))
    assert masked[60] == "call [PHONE] or [CARD], not 4111 1111 1111 1112 or 300.1.1.1 but [IP]"
    unchanged = Counter((r.doc_id, r.text) for r in pii.mask_personal_data(docs).collect())
    assert unchanged == Counter((r[0], r[1]) for r in ODD)


def test_words_disclose_a_value_of_one_document(spark):
    # A made-up name and address, both in one document only, among words that all documents share.
    rows = [(k, "the letter was sent to everyone at home", None, None) for k in range(400)]
    rows += [(400, "the letter was sent to Zorro at zz@site.example", None, None)]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[400] == "the letter was sent to [TERM] at [EMAIL]"
    assert all(masked[k] == rows[k][1] for k in range(400))


def test_disclosing_words_are_masked_in_the_whole_document(spark):
    # A made-up name and address. The name never stands near the address.
    far = "the letter was sent to everyone at home " * 5
    rows = [(k, far, None, None) for k in range(400)] + [(400, f"Zorro: {far}zz@site.example, yy@site.example {far}ZORRO", None, None)]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[400] == f"[TERM]: {far}[EMAIL], [EMAIL] {far}[TERM]"
    assert all(masked[k] == far for k in range(400))


def test_mixing_meets_targets_and_repeats_itself(spark, docs, empty):
    rows = [(k, prose(k, 20), f"s{k % 3}", None) for k in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted((r.doc_id, r.mix.copies) for r in mixing.mix_sources(f).collect()) for f in (frame, frame.repartition(7)))
    assert first == again
    for r in mixing.mix_sources(frame).groupBy("source").agg({"mix.target": "max", "mix.copies": "sum"}).collect():
        assert r["sum(mix.copies AS copies)"] * 20 == pytest.approx(r["max(mix.target AS target)"], rel=0.1)
    targets = {r.source: r.mix for r in mixing.mix_sources(docs).collect()}
    sizes = {s: sum(len(WORDS.findall(t or "")) for _, t, o, _ in ODD if o == s) for s in ("a", "b", "c", None)}
    assert {s: m.source_size for s, m in targets.items()} == sizes
    assert all(m.target <= 3 * sizes[s] + 1e-6 for s, m in targets.items())
    assert mixing.repeat_documents(empty).count() == 0


def test_repeated_documents_keep_columns_of_any_name(spark):
    rows = [(k, "some words here", f"s{k % 2}", k, {"copies": k}) for k in range(200)]
    mixed = mixing.repeat_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, copy long, mix map<string,long>"))
    assert mixed.columns == ["doc_id", "text", "source", "copy", "mix"]
    assert all(r.copy == r.doc_id == r.mix["copies"] for r in mixed.collect())


def test_items_are_found_exact_and_edited(spark, docs, empty):
    item = prose(900, 30).split()
    edited = [*item[:10], "new", *item[11:20], *item[21:]]
    rows = [(1, f"{prose(1, 50)} {' '.join(item)} {prose(2, 50)}", None, None), (2, " ".join(edited).upper(), None, None), (3, prose(3, 200), None, None)]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "?!")], "item_id long, text string")
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.leaked_items(frame, items).collect()}
    assert found.keys() == {(1, 5), (2, 5)} and found[1, 5] == 1 and 0.8 < found[2, 5] < 1
    assert [r.doc_id for r in decontamination.without_leaks(frame, items).collect()] == [3]
    assert decontamination.without_leaks(docs, items).count() == len(ODD)
    assert decontamination.leaked_items(empty, items).count() == 0


def test_scores_by_single_words_are_exact(spark, docs, empty):
    found = scoring.text_scores(docs, scoring.F.lit(True), scoring.F.expr("doc_id % 2 = 0 AND doc_id IS NOT NULL"))
    words = [WORDS.findall((t or "").lower()) + ["\n"] for _, t, *_ in ODD]
    counts = Counter(w for own in words for w in own)
    total = sum(counts.values())
    want = sorted(round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own), 6) for own in words)
    rows = found.collect()
    assert sorted(round(r.base_score, 6) for r in rows) == want
    assert all(r.train_tokens == total and math.isfinite(r.score) and r.score < 0 for r in rows)
    assert scoring.text_scores(empty, scoring.F.lit(True), scoring.F.lit(False)).count() == 0


def test_scores_know_rare_word_pairs(spark):
    # 1,500 words, each always followed by the same one, so that no word is frequent.
    names = [f"w{k}" for k in range(3000)]
    pairs = [names[k : k + 2] for k in range(0, 3000, 2)]
    rows = [(k, " ".join(w for p in random.Random(k).sample(pairs, 300) for w in p), None, None) for k in range(60)]
    rows += [(60, " ".join(w for p in pairs[:50] for w in p), None, None), (61, " ".join(w for p in pairs[:50] for w in reversed(p)), None, None)]
    found = scoring.text_scores(spark.createDataFrame(rows, SCHEMA), scoring.F.expr("doc_id < 60"), scoring.F.expr("doc_id % 4 = 0"))
    scores = {r.doc_id: r for r in found.where("doc_id >= 60").collect()}
    assert scores[60].base_score == pytest.approx(scores[61].base_score)
    assert scores[60].score > scores[61].score + 50 * 2


def test_pieces_equal_greedy_matching():
    pieces = {"▁", "▁a", "a", "b", "ab", "abc", "bcd", "cde", "▁abcde", "d", "e", "xyz"}
    counter, pick = tokens.PieceCounter(pieces), random.Random(3)

    def greedy(word):
        count = at = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
            count += 1 if end else len(word[at].encode())
            at = end or at + 1
        return count

    for _ in range(3000):
        word = "▁" + "".join(pick.choices("abcdexyzé", k=pick.randint(0, 12)))
        assert counter.count(word) == greedy(word)


def test_language_of_held_out_texts(docs, empty):
    alphabets = {"one": "abcdef", "two": "defghi"}
    trees = language.grow_trees([(prose(k, 60, a), name) for name, a in alphabets.items() for k in range(20)])
    part = next(language.texts(language.pa.array([prose(k, 12, a) for a in alphabets.values() for k in range(50, 70)])))
    bits = trees.bits(language.contexts(part))
    lengths = np.stack([part.sums_of(bits[:, k]) for k in (0, 1)], 1)
    assert (lengths.argmin(1) == [0] * 20 + [1] * 20).mean() > 0.95
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.with_language(docs, trees).collect()}
    assert found[4] == found[5] == found[6] == ("und", 0.0) and found[1][0] in alphabets
    assert language.with_language(empty, trees).count() == 0
