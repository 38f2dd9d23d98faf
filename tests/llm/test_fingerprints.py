"""Fingerprints and their groups against a plain version that compares all pairs."""

import random
import re
from collections import Counter

from xxhash import xxh64_intdigest

from trailguard.llm.fingerprints import fingerprint, fingerprint_links, similar_fingerprints
from trailguard.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fingerprint string, least long"


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    group = {v: v for v in values}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {v: new if g == old else g for v, g in group.items()}
    return group


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    pick, rows = random.Random(2), []
    for k in range(40):
        words = ["".join(pick.choices("abcÉ漢\xa0D", k=pick.randint(1, 6))) for _ in range(pick.choice([1, 2, 3, 40, 200]))]
        for _ in range(6):
            own = list(words)
            own[pick.randrange(len(own))] = pick.choice([own[0], "edited"])
            rows.append((len(rows) + 5, pick.choice([" ", "\n "]).join(own), None, None))
    # Made-up odd rows: no words, null ids, a repeated id with two texts, a very long text.
    rows += [(900, None, "x", 1), (901, " \t", None, 1), (902, "", None, 1), (None, rows[0][1], None, 1), (None, "nobody else", None, 1)]
    rows += [(7, "another text", None, 1), (903, "very long text indeed " * 100_000, None, 1)]
    own = [plain_fingerprint(r[1]) for r in rows]
    groups = plain_groups(own)
    least = {g: min((r[0] for r, v in zip(rows, own) if groups[v] == g and r[0] is not None), default=None) for g in groups.values()}
    found = similar_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(4))
    wanted = Counter((r[0], v, least[groups[v]]) for r, v in zip(rows, own))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found.collect()) == wanted
    assert 40 < len(set(least.values())) < len(set(own))
    assert similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_reach_over_two_bits_and_chains_but_not_over_three(spark):
    pick = random.Random(9)
    values = {pick.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(4):
            value ^= sum(1 << k for k in pick.sample(range(64), pick.choice([1, 2, 3])))
            values.add(value)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    components = {r.node: r.component for r in connected_components(fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))).collect()}
    found = {v % 2**64: components.get(v, v) for (v,) in signed}
    groups = plain_groups(values)
    assert len({(groups[v], found[v]) for v in values}) == len(set(groups.values())) == len(set(found.values()))


def test_majority_of_each_bit():
    text = "One two THREE four one two three"
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)
