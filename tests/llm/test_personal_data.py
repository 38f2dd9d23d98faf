"""Personal data against plain versions of the patterns and of the disclosure of words, on made-up texts."""

import hashlib
import random
import re
import time

import pytest

from trailguard.llm import pii

SCHEMA = "doc_id long, text string, key string, masked int"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    figures = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(figures)) % 10 == 0


def n_digits(value):
    return sum(c.isdigit() for c in value)


PLAIN = {
    "email": (EMAIL, lambda v: True),
    "ip": (IP, lambda v: all(int(part) <= 255 for part in v.split("."))),
    "card": (CARD, lambda v: 13 <= n_digits(v) <= 19 and luhn(v)),
    "phone": (PHONE, lambda v: 9 <= n_digits(v) <= 15),
}


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (p, fits) in PLAIN.items() for m in p.finditer(text or "") if fits(m[0])]


@pytest.fixture
def written(tmp_path):
    def write(spark, rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write


def test_spans_equal_the_patterns(spark, written):
    pick = random.Random(6)
    bits = ["4111 1111-1111 1111", "4111111111111112", "a.b@c.d", "@", ".", "-", "x@y-z.q.", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "+1 (555) 010-9999", "+", "é", "7", " ", "漢", "00", "_"]
    rows = [(k, "".join(pick.choices(bits, k=pick.randrange(1, 14))), None, None) for k in range(3000)] + [(-1, None, "x", 1), (-2, "", "x", 1), (-1, None, "x", 1)]
    found = pii.personal_data(spark, written(spark, rows)).collect()
    wanted = {r[0]: plain_spans(r[1]) for r in rows}
    assert len(found) == len(rows)
    for r in found:
        own = wanted[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in own) for kind in PLAIN]
        places = ",".join(f"{kind}:{a}:{b}" for kind, a, b in own)
        assert r.base_sha256 == hashlib.sha256(places.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("term")] == [s for s in places.split(",") if s]


def test_time_follows_the_length_of_a_text(spark):
    addresses = [f"é{k}@site.example" for k in range(100_000)]
    docs = spark.createDataFrame([(1, "; ".join(addresses), "kept", 7)], SCHEMA)
    began = time.time()
    (row,) = pii.mask_personal_data(docs).collect()
    assert time.time() - began < 120
    assert set(row.text.split("; ")) == {"é[EMAIL]"} and (row.key, row.masked) == ("kept", 7)


def masked(spark, rows):
    return {r.doc_id: r.text for r in pii.mask_personal_data(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()}


def test_unrelated_documents_change_no_verdict(spark):
    # Made-up names and addresses. Alba comes only with one address, Bruno mostly without it.
    rows = [(k, "dear Alba and Bruno write to a@site.example today") for k in range(3)] + [(k, "Bruno wrote to the dear today and write") for k in range(3, 9)]
    others = [(k, f"nothing of the kind number {k}") for k in range(100, 2000)]
    few, many = masked(spark, rows), masked(spark, rows + others)
    assert few[0].split() == ["dear", "[TERM]", "and", "Bruno", "write", "to", "[EMAIL]", "today"]
    assert all(few[k] == many[k] for k, _ in rows) and all(few[k] == text for k, text in rows[3:])
