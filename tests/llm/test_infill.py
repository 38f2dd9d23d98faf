"""Fill-in-middle texts against a plain version that uses the regular expression for units."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trailguard.llm.infill import Units, restored, texts, with_middle_last

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return text, "plain", len(units), None, None
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_every_text_is_cut_as_the_expression_cuts_it_and_comes_back(spark):
    pick = random.Random(4)
    rows = [(k, "".join(pick.choices("ab é漢🙂\x85\xa0\t\n\r\x0b\x0c\x08\x0e\x1f!< ", k=pick.randrange(60))), k % 3) for k in range(2000)]
    # Made-up odd rows: nulls, white space only, markers in the text, halves of markers at its ends, one very long text.
    rows += [(-1, None, 0), (-2, "", 0), (None, "no id here", None), (-3, " \n", 0), (7, "same id", 1), (7, "same id", 1), (-4, "has <S> inside", 0)]
    rows += [(-k, "P> <S a <P b <M", 0) for k in range(10, 60)] + [(-5, "long é  text\n" * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill long").repartition(3)
    found = with_middle_last(docs).withColumn("restored", restored(F.col("infill.text"), F.col("infill.form")))
    seen = sorted(repr((r.doc_id, r.restored, *r.infill)) for r in found.collect())
    wanted = []
    for doc_id, text, _ in rows:
        out, form, n, prefix_chars, middle_chars = plain(doc_id, text)
        wanted.append(repr((doc_id, text or "", out, form, n, prefix_chars, middle_chars)))
    assert seen == sorted(wanted)
    assert {r.infill.form for r in found.select("infill").collect()} == {"plain", "psm", "spm"}


def test_other_columns_stay_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", [1])], "doc_id long, text string, form string, n_units array<int>")
    (row,) = with_middle_last(docs, "cut").collect()
    assert (row.text, row.form, row.n_units, row.cut.n_units) == ("a b c", "x", [1], 3)
    assert with_middle_last(docs.where("doc_id > 1")).count() == 0


def test_cuts_fall_behind_each_unit():
    text = "one  two\tthree four-and-more\n"
    (part,) = texts(pa.array([text, "", text]))
    ends = [m.end() for m in UNIT.finditer(text)]
    for k in range(len(ends) + 1):
        want = ends[k - 1] if k else 0
        assert Units(part).cut(np.array([k, 0, k])).tolist() == [want, 0, want]
