"""Find and mask personal data, and the words that would give it away.

Patterns find e-mail and IP addresses, card and phone numbers. These values
are the protected entities. A word in the same document discloses one of them
as far as seeing the word makes the value likely: the share of the word's
documents that hold the value too, over the whole corpus. The estimate is
cautious: a few documents prove less than many, and less still if other words
stand with the value just as often, as the rare words of ordinary prose do.
Documents that hold neither the word nor the value don't change it. Words above
a threshold are masked wherever they stand in a document that holds the value:
removed if they nearly always come with it, else generalised.

Everything here is DataFrame functions; the texts never leave the JVM. Matches
are rows, so a text with very many of them takes time in proportion.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

# Where a run of characters can't start a match, none of its later characters
# can, so each pattern is tried once a run (or right after the match before).
# Possessive repeats keep the time linear and the stack flat on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = r"[\p{L}\p{N}]+"

#: Share of a word's documents that must hold the value. For each word that stands with it equally often, the
#: word itself included, one document more is counted; half of one is taken to hold the value.
GENERALISE, REMOVE = 0.7, 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """From the right, every second digit counts double, its digits added; the sum must end in 0."""
    figures = F.transform(F.split(F.reverse(digits(value)), ""), lambda c: F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))
    worth = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


ACCEPTED = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"),
    "card": passes_luhn,
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}
#: What a text must hold for a kind to be looked for at all.
HINTS = {"email": "@", "phone": "+"}


def may_hold_values() -> Column:
    """Whether any pattern matches in ``text``."""
    return reduce(or_, [F.contains("text", F.lit(HINTS.get(kind, ""))) & F.col("text").rlike(p) for kind, p in PATTERNS.items()])


def text_key() -> Column:
    """Names a document's text, also where rows share an id."""
    return F.struct(F.col("doc_id"), F.xxhash64("text"), F.length("text"))


def matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """(key, kind, start, end, first_byte, end_byte, value) of every match in ``texts`` (key, text).

    ``start`` and ``end`` count code points. The lengths of the matches and of
    the pieces between them add up to the places.
    """

    def pieces(pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.arrays_zip(found.alias("value"), F.split("text", pattern, -1).alias("gap"))

    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), pieces(p).alias("pieces")) for kind, p in patterns.items()])
    found = texts.select("key", F.explode(kinds).alias("found")).select("key", "found.kind", F.posexplode("found.pieces").alias("at", "piece"))
    so_far = Window.partitionBy("key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The piece behind the last match comes without a value.
    found = found.where("piece.value IS NOT NULL").select("key", "kind", "at", "piece.value", "piece.gap")
    for end, length in (("end", F.length), ("end_byte", F.octet_length)):
        found = found.withColumn(end, F.sum(length("gap") + length("value")).over(so_far))
    start, first_byte = F.col("end") - F.length("value"), F.col("end_byte") - F.octet_length("value")
    return found.select("key", "kind", start.alias("start"), "end", first_byte.alias("first_byte"), "end_byte", "value")


def accepted() -> Column:
    return reduce(or_, [(F.col("kind") == kind) & accept(F.col("value")) for kind, accept in ACCEPTED.items()])


def uncovered(spans: DataFrame) -> DataFrame:
    """The words among the ``spans`` of words and values that overlap no value of their text."""

    def so_far(start: Column) -> WindowSpec:
        return Window.partitionBy("key").orderBy(start).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    is_value = F.col("kind") != "term"
    before = F.max(F.when(is_value, F.col("end"))).over(so_far(F.col("start")))
    behind = F.min(F.when(is_value, F.col("start"))).over(so_far(F.col("start").desc()))
    placed = spans.withColumn("before", before).withColumn("behind", behind).where(~is_value)
    return placed.where("coalesce(before <= start, true) AND coalesce(behind >= end, true)").drop("before", "behind")


def held_entities(values: DataFrame) -> DataFrame:
    """(key, entity) of the values in each document.

    Values that stand in exactly the same documents are disclosed alike, so they
    are one entity: a long list of addresses costs no more than a single one.
    """
    held = values.select("key", F.xxhash64("kind", "value").alias("value")).distinct()
    documents = F.bit_xor(F.xxhash64("key")), F.bit_xor(F.xxhash64(F.lit("again"), "key"))
    alike = held.groupBy("value").agg(F.xxhash64(F.count("*"), *documents).alias("entity"))
    return held.join(alike, "value").select("key", "entity").distinct()


def disclosing_terms(docs: DataFrame, together: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of the pairs whose disclosure reaches the lower threshold.

    ``together`` has a row for each document, entity and term in it.
    """
    pairs = together.groupBy("entity", "term").agg(F.count("*").alias("together"))
    # Counted before the join: a common word costs one row for each task, not one for each document.
    terms = docs.select(F.explode(F.array_distinct(F.transform(F.split("text", r"[^\p{L}\p{N}]+"), F.lower))).alias("term"))
    with_term = terms.groupBy("term").agg(F.count("*").alias("with_term"))
    found = pairs.join(with_term, "term").where((F.col("together") + 0.5) / (F.col("with_term") + 1) >= GENERALISE)
    alike = found.groupBy("entity", "together", "with_term").agg(F.count("*").alias("alike"))
    disclosure = (F.col("together") + 0.5) / (F.col("with_term") + F.col("alike"))
    return found.join(alike, ["entity", "together", "with_term"]).select("entity", "term", disclosure.alias("disclosure")).where(disclosure >= GENERALISE)


def find_personal_data(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct texts that may hold personal data, and all spans in them.

    Texts have ``key``, which is ``text_key()`` of the document, and ``text``.
    Spans have the columns of ``matches`` and ``disclosure``, which is null but
    for disclosing words; those are of kind ``term`` and overlap no value.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "personal-data")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = stored(docs.where(may_hold_values()).select(text_key().alias("key"), "text"), "texts").dropDuplicates(["key"])
    values = stored(matches(texts, PATTERNS).where(accepted()), "values")
    words = matches(texts.join(values.select("key").distinct(), "key", "left_semi"), {"term": TERM})
    words = stored(uncovered(words.unionByName(values)).withColumn("term", F.lower("value")).where(F.col("term").rlike(r"\p{L}")), "words")

    together = held_entities(values).join(words.select("key", "term").distinct(), "key")
    masked = together.join(disclosing_terms(docs, together), ["entity", "term"]).groupBy("key", "term").agg(F.max("disclosure").alias("disclosure"))
    return texts, stored(words.join(masked, ["key", "term"]).drop("term").unionByName(values, allowMissingColumns=True), "spans")


def masked_texts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(key, masked) of every text with spans: values replaced by their kind, words by a blank term or nothing.

    Where spans overlap, the one that starts first is replaced and takes the others with it.
    """
    label = F.when(F.col("kind") != "term", F.format_string("[%s]", F.upper("kind"))).when(F.col("disclosure") >= REMOVE, "").otherwise("[TERM]")
    earlier = Window.partitionBy("key").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("done", F.coalesce(F.max("end_byte").over(earlier), F.lit(0)))
    first = F.col("first_byte") >= F.col("done")
    kept = F.when(first, F.col("first_byte") - F.col("done")).otherwise(0)
    piece = F.struct("start", "end", "kind", "done", kept.alias("kept"), F.when(first, label).otherwise("").alias("label"))
    by_text = spans.groupBy("key").agg(F.array_sort(F.collect_list(piece)).alias("pieces"), F.max("end_byte").alias("done"))

    def part(data: Column, begin: Column, length: Column) -> Column:
        return F.substring(data, (begin + 1).cast("int"), length.cast("int")).cast("string")

    def joined(data: Column) -> Column:
        pieces = F.transform("pieces", lambda p: F.concat(part(data, p["done"], p["kept"]), p["label"]))
        return F.concat(F.array_join(pieces, ""), part(data, F.col("done"), F.octet_length(data)))

    # An array of one, so that the text is turned into bytes once and not for every piece.
    return texts.join(by_text, "key").select("key", F.transform(F.array(F.col("text").cast("binary")), joined)[0].alias("masked"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns, with personal data and disclosing words masked in ``text``.

    A null text stays null, and a text without personal data stays as it is.
    """
    masked = masked_texts(*find_personal_data(docs))
    rows = docs.select(text_key().alias("key"), F.struct(*docs.columns).alias("row"))
    text = F.coalesce("masked", "row.text")
    return rows.join(masked, "key", "left").select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and disclosing words in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    _, spans = find_personal_data(docs)
    span = F.struct(F.array_position(F.lit([*KINDS, "term"]), F.col("kind")).alias("order"), "start", "end", "kind")
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    found = spans.groupBy("key").agg(*counts, F.array_sort(F.collect_list(span)).alias("spans"))

    def places(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    return docs.select("doc_id", text_key().alias("key")).join(found, "key", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
