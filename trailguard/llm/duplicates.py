"""Near-duplicate documents: a similarity join on five-word shingles.

Two texts link if their sets of shingles have a Jaccard similarity of at least
0.75. The join is exact and never compares all documents:

1. Texts with equal sets are one set from the start, however many they are.
2. Two similar sets share one of the first quarter of their shingles, in any
   fixed order. The sets that have such a shingle in common form a tile. The
   order puts shingles that many texts share last, so a passage quoted
   everywhere makes no tile.
3. Every set is compared with the first set of most of its tiles. That connects
   nearly all of a large group of copies, at one comparison a member.
4. Sets of a tile that are still apart are compared with each other, in bands
   of similar size.

A comparison looks at sizes first, then at hashed bitmaps, whose bit counts
bound the overlap from above, and intersects the sorted shingles only if both
allow a link. Bitmaps grow with the set in powers of two, its size band; of two
neighbouring bands, the wider bitmap is folded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trailguard.llm.text import LOWER, WORD, Texts, mixed, ngram_hashes, texts, whole_groups
from trailguard.operators.components import connected_components
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

SHINGLE_WORDS = 5
#: Percent of the union that the intersection must reach.
SIMILAR = 75
#: Shingles are counted in so many cells, enough to tell those that very many texts share.
CELLS = 1 << 18
#: Shingles of all sets of a tile that are compared in one piece with as many others.
BLOCK_SHINGLES = 1 << 21


def shingle_sets(part: Texts) -> Iterator[tuple[int, np.ndarray]]:
    """(row in the slice, sorted distinct shingle hashes) of every text with a word."""
    words, first = part.word_hashes(LOWER), part.first_word
    shingles = ngram_hashes(words, SHINGLE_WORDS)
    for row in range(len(part)):
        begin, end = first[row], first[row + 1]
        if end - begin >= SHINGLE_WORDS:
            yield row, np.unique(shingles[begin : end - SHINGLE_WORDS + 1])
        elif end > begin:
            yield row, ngram_hashes(words[begin:end], int(end - begin))


def set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of the whole set."""
    return int(mixed(np.array([mixed(shingles ^ np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hashed shingle, in twice to four times as many bits as the set has members."""
    bits = max(64, 2 << int(len(shingles)).bit_length())
    marks = np.zeros(bits, np.uint8)
    marks[shingles & np.uint64(bits - 1)] = 1
    return np.packbits(marks, bitorder="little")


def may_link(bits_a: np.ndarray, n_a: int, bits_b: np.ndarray, n_b: int) -> bool:
    """Whether sizes and bitmaps leave room for a link.

    Every bit that only one bitmap has stands for a member the other set lacks.
    """
    if 100 * min(n_a, n_b) < SIMILAR * max(n_a, n_b):
        return False
    while len(bits_a) > len(bits_b):
        bits_a = bits_a[: len(bits_a) // 2] | bits_a[len(bits_a) // 2 :]
    while len(bits_b) > len(bits_a):
        bits_b = bits_b[: len(bits_b) // 2] | bits_b[len(bits_b) // 2 :]
    most = min(n_a - int(np.bitwise_count(bits_a & ~bits_b).sum()), n_b - int(np.bitwise_count(bits_b & ~bits_a).sum()))
    return 100 * most >= SIMILAR * (n_a + n_b - most)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, name, bits) of each row, and rows (cell, n) that count shingles by cell."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            sizes, names = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            bits: list[bytes | None] = [None] * len(batch)
            for part in texts(batch["text"]):
                found = [np.empty(0, np.uint64)]
                for row, shingles in shingle_sets(part):
                    sizes[row + part.first_row], names[row + part.first_row] = len(shingles), set_name(shingles)
                    bits[row + part.first_row] = bitmap(shingles).tobytes()
                    found.append(shingles)
                counts += np.bincount((np.concatenate(found) >> np.uint64(46)).astype(np.int64), minlength=CELLS)
            none = pa.nulls(len(batch), pa.int64())
            columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes), pa.array(names, mask=sizes == 0), pa.array(bits, pa.binary()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names=fields)
        held = np.flatnonzero(counts)
        none = pa.nulls(len(held), pa.int64())
        columns = [pa.nulls(len(held), id_type), none, none, none, pa.nulls(len(held), pa.binary()), pa.array(held), pa.array(counts[held])]
        yield pa.RecordBatch.from_arrays(columns, names=fields)

    fields = ["doc_id", "text_hash", "n_shingles", "name", "bits", "cell", "n"]
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(rows, f"doc_id {kind}, text_hash long, n_shingles long, name long, bits binary, cell long, n long")


def crowded_cells(cells: DataFrame) -> np.ndarray:
    """A class for each cell: 0 at about its even share of shingles, higher the more it has beyond."""
    counts = np.zeros(CELLS)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    even = np.median(counts)
    return np.log2(1 + np.maximum(counts - even, 0) / (4 * np.sqrt(even + 1))).astype(np.uint8)


def tiles(docs: DataFrame, crowded: np.ndarray) -> DataFrame:
    """(shingle, first, name) of the sets that have one of their first shingles in common.

    ``first`` is the smallest set of the tile, which has no row of its own.
    """

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in texts(batch["text"]):
                found, names = [np.empty(0, np.uint64)], []
                for _, shingles in shingle_sets(part):
                    name = set_name(shingles)
                    if name not in seen:
                        seen.add(name)
                        order = np.argsort(crowded[shingles >> np.uint64(46)], kind="stable")
                        found.append(shingles[order[: len(shingles) - -(-SIMILAR * len(shingles) // 100) + 1]])
                        names.append(name)
                lengths = [len(x) for x in found[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), lengths))],
                    names=["shingle", "name"],
                )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = None
        for batch in batches:
            if not len(batch):
                continue
            shingle, name = (batch[c].to_numpy() for c in ("shingle", "name"))
            if last is not None:
                shingle, name = np.append(last[0], shingle), np.append(last[1], name)
            fresh = np.append(True, shingle[1:] != shingle[:-1])
            begun = np.maximum.accumulate(np.where(fresh, np.arange(len(name)), 0))
            firsts = name[begun]
            if last is not None:
                firsts[begun == 0] = first
            held = np.flatnonzero(~fresh & np.append(True, name[1:] != name[:-1]))
            last, first = (shingle[-1], name[-1]), firsts[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[held]) for x in (shingle, firsts, name)], names=["shingle", "first", "name"])

    rows = docs.select("text").mapInArrow(leading, "shingle long, name long")
    return rows.repartition("shingle").sortWithinPartitions("shingle", "name").mapInArrow(runs, "shingle long, first long, name long")


def set_contents(docs: DataFrame) -> DataFrame:
    """(name, shingles) of every text's set, once for each task that meets it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in texts(batch["text"]):
                found = {name: shingles for _, shingles in shingle_sets(part) if (name := set_name(shingles)) not in seen}
                seen.update(found)
                columns = [pa.array(found.keys(), pa.int64()), pa.array([x.tobytes() for x in found.values()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["name", "shingles"])

    return docs.select("text").mapInArrow(rows, "name long, shingles binary")


def both_sides(pairs: DataFrame, sets: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``pairs`` (a, b) with the columns of either set, named with _a and _b."""
    for end in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("name").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
    return pairs


def possible_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps allow to link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch["n_a"].to_pylist(), batch["n_b"].to_pylist()
            bits_a, bits_b = ([np.frombuffer(x, np.uint8) for x in batch[c].to_pylist()] for c in ("bits_a", "bits_b"))
            held = list(map(may_link, bits_a, n_a, bits_b, n_b))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR
    return both_sides(pairs, sets, ("n", "bits")).where(sized).mapInArrow(check, "a long, b long")


def exact_links(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sorted shingles overlap enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(x, np.uint64) for x in batch[c].to_pylist()] for c in ("shingles_a", "shingles_b"))
            yield batch.select(["a", "b"]).filter(pa.array(list(map(linked, *sides)), pa.bool_()))

    return both_sides(pairs, contents, ("shingles",)).mapInArrow(check, "a long, b long")


def likely_pairs(meetings: DataFrame) -> DataFrame:
    """Each set (b) with the first set (a) of most of its tiles."""
    return meetings.groupBy(F.col("name").alias("b")).agg(F.max(F.struct("n", "first"))["first"].alias("a"))


def banded_tiles(meetings: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of the tiles whose sets are not all connected yet, ready to be compared tile by tile.

    All tiles with the same first set are one, which holds a pair once where
    its shingles would hold it many times. A tile is dealt out by size: a set
    goes to the band of its size and, as a guest, to the next one, since sets
    of more distant bands can't link. A band of many sets is cut into blocks,
    and every two blocks meet once.
    """
    members = meetings.select("first", "name").union(meetings.select("first", F.col("first").alias("name")).distinct())
    known = sets.join(components.withColumnRenamed("node", "name"), "name", "left")
    members = members.join(known.select("name", "n", F.coalesce("component", "name").alias("component")), "name")
    apart = members.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(apart.where("low < high").select("first"), "first")
    own = F.floor(F.log("n") / F.log(F.lit(100 / SIMILAR)) + 1e-9)
    banded = members.withColumn("guest", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("band", own + F.col("guest").cast("int"))
    tile = ["first", "band"]
    sizes = banded.groupBy(*tile).agg(F.count("*").alias("size"), F.sum("n").alias("shingles"), F.count_if(~F.col("guest")).alias("own"))
    sizes = sizes.where("own > 0 AND size > 1").select(*tile, F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.hash("name"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = banded.join(sizes, tile).withColumn("block", block.cast("long")).withColumn("other", others)
    return blocks.select(
        F.xxhash64(*tile, F.least("block", "other"), F.greatest("block", "other")).alias("tile"), "name", "component", "guest"
    ).join(sets.select("name", "n", "bits"), "name")


def fitting_pairs(tile: dict[str, np.ndarray], bits: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of one tile that sizes and bitmaps allow to link and no link connects yet."""
    width = min(map(len, bits))
    maps = np.zeros((len(bits), width), np.uint8)
    for row, own in enumerate(bits):
        maps[row] = np.bitwise_or.reduce(np.frombuffer(own, np.uint8).reshape(-1, width))
    maps = maps.view(np.uint64)
    counts, n = np.bitwise_count(maps).sum(1, dtype=np.int64), tile["n"]
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row in range(len(bits) - 1):
        rest = slice(row + 1, None)
        shared = np.bitwise_count(maps[rest] & maps[row]).sum(1, dtype=np.int64)
        most = np.minimum(n[row] - counts[row] + shared, n[rest] - counts[rest] + shared)
        fits = (100 * most >= SIMILAR * (n[row] + n[rest] - most)) & (tile["component"][rest] != tile["component"][row])
        found = row + 1 + np.flatnonzero(fits & ~(tile["guest"][rest] & tile["guest"][row]))
        left.append(np.full(len(found), row))
        right.append(found)
    return np.concatenate(left), np.concatenate(right)


def tile_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, dict[str, np.ndarray]]]:
    """Each tile of rows sorted by tile, whole, with its fixed-width columns as arrays."""
    for table in whole_groups(batches, "tile"):
        edges = np.flatnonzero(np.diff(table["tile"].to_numpy())) + 1
        columns = {c: table[c].to_numpy() for c in ("tile", "name", "component", "guest")}
        for begin, end in zip([0, *edges], [*edges, len(table)]):
            if end - begin > 1:
                yield table.slice(begin, end - begin), {c: v[begin:end] for c, v in columns.items()}


def sets_apart(tiled: DataFrame) -> DataFrame:
    """The members of each tile that may link to one they aren't connected with yet."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile in tile_groups(batches):
            fitting = np.unique(np.concatenate(fitting_pairs(tile | {"n": table["n"].to_numpy()}, table["bits"].to_pylist())))
            if len(fitting):
                yield pa.RecordBatch.from_arrays([pa.array(v[fitting]) for v in tile.values()], names=list(tile))

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "tile long, name long, component long, guest boolean")


def tile_links(apart: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (a, b) that connect all members of each tile that links can connect.

    Two members that earlier links of the tile connect aren't compared again,
    so a tile has fewer links than members.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile in tile_groups(batches):
            shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            sizes = np.array(list(map(len, shingles)))
            parent = {c: c for c in tile["component"].tolist()}
            component, found = tile["component"].tolist(), []

            def root(c: int) -> int:
                while parent[c] != c:
                    parent[c] = c = parent[parent[c]]
                return c

            for a, b in zip(*fitting_pairs(tile | {"n": sizes}, [bitmap(x).tobytes() for x in shingles])):
                one, two = root(component[a]), root(component[b])
                if one != two and linked(shingles[a], shingles[b]):
                    parent[one] = two
                    found.append((a, b))
            if found:
                ends = tile["name"][np.array(found)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    rows = apart.join(contents, "name").repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(connect, "a long, b long")


def same_text(docs: DataFrame, named: DataFrame) -> Column:
    """Whether a document is one of ``named`` (doc_id, text_hash), also if it has no id or shares it with another text."""
    return docs["doc_id"].eqNullSafe(named["doc_id"]) & (F.xxhash64(docs["text"]) == named["text_hash"])


def grouped_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id) of every row of ``docs``.

    ``component`` names the group of near duplicates; a text without words has none.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def contents_of(names: DataFrame, name: str) -> DataFrame:
        chosen = stored(names.distinct().join(sets, "name").select("example.*"), f"{name}-chosen")
        return stored(set_contents(docs.join(chosen, same_text(docs, chosen), "left_semi")), f"{name}-contents")

    measured = stored(measure(docs), "measured")
    rows = measured.where("cell IS NULL").select("doc_id", "text_hash", "n_shingles", "name")
    sets = stored(
        measured.where("name IS NOT NULL").groupBy("name").agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("example"),
            F.first("n_shingles").alias("n"),
            F.first("bits").alias("bits"),
        ),
        "sets",
    )
    tiled = stored(tiles(docs, crowded_cells(measured.where("cell IS NOT NULL"))), "tiles")

    meetings = stored(tiled.groupBy("first", "name").agg(F.count("*").alias("n")), "meetings")

    likely = stored(possible_links(likely_pairs(meetings), sets), "likely")
    members = likely.select(F.col("a").alias("name")).union(likely.select("b"))
    found = stored(exact_links(likely, contents_of(members, "likely")), "links")
    apart = stored(sets_apart(banded_tiles(meetings, connected_components(found), sets)), "apart")
    more = stored(tile_links(apart, contents_of(apart.select("name"), "apart")), "more-links")
    components = connected_components(found.union(more))

    grouped = sets.join(components.withColumnRenamed("node", "name"), "name", "left").select(
        "name", "first_id", F.coalesce("component", "name").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("name", "component", "component_id")
    own: Column = F.coalesce("component_id", "doc_id")
    return rows.join(named, "name", "left").select("doc_id", "text_hash", "n_shingles", "component", own.alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links,
    its own included. A null text or one without words has no shingles and
    links with nothing. Rows that repeat an id are each reported. A row without
    an id takes the smallest id it reaches, or null if there is none.
    """
    return grouped_texts(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document of each group of near duplicates: that of the smallest id.

    Rows that repeat both id and text stay together; of those without an id,
    one stays. A text counts by itself if its id also belongs to another text.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "distinct-texts")
    texts = grouped_texts(docs).where("component IS NOT NULL").select(
        "component", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash").alias("own")
    )
    kept = texts.groupBy("component").agg(F.min("own").alias("kept"))
    texts.join(kept, "component").where("own <> kept").select("own.doc_id", "own.text_hash").distinct().write.parquet(path)
    dropped = spark.read.parquet(path)
    rest = docs.join(dropped, same_text(docs, dropped), "left_anti")
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    return rest.where(~nameless).union(rest.where(nameless).dropDuplicates(["text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
