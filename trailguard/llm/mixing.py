"""Mix sources to target weights by repeating documents.

Each source gets a share of the corpus's words by its weight. A document is
repeated floor(rate) times, where rate is its source's target over its
source's size, and once more with a probability equal to the rest. The coin is
a hash of the document's id and a seed, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailguard.llm.text import WORD
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size). Sources in order
    of their name, null last, take the weights in turn. The targets add up to
    all words; none passes ``max_repeats`` times its source's size, and what a
    source can't take is shared by weight among the others. A source reaches
    its cap before another if its cap is smaller for its weight, so with
    sources in that order the capped ones are the first few, and one running
    sum finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # The first source whose cap is above the level left for it, and all after it, share that level.
        .withColumn("shared", F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "source", "level"))).over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least(F.col("cap").cast("double"), F.coalesce(F.col("shared"), F.col("level")) * F.col("weight")).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, copies.

    A null or empty text has size 0. Rows that repeat an id share its coin. A
    source without words has target 0 and no copies. Other columns stay as
    they are; a column named ``mix`` is replaced.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    # Stored, the targets have a known size, by which Spark picks the join.
    path = new_work_dir(spark, "source-targets")
    source_targets(sizes, weights, max_repeats).write.parquet(path)
    targets = spark.read.parquet(path).select(F.struct("source", "source_size", "target").alias("mix"))
    rate = F.when(F.col("mix.source_size") > 0, F.col("mix.target") / F.col("mix.source_size")).otherwise(0.0)
    coin = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.floor(rate) + F.when(coin < rate - F.floor(rate), 1).otherwise(0)
    return (
        docs.drop("mix")
        .join(targets, docs["source"].eqNullSafe(F.col("mix.source")))
        .withColumn(
            "mix",
            F.struct(
                word_count("text").alias("size"),
                F.col("mix.source_size").alias("source_size"),
                F.col("mix.target").alias("target"),
                copies.cast("int").alias("copies"),
            ),
        )
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as many times as the mix takes it."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    copies = F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    return mix_sources(rows, **options).where("mix.copies > 0").select("row", copies.alias("copy")).select("row.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document: size and target of its source, and words taken."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
    )
