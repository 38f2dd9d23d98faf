"""Prepare a training corpus: from all documents to the mix a model is trained on.

Each stage works on what the one before it kept, stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.llm.decontamination import without_leaks
from trailguard.llm.duplicates import without_near_duplicates
from trailguard.llm.mixing import repeat_documents
from trailguard.llm.pii import mask_personal_data
from trailguard.llm.quality import GOOD, learn_quality, with_quality
from trailguard.session import new_work_dir
from trailguard.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    # Longer than the name of any column, so that it replaces none.
    score = max(docs.columns, key=len) + "_quality"
    return with_quality(docs, model, score).where(F.col(score) >= GOOD).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def untested_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that disclose it."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return repeat_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", untested_documents),
    ("personal data", masked_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    path = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
