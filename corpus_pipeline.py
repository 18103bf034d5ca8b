"""From raw documents to packed training sequences, in five stages.

Each stage takes all rows that the one before kept, and is stored before the next one reads it:
texts in no language go, one document of each near-duplicate group stays, repeated passages stay in their first place
only, sources are mixed to their target weights, and the drawn documents are packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gritstone.llm.languages import identified, learn_languages
from gritstone.llm.mixing import drawn
from gritstone.llm.near_duplicates import without_near_duplicates
from gritstone.llm.packing import packed
from gritstone.llm.passages import without_repeated_passages
from gritstone.session import checkpoint_root, passing_shuffles, small_batches
from gritstone.sources.tables import load


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, without a letter, or in none of the languages that the table names."""
    small_batches(spark)
    passing_shuffles(spark)
    return identified(docs, learn_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    small_batches(spark)
    passing_shuffles(spark)
    return without_near_duplicates(docs)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages from all places but the first."""
    small_batches(spark)
    passing_shuffles(spark)
    return without_repeated_passages(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents until each source has its target weight; some are drawn more than once, some never."""
    passing_shuffles(spark)
    return drawn(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the drawn documents in training sequences of 2048 tokens."""
    small_batches(spark)
    passing_shuffles(spark)
    return packed(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("passages", passages),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Stage results lie in a new folder under the shared checkpoint folder."""
    docs = load(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
