"""The training-data operators applied to the stored tables with production parameters.

Every job takes (spark, data_dir), works on all rows and whole texts of its table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.llm.languages import learn_languages, predicted_languages
from gritstone.llm.mixing import mixed
from gritstone.llm.near_duplicates import near_duplicate_groups
from gritstone.llm.neighbours import nearest
from gritstone.llm.packing import packed
from gritstone.llm.passages import repeated_passages
from gritstone.llm.quality import learn_ranking, quality_score, text_features
from gritstone.llm.scoring import text_scores
from gritstone.llm.sharding import even_tree, grown, shard_of, sharded
from gritstone.llm.shingle_join import shingle_groups
from gritstone.session import passing_shuffles
from gritstone.sources.tables import load

SHARDS = 8


def id_remainder(parts: int) -> Column:
    """Remainder of the CRC-32 of doc_id as text, which sets rows aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups at 85% common five-word shingles; one document of each group is kept."""
    return near_duplicate_groups(load(spark, data_dir, "documents"), percent=85)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have at least 80% of their five-word shingles in common, with none missed."""
    passing_shuffles(spark)
    return shingle_groups(load(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of 20 words or more that repeat, with the place that keeps the passage."""
    return repeated_passages(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on eight shards by doc_id, and where each would lie with a ninth."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = even_tree(SHARDS)
    return sharded(docs, tree).withColumn("grown_shard", shard_of(F.col("doc_id"), grown(tree, SHARDS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes when sources weigh 1, 2, 3 in turn."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text; a third of the documents is never learned from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang", (id_remainder(3) == 1).alias("held_out"))
    references = learn_languages(docs.where("not held_out"))
    return predicted_languages(docs.select("doc_id", "held_out", "text"), references).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packed(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every text, learned from all rated ones but a fifth, which is never learned from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", (id_remainder(5) == 0).alias("held_out"))
    rated = load(spark, data_dir, "labels").where((id_remainder(5) != 0) & F.col("quality").isNotNull())
    known = docs.where("not held_out and text is not null").select("doc_id", text_features(F.col("text")).alias("x"))
    ranking = learn_ranking(known.join(rated.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id"))
    scored = docs.select("doc_id", "held_out", quality_score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all other vectors for every twentieth one."""
    rows = load(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a language model of four fifths of the documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", (id_remainder(5) == 1).alias("held_out"))
    scores = text_scores(docs.withColumn("learn", ~F.col("held_out")))
    return scores.withColumn("held_out", ~F.col("learn")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
