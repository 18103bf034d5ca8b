"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gritstone.llm.numbering import numbered


def word_count(text: str = "text") -> Column:
    """Words split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Share all words among sources by weight, none above ``most`` times its own size.

    ``sources``: source, source_size, weight; one row a source, so the windows here run over few rows. What sources
    cannot take is shared again by weight. In order of size per weight, a source is full if it would be even though
    all later ones take part; the others share what is left.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    limit = F.col("source_size") * most
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = sources.withColumn("full", limit * open_weight <= left * F.col("weight"))
    rest = F.sum("source_size").over(everyone) - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everyone)
    weights = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everyone)
    return full.select(
        "source", "source_size", F.when(F.col("full"), limit.cast("double")).otherwise(rest * F.col("weight") / weights).alias("target")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with size (words), source_size, target (words its source should give) and copies, how often to take it.

    Sources weigh ``weights`` in turn and share as many words as there are; see ``source_targets``. Each document of a
    source expects target / source_size copies. These are added up over the source in order of size; with one random
    offset a source, a document is taken once for each whole number that its part of the sum crosses. So no document
    is taken more than ``most`` times, and the words taken miss the target by about one long document at most.

    A null source is a source. Null and empty texts have size 0. Repeated rows are documents of their own. Existing
    columns of the added names are replaced. The same rows always give the same result.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count())
    targets = source_targets(repeating_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), most)
    # Blocks follow the size in steps of a sixteenth of a doubling, and split each step by a hash.
    block = F.floor(16 * F.log2(F.col("size") + 1.0)) * 256 + F.pmod(F.xxhash64("doc_id"), F.lit(256))
    ranked = numbered(sized, "source", block, ["size", "doc_id"], "rank_")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        ranked.join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", F.floor((F.col("rank_") + 1) * rate + offset) - F.floor(F.col("rank_") * rate + offset))
        .drop("rank_", "of_source")
    )


def drawn(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mixed`` takes it."""
    taken = mixed(docs, weights, most, seed).where("copies > 0")
    return taken.withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
