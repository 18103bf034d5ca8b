"""Joining a large table to a lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large table to a lookup. Spark broadcasts the lookup if its size in bytes allows it, else adaptive
    execution splits the large partitions of a shuffle join."""
    return big.join(lookup, on, how)


def joined_with_few(rows: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """The inner join of ``rows`` with ``few`` on the columns ``on``, of the same types, that leaves most rows without a match in place.

    The keys of ``few`` set bits of a map of a fixed size (8 million bits, broadcast); rows whose bit is unset stay out
    of the join. The more keys there are, the more rows without a match are sent, but the result is always the same. ``few`` is read twice.
    """
    place = F.xxhash64(*on)
    words = few.select(F.pmod(place, F.lit(1 << 17)).alias("word_"), F.shiftrightunsigned(place, 58).cast("int").alias("bit_"))
    words = words.groupBy("word_").agg(F.bit_or(F.expr("shiftleft(1L, bit_)")).alias("bits_"))
    marked = rows.withColumn("word_", F.pmod(place, F.lit(1 << 17))).withColumn("bit_", F.shiftrightunsigned(place, 58).cast("int"))
    likely = marked.join(F.broadcast(words), "word_").where(F.expr("(bits_ & shiftleft(1L, bit_)) <> 0")).drop("word_", "bit_", "bits_")
    return likely.join(few, on)
