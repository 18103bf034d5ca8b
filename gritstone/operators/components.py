"""Connected components of a table of links, by joining every vertex to the smallest one near it and shrinking the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gritstone.session import PassingSteps, cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is its smallest id.

    Each round moves every vertex to the smallest one within two links, and goes on with the links between the places
    reached. So a vertex and all its neighbours become one in a single round, and of a chain about a third is left.
    Vertices compare by hashes that change with the round, which keeps the chains of moves short. A round works by joins
    and partial minima: no component is gathered anywhere. Empty input gives an empty table.
    """
    steps = PassingSteps()
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    edges = steps.cut_lineage(links.where("a <> b").distinct())
    moves = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ranked = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("rank"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64("a", F.lit(len(moves))).alias("rank"), F.col("a").alias("id"))
        near = both.groupBy("a").agg(F.min(ranked).alias("near")).select(F.col("a").alias("b"), F.least("near", own).alias("near"))
        to = steps.cut_lineage(both.join(near, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near")).select("id", F.col("near.id").alias("to")))
        moves.append(to)
        ends = [to.select(F.col("id").alias(side), F.col("to").alias(f"to_{side}")) for side in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        # A place reached may move itself in this round; the link to where it went keeps both together.
        further = to.select(F.col("to").alias("b")).distinct().join(ends[1], "b").select(F.col("b").alias("a"), F.col("to_b").alias("b"))
        edges = steps.cut_lineage(moved.union(further).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = links.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("to"))
    if moves:
        moved = moves.pop()
        while moves:
            moved = moves.pop().join(moved.select(F.col("id").alias("to"), F.col("to").alias("end")), "to", "left").select("id", F.coalesce("end", "to").alias("to"))
        found = moved.union(found.join(moved, "id", "left_anti"))
    found = steps.cut_lineage(found.distinct())
    parts = cut_lineage(found.join(found.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component"))
    steps.clear()
    return parts
