"""Placing documents on shards by descending a weighted tree with hash draws."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.llm.numbering import numbered

#: Nested names down to shard numbers with their weights: region, rack, shard.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """Equal weights; shards dealt over ``racks`` racks in each of ``regions`` regions."""
    tree: dict = {}
    for shard in range(shards):
        place = shard * regions * racks // shards
        tree.setdefault(f"region{place // racks}", {}).setdefault(f"rack{place % racks}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """One more shard in a region of its own, so that no old subtree changes weight and rows move only to the new shard."""
    return {**tree, f"region of {shard}": {"rack": {shard: weight}}}


def _weight(node: object) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _child(key: Column, path: str, node: Mapping) -> Column:
    """Number of the child that wins the draw: the least exponential waiting time at the rate of its weight."""
    draws = []
    for i, (name, child) in enumerate(node.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11).cast("double") + 0.5) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(child))).alias("wait"), F.lit(i).alias("child")))
    return F.least(*draws)["child"] if len(draws) > 1 else F.lit(0)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a key falls on. Each level draws among the children of the node chosen above it."""

    def descend(node: object, path: str, leaf: int | None = None) -> Column:
        if not isinstance(node, Mapping):
            return F.lit(leaf)
        chosen, out = _child(key, path, node), None
        for i, (name, child) in enumerate(node.items()):
            below = descend(child, f"{path}/{name}", name if isinstance(name, int) else None)
            if i == len(node) - 1:
                return below if out is None else out.otherwise(below)
            out = F.when(chosen == i, below) if out is None else out.when(chosen == i, below)
        raise ValueError("a node of the tree has no children")

    return descend(tree, "")


def sharded(docs: DataFrame, tree: Tree, blocks: int = 1024) -> DataFrame:
    """``docs`` with shard and slot, its gapless place there from 0.

    doc_id and the tree alone decide the shard: a changed weight moves rows only into or out of the subtrees above it.
    All rows are placed: those without doc_id share one shard, and rows that repeat a doc_id lie on the same one.
    Existing columns shard and slot are replaced. A shard is numbered in ``blocks`` parts by a hash of doc_id.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col("doc_id"), tree))
    return numbered(placed, "shard", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)), ["doc_id"], "slot")
