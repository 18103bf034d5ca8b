"""Merkle manifest of a table: one digest vouches for all rows, and a short path of digests for each single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.llm.numbering import ranked
from gritstone.session import cut_lineage

#: Characters of a digest in hexadecimal text.
DIGEST = 64


def record_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of a row's values in turn: ``-`` for null, else UTF-8 byte count, colon and value."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's own run up to the root's, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _levels(nodes: DataFrame, widest: int, arity: int) -> list[DataFrame]:
    """The runs of each level: tree, place, width (runs of the tree on this level), members (digests) and digest.

    The first node of a run names the places of its siblings by their slots; an equijoin fetches their digests, and the
    first node emits the parent. Trees with a single node left take no further part.
    """
    levels = []
    while widest > 1:
        run = F.floor(F.col("place") / arity)
        wanted = nodes.where((F.col("width") > 1) & (F.col("place") % arity == 0)).select(
            "tree", "width", run.alias("run"), F.posexplode(F.sequence("place", F.least(F.col("place") + arity, F.col("width")) - 1)).alias("slot", "place")
        )
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda member: member["digest"])
        runs = (
            wanted.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
            .groupBy("tree", "run", "width").agg(F.array_join(ordered, "").alias("members"))
        )
        nodes = cut_lineage(
            runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("width") / arity).alias("width"), "members", F.sha2("members", 256).alias("digest"))
        )
        levels.append(nodes)
        widest = -(-widest // arity)
    return levels


def _with_paths(nodes: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with path, from their own siblings up; ``above`` (tree, path) goes on from the top of each tree."""
    alone = nodes.where("width = 1").join(above, "tree")
    if not levels:
        return alone
    parents = _with_paths(levels[0], levels[1:], above, arity).select("tree", F.col("place").alias("run"), F.col("members").alias("around"), F.col("path").alias("further"))
    at = (F.col("place") % arity * DIGEST).cast("int")
    own = F.struct(F.substring("around", F.lit(1), at).alias("before"), F.substring("around", at + DIGEST + 1, F.lit(arity * DIGEST)).alias("after"))
    rest = nodes.where("width > 1").withColumn("run", F.floor(F.col("place") / arity)).join(parents, ["tree", "run"])
    return alone.unionByName(rest.select(*nodes.columns, F.concat(F.array(own), "further").alias("path")))


def manifest(leaves: DataFrame, group: str = "source", key: str = "doc_id", arity: int = 16) -> DataFrame:
    """Add subroot, root and path to ``leaves``, rows with a ``leaf`` digest; columns of these names are replaced.

    The leaves of each group, in order of ``key``, are a tree: while it has several nodes, every ``arity`` consecutive
    ones become the SHA-256 of their digests' text. What remains is the group's subroot; the subroots in order of
    ``group`` likewise give the root. ``path`` holds, for each level up to the root, the digests before and after the
    row's own in its run; ``folded`` recomputes the root from it.

    A null group is a group and a null key a key, both first. Rows that repeat a key follow in order of their digests. An
    empty table gives an empty table.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"))
    placed = ranked(rows, "group", ["key", "digest"], "place")
    sizes = placed.groupBy("group").agg(F.count("*").alias("width")).withColumn("tree", F.lit(0))
    trees = cut_lineage(ranked(sizes, "tree", ["group"], "number").select(F.col("group").alias("of"), "width", F.col("number").alias("tree")))
    widest, count = trees.agg(F.max("width"), F.count("*")).first()
    nodes = cut_lineage(placed.join(trees, F.col("group").eqNullSafe(F.col("of"))).select("tree", "place", "width", "digest", "row"))
    levels = _levels(nodes, widest or 0, arity)

    tops = [level.where("width = 1").select(F.col("tree").alias("place"), "digest") for level in (nodes, *levels)]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.union(top)
    subroots = cut_lineage(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(count).alias("width"), "digest"))
    upper = _levels(subroots, count, arity)
    root = (upper[-1] if upper else subroots).first()
    end = subroots.sparkSession.range(1).select(F.col("id").alias("tree"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    above = cut_lineage(_with_paths(subroots, upper, end, arity).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "path"))
    return _with_paths(nodes, levels, above.select("tree", "path"), arity).join(above.select("tree", "subroot"), "tree").select(
        "row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path"
    )
