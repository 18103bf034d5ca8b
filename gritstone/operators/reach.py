"""What the vertices of a large directed graph reach, and their cycles, found on a much smaller graph.

A vertex with one edge to it hangs below the vertex that the edge comes from. So the graph falls into trees, and whoever
reaches the root of a tree reaches all of it: only the edges to roots are left to follow. Roots that reach each other
are taken together, and what is left has no cycle. There, each vertex hands what it reaches to those above it
once, when it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gritstone.session import checkpoint_root, cut_lineage


class Forest(NamedTuple):
    """A graph as trees. Vertices are numbered; a component is a root, or all roots that reach each other.

    vertices: id, number, root, component (of the root), size (vertices of the tree from this one down), loop (has an edge to itself).
    entered: id (number of a vertex), component: where edges to roots lead from the vertex and those below it in its tree.
    links: a, b: edges from component to component, without cycles.
    """

    vertices: DataFrame
    entered: DataFrame
    links: DataFrame


def _steps_up(above: DataFrame) -> list[DataFrame]:
    """Tables (id, to) of the vertices 1, 2, 4, 8 ... steps above, as far as there are any.

    ``above`` holds at most one row (id, to) for each id. Cycles in it are cut: their vertices get no row.
    """
    steps, rows = [above], above.count()
    while rows:
        far = _twice(steps[-1])
        left = far.count()
        if left == rows:  # none of them comes to an end, so all lie on cycles or below
            for _ in range(rows.bit_length() - len(steps)):
                far = _twice(far)
            return _steps_up(cut_lineage(above.join(far.select(F.col("to").alias("id")).distinct(), "id", "left_anti")))
        if left:
            steps.append(far)
        rows = left
    return steps


def _twice(step: DataFrame) -> DataFrame:
    return cut_lineage(step.join(step.select(F.col("id").alias("to"), F.col("to").alias("on")), "to").select("id", F.col("on").alias("to")))


def _up_the_trees(rows: DataFrame, steps: list[DataFrame], merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the ``rows`` of every vertex (column id) with those of all vertices below it in its tree."""
    for step in steps:
        rows = cut_lineage(merged(rows.unionByName(rows.join(step, "id").drop("id").withColumnRenamed("to", "id"))))
    return rows


def strong_components(edges: DataFrame) -> DataFrame:
    """(id, component) of vertices that reach each other over ``edges`` (a, b); the component is the least id.

    Vertices alone in their component may be missing. Each round gives every vertex the least id that reaches it. Those
    that reach that id in turn are its component; an edge between vertices with different ids is on no cycle.
    """
    edges = _on_paths_between_cycles(cut_lineage(edges.where("a <> b").distinct()))
    found = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    while not edges.isEmpty():
        least = cut_lineage(edges.select(F.col("a").alias("id")).distinct().select("id", F.col("id").alias("least"), F.lit(True).alias("new")))
        while not (new := least.where("new")).isEmpty():
            told = new.join(edges, F.col("id") == F.col("a")).groupBy(F.col("b").alias("id")).agg(F.min("least").alias("told"))
            less = F.coalesce(F.col("told") < F.col("least"), F.lit(False))
            least = cut_lineage(least.join(told, "id", "left").select("id", F.when(less, F.col("told")).otherwise(F.col("least")).alias("least"), less.alias("new")))
        ends = [least.select(F.col("id").alias(side), F.col("least").alias(f"least_{side}")) for side in "ab"]
        edges = cut_lineage(edges.join(ends[0], "a").join(ends[1], "b").where("least_a = least_b").select("a", "b", F.col("least_a").alias("component")))
        new = cut_lineage(least.where("id = least").select("id", F.col("least").alias("component")))
        back = new
        while not new.isEmpty():
            new = cut_lineage(edges.join(new.select(F.col("id").alias("b")), "b").select(F.col("a").alias("id"), "component").distinct().join(back, "id", "left_anti"))
            back = cut_lineage(back.union(new))
        found = cut_lineage(found.union(back))
        for side in "ab":
            edges = edges.join(back.select(F.col("id").alias(side)), side, "left_anti")
        edges = _on_paths_between_cycles(cut_lineage(edges.select("a", "b")))
    return found


def _on_paths_between_cycles(edges: DataFrame) -> DataFrame:
    """Drop edges from vertices that none leads to, and to vertices that none leaves, until there are no more of them."""
    rows, left = -1, edges.count()
    while left and left != rows:
        rows = left
        edges = cut_lineage(
            edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b")
        )
        left = edges.count()
    return edges


def forest(vertices: DataFrame, edges: DataFrame) -> Forest:
    """The trees of a graph given as ``vertices(id)`` and ``edges(src, dst)``."""
    numbers = cut_lineage(vertices.select("id").distinct().withColumn("number", F.monotonically_increasing_id()))
    ends = [numbers.select(F.col("id").alias(side), F.col("number").alias(f"{side}_number")) for side in ("src", "dst")]
    links = cut_lineage(edges.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")).distinct())
    others = links.where("src <> dst")
    above = others.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("to"), F.count("*").alias("edges")).where("edges = 1").select("id", "to")
    steps = _steps_up(cut_lineage(above))
    roots = numbers.select("number", F.col("number").alias("root"))
    for step in reversed(steps):
        roots = roots.join(step.select(F.col("id").alias("root"), "to"), "root", "left").select("number", F.coalesce("to", "root").alias("root"))
    roots = cut_lineage(roots)
    sizes = _up_the_trees(numbers.select(F.col("number").alias("id"), F.lit(1).cast("long").alias("size")), steps, lambda rows: rows.groupBy("id").agg(F.sum("size").alias("size")))

    exits = others.join(steps[0].select(F.col("id").alias("dst")), "dst", "left_anti")
    exits = cut_lineage(exits.join(roots.withColumnRenamed("number", "src"), "src").select("src", F.col("root").alias("a"), F.col("dst").alias("b")))
    together = strong_components(exits.select("a", "b"))
    for side in "ab":
        exits = exits.join(together.select(F.col("id").alias(side), "component"), side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    exits = cut_lineage(exits)
    entered = _up_the_trees(exits.select(F.col("src").alias("id"), F.col("b").alias("component")).distinct(), steps, DataFrame.distinct)
    placed = (
        numbers.join(roots, "number").join(sizes.withColumnRenamed("id", "number"), "number")
        .join(together.withColumnRenamed("id", "root"), "root", "left")
        .join(links.where("src = dst").select(F.col("src").alias("number"), F.lit(True).alias("loop")), "number", "left")
        .select("id", "number", "root", F.coalesce("component", "root").alias("component"), "size", F.coalesce("loop", F.lit(False)).alias("loop"))
    )
    return Forest(cut_lineage(placed), entered, cut_lineage(exits.where("a <> b").select("a", "b").distinct()))


def _from_below(rows: DataFrame, links: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the ``rows`` of every component with those of all components that it reaches.

    A component's level is the length of the longest way down from it. Level by level, complete rows are stored and
    passed up each link once.
    """
    spark = rows.sparkSession
    sources, left = [], links
    while not left.isEmpty():
        sources.append(left.select(F.col("a").alias("component"), F.lit(len(sources) + 1).alias("level")).distinct())
        left = cut_lineage(left.join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
    if not sources:
        return rows
    levels = sources[0]
    for one in sources[1:]:
        levels = levels.union(one)
    levels = cut_lineage(levels.groupBy("component").agg(F.max("level").alias("level")))
    up = cut_lineage(links.join(levels.withColumnRenamed("component", "a"), "a").select(F.col("b").alias("component"), F.col("a").alias("to"), "level"))
    own = cut_lineage(rows.join(levels, "component", "left").withColumn("level", F.coalesce("level", F.lit(0))))
    folder = f"{checkpoint_root(spark)}/passed-{uuid.uuid4()}"
    stored = StructType([*rows.schema.fields, StructField("sender", IntegerType()), StructField("level", IntegerType())])
    complete = []
    for level in range(len(sources) + 1):
        here = own.where(F.col("level") == level).drop("level")
        if level:
            passed = spark.read.schema(stored).parquet(folder).where(F.col("level") == level)
            here = merged(here.unionByName(passed.drop("sender", "level")))
        complete.append(cut_lineage(here))
        if level < len(sources):
            complete[-1].join(up, "component").drop("component").withColumnRenamed("to", "component").write.partitionBy("level").parquet(f"{folder}/sender={level}")
    out = complete[0]
    for one in complete[1:]:
        out = out.unionByName(one)
    return out


def _with_reach(trees: Forest, sets: DataFrame, merged: Callable[[DataFrame], DataFrame], counted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """id, reach (other vertices reached) and on_cycle of every vertex.

    ``sets`` holds rows for what each component reaches, itself included; ``merged`` unites them, ``counted`` turns them
    into (component, total). A vertex that enters its own component is on a cycle and reaches what all of the component
    do, and so does a root. Others reach their part of the tree and what they enter. Vertices that enter the same
    components are counted once.
    """
    totals = cut_lineage(counted(sets))
    own = trees.vertices.select(F.col("number").alias("id"), F.col("component").alias("own"))
    part = F.col("component")
    entering = cut_lineage(
        trees.entered.join(own, "id").groupBy("id").agg(
            F.count("*").alias("entries"), F.min(part).alias("first"), F.max(part).alias("last"), F.bit_xor(F.xxhash64(part)).alias("x"),
            F.bit_xor(F.xxhash64(part, F.lit(1))).alias("y"), F.max(part == F.col("own")).alias("returns"),
        )
    )
    alike = ["entries", "first", "last", "x", "y"]
    several = entering.join(trees.vertices.where("number <> root").select(F.col("number").alias("id")), "id", "left_semi").where("entries > 1 and not returns")
    groups = cut_lineage(several.groupBy(*alike).agg(F.min("id").alias("group")))
    parts = trees.entered.join(groups.select(F.col("group").alias("id")), "id", "left_semi")
    united = counted(merged(parts.join(sets, "component").drop("component").withColumnRenamed("id", "component")))
    unions = groups.join(united.select(F.col("component").alias("group"), F.col("total").alias("entered")), "group").drop("group")
    whole = F.coalesce("returns", F.lit(False)) | (F.col("number") == F.col("root"))
    below = F.col("size") + F.when(F.col("entries") == 1, F.col("single")).otherwise(F.coalesce("entered", F.lit(0)))
    return (
        trees.vertices.join(entering.withColumnRenamed("id", "number"), "number", "left")
        .join(totals, "component").join(totals.select(F.col("component").alias("first"), F.col("total").alias("single")), "first", "left")
        .join(unions, alike, "left")
        .select("id", (F.when(whole, F.col("total")).otherwise(below) - 1).alias("reach"), (F.coalesce("returns", F.lit(False)) | F.col("loop")).alias("on_cycle"))
    )


def reach_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: distinct other vertices reachable by a path of at least one edge, and whether it reaches itself.

    Often one component, such as a tangle of cycles near the top, is reached by many and reaches much. Those that reach
    it keep only the component itself in place of all that lies below it.
    """
    trees = forest(vertices, edges)
    weights = cut_lineage(trees.vertices.groupBy("component").agg(F.count("*").alias("weight")))
    pairs = cut_lineage(_from_below(weights.select("component", F.col("component").alias("reached")), trees.links, DataFrame.distinct))
    down = pairs.groupBy("component").agg((F.count("*") - 1).alias("down"))
    up = pairs.groupBy(F.col("reached").alias("component")).agg((F.count("*") - 1).alias("up"))
    busiest = down.join(up, "component").orderBy(F.desc(F.col("down").cast("double") * F.col("up")), "component").first()
    hub = busiest["component"] if busiest else None
    shared = cut_lineage(pairs.where(F.col("component") == hub).select("reached", F.lit(True).alias("shared")))
    weights = cut_lineage(weights.withColumnRenamed("component", "reached").join(shared, "reached", "left").withColumn("shared", F.coalesce("shared", F.lit(False))))
    below_hub = weights.where("shared").agg(F.sum("weight")).first()[0]
    above = pairs.where(F.col("reached") == hub).select("component", F.lit(True).alias("above"))
    sets = pairs.join(above, "component", "left").join(shared, "reached", "left")
    sets = cut_lineage(sets.where((F.col("reached") == hub) | F.col("above").isNull() | F.col("shared").isNull()).select("component", "reached"))

    def counted(rows: DataFrame) -> DataFrame:
        sums = rows.join(weights, "reached").groupBy("component").agg(
            F.sum(F.when(F.col("shared"), 0).otherwise(F.col("weight"))).alias("apart"),
            F.sum(F.when(F.col("shared"), F.col("weight")).otherwise(0)).alias("within"), F.max(F.col("reached") == hub).alias("all"),
        )
        return sums.select("component", (F.col("apart") + F.when(F.col("all"), F.lit(below_hub)).otherwise(F.col("within"))).alias("total"))

    return _with_reach(trees, sets, DataFrame.distinct, counted).select("id", F.col("reach").alias("reachable"), "on_cycle")


def approx_reach(vertices: DataFrame, edges: DataFrame, precision: int = 13) -> DataFrame:
    """``(id, approx_reachable)``: about how many other vertices each one reaches.

    What a component reaches is a distinct-count sketch of 2 to the power of ``precision`` bytes at most, so storage is
    linear in the vertices, where exact counts need pairs. The standard error is about 1.04 / sqrt(2 ** precision).
    """
    trees = forest(vertices, edges)
    own = trees.vertices.groupBy("component").agg(F.hll_sketch_agg(F.xxhash64("id"), precision).alias("sketch"))

    def merged(sets: DataFrame) -> DataFrame:
        return sets.groupBy("component").agg(F.hll_union_agg("sketch").alias("sketch"))

    def counted(sets: DataFrame) -> DataFrame:
        return sets.select("component", F.hll_sketch_estimate("sketch").alias("total"))

    reach = _with_reach(trees, _from_below(own, trees.links, merged), merged, counted)
    return reach.select("id", F.col("reach").cast("double").alias("approx_reachable"))


def cycle_members(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices on a cycle with the least id and the size of their strongly connected component."""
    trees = forest(vertices, edges)
    returning = trees.entered.withColumnRenamed("id", "number").withColumn("returns", F.lit(True))
    # A vertex that is on no cycle but its own loop is a component of its own.
    members = cut_lineage(
        trees.vertices.join(returning, ["number", "component"], "left").where("returns or loop")
        .select("id", F.when(F.col("returns"), F.col("component")).alias("part"), F.when(F.col("returns").isNull(), F.col("number")).alias("alone"))
    )
    parts = members.groupBy("part", "alone").agg(F.min("id").alias("component"), F.count("*").alias("size"))
    both = members.alias("m").join(parts.alias("p"), F.col("m.part").eqNullSafe(F.col("p.part")) & F.col("m.alone").eqNullSafe(F.col("p.alone")))
    return both.select("m.id", "p.component", "p.size")
