"""Directed graphs held as ``vertices(id)`` and ``edges(src, dst)`` DataFrames.

Traversals are level-synchronous frontier loops: each level is one join of
the frontier with the edges, an anti-join with what is already known, and a
checkpoint into the shared checkpoint folder so the plan does not grow with
the number of levels and a lost executor recomputes one level only. The
driver asks only whether the frontier is empty; the graph stays distributed.

Every loop ends by itself: each level must add something new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gritstone.operators.reach import approx_reach as approx_reach
from gritstone.operators.reach import cycle_members as cycle_members
from gritstone.operators.reach import reach_counts as reach_counts
from gritstone.session import cut_lineage

def adjacency_to_graph(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse ``<id>\\t<role>\\t<label>:<t1>,<t2>,...`` lines.

    Returns ``(owners, vertices, edges)``: the ids that have a line, every
    vertex (ids and targets), and the distinct edges. A trailing carriage
    return and trailing tabs are dropped; lines with fewer than three fields
    are skipped; ``none`` and empty targets are dropped.
    """
    stripped = F.regexp_replace(F.col(line_col), "\r?\t*\r?$", "")
    parts = F.split(stripped, "\t", -1)
    parsed = lines.select(parts.alias("p")).filter(F.size("p") >= 3)
    listed = F.get(F.col("p"), 2)
    colon = F.instr(listed, ":")
    targets_text = F.when(colon > 0, F.expr("substr(p[2], instr(p[2], ':') + 1)"))
    targets = F.filter(F.split(targets_text, ",", -1), lambda t: (t != "") & (t != "none"))
    owners_targets = parsed.select(F.get(F.col("p"), 0).alias("id"), targets.alias("targets"))
    owners = owners_targets.select("id").distinct()
    edges = owners_targets.select(F.col("id").alias("src"), F.explode("targets").alias("dst")).distinct()
    vertices = owners.unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return owners, vertices, edges


def _frontier_loop(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, hops)`` of every vertex reachable from the vertices in ``start``
    (hops counted from 1 for ``start``'s direct targets).

    One checkpoint per level: the reached set with its hop counts; the next
    frontier is the slice of it found in the last level.
    """
    edges = cut_lineage(edges)
    reached = cut_lineage(start.select("id").distinct().withColumn("hops", F.lit(1)))
    level = 1
    frontier = reached
    while frontier.limit(1).count() > 0:
        nxt = (
            frontier.join(edges, frontier["id"] == edges["src"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .withColumn("hops", F.lit(level + 1))
        )
        reached = cut_lineage(reached.unionByName(nxt))
        level += 1
        frontier = reached.filter(F.col("hops") == level).select("id", "hops")
    return reached


def shortest_hops(vertices: DataFrame, edges: DataFrame, source: str, include_source: bool = False) -> DataFrame:
    """Least number of edges on a directed path of at least one edge from ``source``.

    Every vertex gets a row; ``hops`` is NULL and ``label`` ``no path`` when
    unreachable. The source gets the length of its shortest cycle, or 0 with
    ``include_source``.
    """
    first = edges.filter(F.col("src") == source).select(F.col("dst").alias("id"))
    reached = _frontier_loop(first, edges)
    out = vertices.join(reached, "id", "left")
    hops = F.col("hops")
    if include_source:
        hops = F.when(F.col("id") == source, F.lit(0)).otherwise(hops)
    return out.select(
        "id", hops.cast("int").alias("hops"),
    ).withColumn("label", F.coalesce(F.col("hops").cast("string"), F.lit("no path")))


def path_exists(vertices: DataFrame, edges: DataFrame, source: str, dest: str) -> DataFrame:
    """One row: whether each endpoint is a vertex and whether a path of at least one edge joins them.

    The search stops at the first level that reaches ``dest``.
    """
    spark = vertices.sparkSession
    found = vertices.filter(F.col("id").isin(source, dest)).select("id").distinct().collect()
    ids = {r["id"] for r in found}
    source_found, dest_found = source in ids, dest in ids
    connected = False
    if source_found and dest_found:
        frontier = cut_lineage(edges.filter(F.col("src") == source).select(F.col("dst").alias("id")).distinct())
        reached = frontier
        level = 1
        while True:
            if frontier.filter(F.col("id") == dest).limit(1).count() > 0:
                connected = True
                break
            if frontier.limit(1).count() == 0:
                break
            nxt = (
                frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
                .join(reached, "id", "left_anti")
            )
            frontier = cut_lineage(nxt)
            reached = cut_lineage(reached.unionByName(frontier))
            level += 1
    return spark.createDataFrame(
        [(source, dest, source_found, dest_found, connected)],
        "source string, dest string, source_found boolean, dest_found boolean, connected boolean",
    )


def transitive_closure(edges: DataFrame, rewrite_every: int = 4) -> DataFrame:
    """All ``(src, dst)`` pairs joined by a directed path of at least one edge.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge and keeps the new ones. Every round's new pairs
    are checkpointed; the pairs found so far are one checkpointed frame plus
    the rounds since it was last rewritten, so the large frame is rewritten
    only every ``rewrite_every`` rounds. Its size is the sum of the reach of
    every vertex, so it suits small graphs, such as the cycles of a large one.
    """
    base = known = cut_lineage(edges.select("src", "dst").distinct())
    recent: list[DataFrame] = []
    delta = known
    level = 1
    e = base.select(F.col("src").alias("mid"), F.col("dst").alias("nxt"))

    def found() -> DataFrame:
        out = known
        for r in recent:
            out = out.unionByName(r)
        return out

    while delta.limit(1).count() > 0:
        step = (
            delta.join(e, delta["dst"] == e["mid"])
            .select(F.col("src"), F.col("nxt").alias("dst"))
            .distinct()
            .join(found(), ["src", "dst"], "left_anti")
        )
        delta = cut_lineage(step)
        recent.append(delta)
        if len(recent) >= rewrite_every:
            known, recent = cut_lineage(found()), []
        level += 1
    return found()


def cycle_components(closure: DataFrame) -> DataFrame:
    """Vertices on a cycle with their strongly connected component (least id) and its size.

    Two vertices share a component when each reaches the other, so the
    component of ``v`` is the set of ``u`` with both ``(v, u)`` and ``(u, v)``
    in the closure; ``v`` is on a cycle exactly when ``(v, v)`` is.
    """
    back = closure.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = closure.join(back, ["src", "dst"], "inner")
    return mutual.groupBy(F.col("src").alias("id")).agg(
        F.min("dst").alias("component"), F.count(F.lit(1)).cast("long").alias("size")
    )


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """``(id, rank)``: vertices count for more when those below them do; ranks are positive and sum to 1.

    Each vertex hands ``damping`` of its rank in equal shares to the vertices with an edge to it, and all vertices get an
    equal share of what is left over. That share only scales the ranks, so it is set to one until the end. Each round
    hands on only what arrived in the round before; the loop ends when less than ``tolerance`` could still be handed on,
    while every vertex has one or more. Rounds join by sorting: a broadcast would take a table through the driver each time.
    """
    above = edges.groupBy("dst").agg((damping / F.count("*")).alias("share"))
    shares = cut_lineage(edges.join(above, "dst").select("dst", F.col("src").alias("to"), "share"))
    arrived = cut_lineage(vertices.select("id", F.lit(1.0).alias("rank")))
    rounds = [arrived]
    while True:
        arrived = cut_lineage(
            arrived.join(shares.hint("merge"), F.col("id") == F.col("dst")).groupBy(F.col("to").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
        )
        left = arrived.agg(F.sum("rank")).first()[0]
        if not left:
            break
        rounds.append(arrived)
        if left * damping / (1 - damping) < tolerance:
            break
    gathered = rounds[0]
    for one in rounds[1:]:
        gathered = gathered.union(one)
    ranks = cut_lineage(gathered.groupBy("id").agg(F.sum("rank").alias("rank")))
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
