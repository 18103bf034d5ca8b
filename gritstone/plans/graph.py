"""Org-chart graph jobs over ``org_lines`` adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.operators import graph
from gritstone.sources.tables import load

LINES = "org_lines"


def org_graph(spark: SparkSession, data_dir: str):
    return graph.adjacency_to_graph(load(spark, data_dir, LINES))


def _endpoint_id(spark: SparkSession, data_dir: str, last: bool) -> str | None:
    """The vertex id on the first (or last) parsed line by (file, offset)."""
    lines = load(spark, data_dir, LINES)
    stripped = F.regexp_replace("line", "\r?\t*\r?$", "")
    parts = F.split(stripped, "\t", -1)
    parsed = lines.select("file", "offset", parts.alias("p")).filter(F.size("p") >= 3)
    order = [F.col("file").desc(), F.col("offset").desc()] if last else [F.col("file"), F.col("offset")]
    row = parsed.orderBy(*order).select(F.get(F.col("p"), 0).alias("id")).head()
    return row["id"] if row else None


def org_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, edges = org_graph(spark, data_dir)
    return edges


def org_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    owners, vertices, edges = org_graph(spark, data_dir)
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    flagged = owners.select("id", F.lit(True).alias("has_line"))
    return (
        vertices.join(flagged, "id", "left").join(out_deg, "id", "left").join(in_deg, "id", "left")
        .select(
            "id", F.coalesce("has_line", F.lit(False)).alias("has_line"),
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        )
    )


def hop_distances(spark: SparkSession, data_dir: str, source: str | None = None,
                  include_source: bool = False) -> DataFrame:
    _, vertices, edges = org_graph(spark, data_dir)
    source = source if source is not None else _endpoint_id(spark, data_dir, last=False)
    return graph.shortest_hops(vertices, edges, source, include_source)


def path_exists(spark: SparkSession, data_dir: str, source: str | None = None, dest: str | None = None) -> DataFrame:
    _, vertices, edges = org_graph(spark, data_dir)
    source = source if source is not None else _endpoint_id(spark, data_dir, last=False)
    dest = dest if dest is not None else _endpoint_id(spark, data_dir, last=True)
    return graph.path_exists(vertices, edges, source, dest)


def hop_level_counts(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    hops = hop_distances(spark, data_dir, source)
    return hops.groupBy("hops").agg(F.count(F.lit(1)).cast("long").alias("vertices"))


def reachable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vertices, edges = org_graph(spark, data_dir)
    return graph.reach_counts(vertices, edges)


def cycle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices on a cycle, with the least id and the size of their strongly connected component."""
    _, vertices, edges = org_graph(spark, data_dir)
    return graph.cycle_members(vertices, edges)


def org_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's influence in the org chart: people count for more when those below them do."""
    _, vertices, edges = org_graph(spark, data_dir)
    return graph.influence(vertices, edges)


def approx_reachable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many others everyone in the deep org chart reaches, without the pairs that exact counts need."""
    _, vertices, edges = graph.adjacency_to_graph(load(spark, data_dir, "deep_org_lines"))
    return graph.approx_reach(vertices, edges)


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

EDGES_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(line, '\r?\t*\r?$', ''), chr(9)) AS f FROM org_lines),
l AS (SELECT f[1] AS id, CASE WHEN instr(f[3], ':') > 0 THEN substr(f[3], instr(f[3], ':') + 1) END AS t FROM p WHERE len(f) >= 3)
SELECT DISTINCT id AS src, dst FROM (SELECT id, unnest(string_split(t, ',')) AS dst FROM l WHERE t IS NOT NULL)
WHERE dst <> '' AND dst <> 'none'
"""

ORG_GRAPH_EDGES_SQL = EDGES_SQL

ORG_VERTICES_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(line, '\r?\t*\r?$', ''), chr(9)) AS f FROM org_lines),
o AS (SELECT DISTINCT f[1] AS id FROM p WHERE len(f) >= 3),
e AS (""" + EDGES_SQL + r"""),
v AS (SELECT id FROM o UNION SELECT dst FROM e)
SELECT v.id, v.id IN (SELECT id FROM o) AS has_line,
  (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree
FROM v
"""

REACHABLE_COUNTS_SQL = r"""
WITH RECURSIVE e AS (""" + EDGES_SQL + r"""),
p AS (SELECT string_split(regexp_replace(line, '\r?\t*\r?$', ''), chr(9)) AS f FROM org_lines),
v AS (SELECT f[1] AS id FROM p WHERE len(f) >= 3 UNION SELECT dst FROM e),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src)
SELECT v.id,
  (SELECT count(*) FROM r WHERE r.src = v.id AND r.dst <> v.id) AS reachable,
  EXISTS (SELECT 1 FROM r WHERE r.src = v.id AND r.dst = v.id) AS on_cycle
FROM v
"""

CYCLE_MEMBERS_SQL = r"""
WITH RECURSIVE e AS (""" + EDGES_SQL + r"""),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src),
m AS (SELECT a.src, a.dst FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src)
SELECT src AS id, min(dst) AS component, count(*) AS size FROM m GROUP BY src
"""
