"""Cell table jobs over the stream of puts (``cell_mutations``).

Every update of a mutation becomes a stored version; reads resolve the
current version per cell key or sum over versions. See
``gritstone.operators.cells`` for the read order and version rule.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.operators import cells
from gritstone.session import cut_lineage, input_tag, output_path
from gritstone.sources.tables import create_table, drop_table, load

MUTATIONS = "cell_mutations"
USERS = "user_auths"
CELL_STORE = "mutation_cells"
DEFAULT_AS_OF = dt.date(2013, 6, 30)


def all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every cell, a replayed mutation counted once."""
    return cells.versions_of(cells.distinct_mutations(load(spark, data_dir, MUTATIONS)))


def store_versions(versions: DataFrame, path: str, batch: str) -> None:
    """Add versions to the table at ``path`` as ``batch``; only an earlier copy of the same batch is replaced."""
    (
        versions.repartitionByRange("row_id")
        .sortWithinPartitions("row_id", "family", "qualifier", "visibility", "ts")
        .write.mode("overwrite").parquet(f"{path}/batch={batch}")
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions stored at ``path``, each (mutation_id, pos) once even if two batches hold it."""
    return cells.dedupe_versions(spark.read.parquet(path).select(*cells.VERSION_COLUMNS))


def upsert_mutations(spark: SparkSession, mutations: DataFrame, path: str, feed: str) -> str:
    """Add every version that ``mutations`` carry to the cell table at ``path``; returns the folder of their batch.

    The batch is named by ``feed``, where the mutations come from. Applying a feed again changes nothing, and the
    versions of other feeds stay. ``current_cells(read_versions(spark, path))`` reads the newest over all of them.
    """
    batch = input_tag(feed)
    store_versions(cells.versions_of(cells.distinct_mutations(mutations)), path, batch)
    return f"{path}/batch={batch}"


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every put into the stored cell table and read back the current cells of these puts.

    All versions are kept (summing reads need them), also those of puts from other folders.
    """
    path = output_path(spark, "cell_tables", CELL_STORE)
    batch = upsert_mutations(spark, load(spark, data_dir, MUTATIONS), path, data_dir)
    return cells.current_cells(read_versions(spark, batch))


def fetch_cell_columns(spark: SparkSession, data_dir: str,
                       columns: Iterable[tuple[str, str]] = (("cf", "src"), ("cf", "fat"))) -> DataFrame:
    v = cells.select_columns(all_versions(spark, data_dir), list(columns))
    return v.select(*cells.CELL_COLUMNS, "mutation_id")


def row_range_scan(spark: SparkSession, data_dir: str, start: str = "1000", end: str = "1099") -> DataFrame:
    return cells.current_cells(cells.scan_row_range(all_versions(spark, data_dir), start, end))


def visible_cells(spark: SparkSession, data_dir: str, auths=("p1", "p4")) -> DataFrame:
    return cells.current_cells(cells.scan_visible(all_versions(spark, data_dir), list(auths)))


def _public_column(spark: SparkSession, data_dir: str, family: str, qualifier: str) -> DataFrame:
    return cells.public_only(cells.select_columns(all_versions(spark, data_dir), [(family, qualifier)]))


def source_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.value_counts(cells.current_cells(_public_column(spark, data_dir, "cf", "src")))


def source_regex_rows(spark: SparkSession, data_dir: str, pattern: str = ".*Times") -> DataFrame:
    current = cells.current_cells(_public_column(spark, data_dir, "cf", "src"))
    return cells.regex_rows(current, pattern)


def fatality_version_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.sum_versions(_public_column(spark, data_dir, "cf", "fat"))


def dtg_constraint_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accept or reject each mutation; accepted ones are stored, rejected ones sent to a side output."""
    checked = cells.check_date_constraint(load(spark, data_dir, MUTATIONS), as_of)
    path = output_path(spark, "cell_tables", "constrained_cells")
    store_versions(cells.versions_of(checked.filter("accepted")), path, input_tag(data_dir))
    checked.filter(~F.col("accepted")).select("mutation_id", "row_id", "codes", "ts", "updates").write.mode(
        "overwrite"
    ).parquet(output_path(spark, "rejected_mutations", f"batch={input_tag(data_dir)}"))
    return checked.select("mutation_id", "row_id", "accepted", "codes")


def constraint_violation_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cells.violation_summary(load(spark, data_dir, MUTATIONS), as_of)


def visible_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    current = cells.current_cells(cells.select_columns(all_versions(spark, data_dir), [("cf", "trt_lvl")]))
    pairs = cells.user_label_visibility(current, load(spark, data_dir, USERS))
    return current.join(pairs, "visibility").select("user_name", "row_id", "visibility", "value")


def user_visible_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: visible current cells and distinct rows.

    Cells are counted per label. Rows whose cells carry the same set of labels are visible to the same users, so they
    are counted per such set: no list of the rows that each user sees arises.
    """
    current = cells.current_cells(all_versions(spark, data_dir))
    users = load(spark, data_dir, USERS)
    labelled = cut_lineage(
        current.groupBy("row_id", "visibility").agg(F.count(F.lit(1)).alias("k"))
        .groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("visibility", "k"))).alias("labels"))
        .groupBy("labels").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.monotonically_increasing_id())
    )
    per_label = labelled.select("kind", "rows", F.inline("labels"))
    pairs = cut_lineage(cells.user_label_visibility(per_label, users))
    per_kind = per_label.join(pairs, "visibility").groupBy("user_name", "kind").agg(
        F.sum(F.col("k") * F.col("rows")).alias("k"), F.first("rows").alias("rows")
    )
    totals = per_kind.groupBy("user_name").agg(F.sum("k").alias("visible_cells"), F.sum("rows").alias("visible_rows"))
    return users.select("user_name").distinct().join(totals, "user_name", "left").select(
        "user_name",
        F.coalesce("visible_cells", F.lit(0)).cast("long").alias("visible_cells"),
        F.coalesce("visible_rows", F.lit(0)).cast("long").alias("visible_rows"),
    )


def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a cell has held, with the time span in which it was current."""
    return cells.value_history(cells.versions_of(load(spark, data_dir, MUTATIONS)))


def cell_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed event record per row, from its current public cells."""
    return cells.event_records(cells.versions_of(load(spark, data_dir, MUTATIONS)))


def cell_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, create, fill, create and drop a cell table of its own; one row per step with what the table then holds."""
    name = f"cells_{uuid.uuid4().hex}"
    current = cells.current_cells(cells.versions_of(load(spark, data_dir, MUTATIONS)))
    steps = [
        lambda: drop_table(spark, name),
        lambda: create_table(spark, name, current.schema),
        lambda: current.write.insertInto(name, overwrite=True),
        lambda: create_table(spark, name, current.schema),
        lambda: drop_table(spark, name),
    ]
    states = []
    for number, step in enumerate(steps, 1):
        step()
        exists = spark.catalog.tableExists(name)
        states.append((number, exists, spark.table(name).count() if exists else None))
    return spark.createDataFrame(states, "step int, table_exists boolean, cells long")


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

VERSIONS_SQL = """
WITH m AS (SELECT * FROM cell_mutations QUALIFY row_number() OVER (PARTITION BY mutation_id ORDER BY received_at, row_id, ts) = 1),
u AS (SELECT mutation_id, row_id, ts, unnest(updates) AS u, unnest(range(len(updates))) AS pos FROM m)
SELECT mutation_id, pos, row_id, u.family AS family, u.qualifier AS qualifier,
       coalesce(u.visibility, '') AS visibility, ts, u.value AS value
FROM u WHERE u.family IS NOT NULL AND u.qualifier IS NOT NULL AND u.value IS NOT NULL
"""

CURRENT_SQL = f"""
WITH v AS ({VERSIONS_SQL})
SELECT row_id, family, qualifier, visibility, ts, value FROM v
QUALIFY row_number() OVER (PARTITION BY row_id, family, qualifier, visibility ORDER BY ts DESC, mutation_id DESC, pos DESC) = 1
"""

APPLY_CELL_MUTATIONS_SQL = CURRENT_SQL

FETCH_CELL_COLUMNS_SQL = f"""
WITH v AS ({VERSIONS_SQL})
SELECT row_id, family, qualifier, visibility, ts, value, mutation_id FROM v
WHERE (family = 'cf' AND qualifier = 'src') OR (family = 'cf' AND qualifier = 'fat')
"""

ROW_RANGE_SCAN_SQL = f"WITH c AS ({CURRENT_SQL}) SELECT * FROM c WHERE row_id >= '1000' AND row_id <= '1099'"

SOURCE_VALUE_COUNTS_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT value, count(*) AS n FROM c WHERE family = 'cf' AND qualifier = 'src' AND visibility = '' GROUP BY value
"""

SOURCE_REGEX_ROWS_SQL = f"""
WITH c AS ({CURRENT_SQL}),
r AS (SELECT DISTINCT row_id FROM c WHERE family = 'cf' AND qualifier = 'src' AND visibility = ''
      AND regexp_full_match(value, '.*Times'))
SELECT row_id, (SELECT count(*) FROM r) AS total_rows FROM r
"""

FATALITY_VERSION_TOTALS_SQL = f"""
WITH v AS ({VERSIONS_SQL})
SELECT row_id, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total, count(*) AS versions FROM v
WHERE family = 'cf' AND qualifier = 'fat' AND visibility = '' AND regexp_full_match(value, '-?[0-9]+')
GROUP BY row_id
"""

_CODES_SQL = """
WITH m AS (SELECT * FROM cell_mutations QUALIFY row_number() OVER (PARTITION BY mutation_id ORDER BY received_at, row_id, ts) = 1),
u AS (SELECT mutation_id, unnest(updates) AS u FROM m),
d AS (SELECT mutation_id,
        CASE WHEN NOT coalesce(regexp_full_match(u.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                  OR TRY_CAST(try_strptime(u.value, '%Y-%m-%d') AS DATE) IS NULL THEN 2
             WHEN TRY_CAST(try_strptime(u.value, '%Y-%m-%d') AS DATE) > DATE '2013-06-30' THEN 1 END AS code
      FROM u WHERE u.qualifier = 'dtg')
"""

DTG_CONSTRAINT_CHECK_SQL = _CODES_SQL + """
SELECT m.mutation_id, m.row_id,
       count(d.code) = 0 AS accepted,
       coalesce(string_agg(DISTINCT CAST(d.code AS VARCHAR), ',' ORDER BY CAST(d.code AS VARCHAR)), '') AS codes
FROM m LEFT JOIN d ON d.mutation_id = m.mutation_id AND d.code IS NOT NULL
GROUP BY m.mutation_id, m.row_id
"""

CONSTRAINT_VIOLATION_COUNTS_SQL = _CODES_SQL + """
, c AS (SELECT 1 AS code, 'Date cannot be in future' AS description
        UNION ALL SELECT 2, 'Date does not match simple date format yyyy-MM-dd')
SELECT c.code, c.description, count(d.code) AS violations, count(DISTINCT d.mutation_id) AS mutations
FROM c LEFT JOIN d ON d.code = c.code GROUP BY c.code, c.description
"""

STREAM_MUTATIONS_SQL = _CODES_SQL + """
, bad AS (SELECT DISTINCT mutation_id FROM d WHERE code IS NOT NULL),
x AS (SELECT mutation_id, row_id, ts, unnest(updates) AS u, unnest(range(len(updates))) AS pos
      FROM m WHERE mutation_id NOT IN (SELECT mutation_id FROM bad)),
v AS (SELECT mutation_id, pos, row_id, u.family AS family, u.qualifier AS qualifier,
             coalesce(u.visibility, '') AS visibility, ts, u.value AS value
      FROM x WHERE u.family IS NOT NULL AND u.qualifier IS NOT NULL AND u.value IS NOT NULL)
SELECT row_id, family, qualifier, visibility, ts, value FROM v
QUALIFY row_number() OVER (PARTITION BY row_id, family, qualifier, visibility ORDER BY ts DESC, mutation_id DESC, pos DESC) = 1
"""

VERSIONS_SQL = """
SELECT row_id, u.family AS family, u.qualifier AS qualifier, coalesce(u.visibility, '') AS visibility, ts, u.value AS value, mutation_id, i AS pos
FROM (SELECT *, updates[i] AS u FROM cell_mutations, LATERAL (SELECT unnest(range(1, len(updates) + 1)) AS i))
WHERE u.family IS NOT NULL AND u.qualifier IS NOT NULL AND u.value IS NOT NULL
"""

CELL_VALUE_HISTORY_SQL = f"""
WITH v AS ({VERSIONS_SQL}), h AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY row_id, family, qualifier, visibility, ts ORDER BY mutation_id DESC, pos DESC, value DESC) = 1
)
SELECT row_id, family, qualifier, visibility, ts AS valid_from,
       lead(ts) OVER (PARTITION BY row_id, family, qualifier, visibility ORDER BY ts) AS valid_to, value
FROM h
"""

CELL_EVENT_RECORDS_SQL = f"""
WITH v AS ({VERSIONS_SQL}), c AS (
  SELECT * FROM v WHERE visibility = '' AND family = 'cf' AND qualifier IN ('loc', 'dtg', 'type', 'atr', 'src', 'fat', 'trt_lvl')
  QUALIFY row_number() OVER (PARTITION BY row_id, qualifier ORDER BY ts DESC, mutation_id DESC, pos DESC, value DESC) = 1
), r AS (
  SELECT row_id, max(ts) AS updated_ts, {", ".join(f"max(value) FILTER (qualifier = '{q}') AS {q}" for q in cells.EVENT_QUALIFIERS)}
  FROM c GROUP BY row_id
)
SELECT row_id, loc, CASE WHEN regexp_full_match(dtg, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(dtg AS DATE) END AS dtg, type, atr, src,
       CASE WHEN regexp_full_match(fat, '-?[0-9]+') THEN TRY_CAST(fat AS BIGINT) END AS fat, trt_lvl, updated_ts
FROM r
"""
