"""Bulk ingest jobs over the tab-separated event feed (``ingest_lines``).

``bulk_ingest_events`` is the full pipeline; the other jobs expose its
stages (keys, rejects, deduplication, buckets, metrics) for checking a feed
before a write. See ``gritstone.operators.ingest`` for the stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.functions.keys import FEED_FIELDS, reverse_time, split_feed_line, with_key_columns
from gritstone.operators import ingest
from gritstone.session import input_tag, output_path
from gritstone.sources.tables import load

LINES = "ingest_lines"
SPLITS = "split_points"
CELL_TABLE = "event_cells"


def classified(spark: SparkSession, data_dir: str, key_fn=None) -> DataFrame:
    return ingest.classify_lines(load(spark, data_dir, LINES), key_fn)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(spark, data_dir).filter(F.col("n_fields") == len(FEED_FIELDS))


def _accepted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines with their eight fields (no key computed)."""
    parts = split_feed_line(F.col("line"))
    lines = load(spark, data_dir, LINES).select("file", "offset", parts.alias("_p"))
    return lines.filter(F.size("_p") == len(FEED_FIELDS)).select(
        "file", "offset", *[F.get(F.col("_p"), i).alias(name) for i, name in enumerate(FEED_FIELDS)]
    )


def zorder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = with_key_columns(_accepted_fields(spark, data_dir))
    return acc.select("file", "offset", "lat", "lon", "zorder").filter(F.col("zorder").isNotNull())


def reverse_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _accepted_fields(spark, data_dir)
    return acc.select("file", "offset", "dtg", reverse_time(F.col("dtg")).alias("reverse_time")).filter(
        F.col("reverse_time").isNotNull()
    )


def event_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir).select("file", "offset", "row_id")


def key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.key_rejects(classified(spark, data_dir))


def malformed_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without exactly eight fields, also written to a quarantine folder."""
    bad = ingest.malformed(classified(spark, data_dir))
    bad.write.mode("overwrite").parquet(output_path(spark, "quarantine", "malformed_ingest_lines"))
    return bad


def dedupe_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.keep_one_per_key(classified(spark, data_dir)).select("row_id", "file", "offset", "line", "copies")


def split_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = ingest.keep_one_per_key(classified(spark, data_dir)).select("row_id")
    splits = ingest.sorted_splits(spark, load(spark, data_dir, SPLITS))
    return ingest.assign_buckets(kept, splits)


def split_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = ingest.keep_one_per_key(classified(spark, data_dir)).select("row_id")
    splits = ingest.sorted_splits(spark, load(spark, data_dir, SPLITS))
    return ingest.bucket_summary(kept, splits)


def store_ingest(cls: DataFrame, table_path: str, batch: str, to_bucketed_cells: Callable[[DataFrame], DataFrame],
                 fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Store classified lines as one batch of a cell table and return the batch's cells.

    Malformed lines and key rejects go to a quarantine beside the table, and so do the metrics. Each of the three
    holds one folder per batch, which a re-run replaces as a whole.
    """
    # The classified lines feed three writes; keep them (recomputed from the
    # source if an executor holding them is lost) instead of parsing thrice.
    cls = cls.persist(StorageLevel.MEMORY_AND_DISK)
    kept = ingest.keep_one_per_key(cls, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.write_cells(to_bucketed_cells(kept), table_path, batch)
        ingest.write_rejects(cls, f"{table_path}_quarantine/batch={batch}")
        ingest.ingest_metrics(cls, kept, fields).write.mode("overwrite").parquet(f"{table_path}_metrics/batch={batch}")
    finally:
        kept.unpersist()
        cls.unpersist()
    return ingest.read_cells(cls.sparkSession, table_path, batch)


def run_bulk_ingest(spark: SparkSession, lines: DataFrame, splits_df: DataFrame, table_path: str, feed: str,
                    ingest_ts: int = ingest.DEFAULT_INGEST_TS, key_fn=None) -> DataFrame:
    """Ingest ``lines`` into the cell table at ``table_path`` and return this ingest's cells.

    The table is created by the first write. The batch is named by ``feed`` (where the lines come from) and
    ``ingest_ts``: the same feed ingested again replaces its earlier cells, other feeds keep theirs.
    """
    splits = ingest.sorted_splits(spark, splits_df)
    return store_ingest(
        ingest.classify_lines(lines, key_fn), table_path, f"{input_tag(feed)}-{ingest_ts}",
        lambda kept: ingest.assign_buckets(ingest.to_cells(kept, ingest_ts), splits),
    )


def bulk_ingest_events(spark: SparkSession, data_dir: str, ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    return run_bulk_ingest(
        spark, load(spark, data_dir, LINES), load(spark, data_dir, SPLITS),
        output_path(spark, "cell_tables", CELL_TABLE), data_dir, ingest_ts,
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cls = classified(spark, data_dir)
    return ingest.ingest_metrics(cls, ingest.keep_one_per_key(cls))


def field_value_counts(spark: SparkSession, data_dir: str, pos: int = 0) -> DataFrame:
    """Frequency of each field text at zero-based tab position ``pos``.

    Trailing empty fields are dropped (a line of only tabs has none); lines
    with at most ``pos`` fields are skipped. A map-side partial count per
    value precedes the shuffle, so a hot value costs one record per task.
    """
    lines = load(spark, data_dir, LINES)
    stripped = F.regexp_replace("line", "\t+$", "")
    parts = F.split(stripped, "\t", -1)
    n_fields = F.when(stripped == "", F.lit(0)).otherwise(F.size(parts))
    return (
        lines.select(n_fields.alias("n"), F.get(parts, pos).alias("value"))
        .filter(F.col("n") > pos)
        .groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def ingested_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source values of the ingested cell table, read with no authorisations."""
    cells = bulk_ingest_events(spark, data_dir)
    return (
        cells.filter((F.col("family") == "cf") & (F.col("qualifier") == "src") & (F.col("visibility") == ""))
        .groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def area_event_scan(spark: SparkSession, data_dir: str, latitude: tuple[int, int] = (6, 8), longitude: tuple[int, int] = (5, 7),
                    dates: tuple[str, str] = ("2005-01-01", "2009-12-31")) -> DataFrame:
    """Ingested events in a box of whole degrees and a range of dates, all ends included."""
    return ingest.scan_area(bulk_ingest_events(spark, data_dir), latitude, longitude, dates)


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

# Accepted feed lines with their fields and validity (DuckDB), shared by the key queries.
FEED_SQL = r"""
WITH s AS (
  SELECT file, "offset", line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM ingest_lines
), a AS (
  SELECT file, "offset", line, f[1] AS loc, f[2] AS dtg, f[5] AS lat, f[6] AS lon, f[7] AS src FROM s WHERE len(f) = 8
), c AS (
  SELECT *,
    string_split(lat, '.') AS lp, string_split(lon, '.') AS op,
    CASE WHEN regexp_full_match(dtg, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(dtg, '%Y-%m-%d') AS DATE) END AS d
  FROM a
), v AS (
  SELECT *,
    CASE WHEN len(lp) > 2 THEN 'latitude malformed'
         WHEN NOT regexp_full_match(lp[1], '[+-]?[0-9]+') THEN 'latitude non-numeric'
         WHEN TRY_CAST(lp[1] AS HUGEINT) NOT BETWEEN -90 AND 90 THEN 'latitude out of range'
         WHEN lp[2] <> '' AND (NOT regexp_full_match(lp[2], '[0-9]+') OR TRY_CAST(lp[2] AS INT) IS NULL) THEN 'latitude non-numeric'
         WHEN len(op) > 2 THEN 'longitude malformed'
         WHEN NOT regexp_full_match(op[1], '[+-]?[0-9]+') THEN 'longitude non-numeric'
         WHEN TRY_CAST(op[1] AS HUGEINT) NOT BETWEEN -90 AND 90 THEN 'longitude out of range'
         WHEN op[2] <> '' AND (NOT regexp_full_match(op[2], '[0-9]+') OR TRY_CAST(op[2] AS INT) IS NULL) THEN 'longitude non-numeric'
         WHEN d IS NULL OR d < DATE '1970-01-01' THEN 'date invalid'
    END AS reason
  FROM c
), k AS (
  SELECT *,
    lpad(CAST(TRY_CAST(lp[1] AS INT) + 90 AS VARCHAR), 3, '0') || coalesce(CAST(TRY_CAST(lp[2] AS INT) AS VARCHAR), '') AS la,
    lpad(CAST(TRY_CAST(op[1] AS INT) + 90 AS VARCHAR), 3, '0') || coalesce(CAST(TRY_CAST(op[2] AS INT) AS VARCHAR), '') AS lo
  FROM v
), z AS (
  SELECT *,
    CASE WHEN reason IS NULL OR reason = 'date invalid' THEN
      array_to_string(list_transform(range(1, greatest(length(la), length(lo)) + 1),
        lambda i: substr(rpad(la, CAST(greatest(length(la), length(lo)) AS INT), '0'), i, 1) || substr(rpad(lo, CAST(greatest(length(la), length(lo)) AS INT), '0'), i, 1)), '')
    END AS zorder,
    CASE WHEN d >= DATE '1970-01-01' THEN 9223372036854775807 - CAST(epoch_ms(CAST(d AS TIMESTAMP)) AS BIGINT) END AS reverse_time
  FROM k
)
SELECT *, CASE WHEN reason IS NULL THEN zorder || '_' || CAST(reverse_time AS VARCHAR) END AS row_id FROM z
"""

ZORDER_KEYS_SQL = f"WITH feed AS ({FEED_SQL}) SELECT file, \"offset\", lat, lon, zorder FROM feed WHERE zorder IS NOT NULL"

REVERSE_TIME_KEYS_SQL = (
    f"WITH feed AS ({FEED_SQL}) SELECT file, \"offset\", dtg, reverse_time FROM feed WHERE reverse_time IS NOT NULL"
)

EVENT_ROW_KEYS_SQL = f"WITH feed AS ({FEED_SQL}) SELECT file, \"offset\", row_id FROM feed"

KEY_REJECTS_SQL = f"WITH feed AS ({FEED_SQL}) SELECT file, \"offset\", lat, lon, dtg, reason FROM feed WHERE reason IS NOT NULL"

MALFORMED_INGEST_LINES_SQL = r"""
SELECT file, "offset", line, CAST(len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) AS INT) AS n_fields
FROM ingest_lines WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) <> 8
"""

DEDUPE_ROW_KEYS_SQL = f"""
WITH feed AS ({FEED_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file, "offset") AS rn,
         count(*) OVER (PARTITION BY row_id) AS copies
  FROM feed WHERE row_id IS NOT NULL)
SELECT row_id, file, "offset", line, copies FROM r WHERE rn = 1
"""

SPLIT_BUCKETS_SQL = f"""
WITH d AS ({DEDUPE_ROW_KEYS_SQL}), s AS (SELECT DISTINCT split FROM split_points)
SELECT d.row_id, CAST((SELECT count(*) FROM s WHERE s.split < d.row_id) AS INT) AS bucket FROM d
"""

SPLIT_BUCKET_COUNTS_SQL = f"""
WITH b AS ({SPLIT_BUCKETS_SQL}),
n AS (SELECT CAST(i AS INT) AS bucket FROM range(0, (SELECT count(DISTINCT split) FROM split_points) + 1) t(i))
SELECT n.bucket, count(b.row_id) AS rows, min(b.row_id) AS min_row_id, max(b.row_id) AS max_row_id
FROM n LEFT JOIN b ON b.bucket = n.bucket GROUP BY n.bucket
"""

INGESTED_SOURCE_COUNTS_SQL = f"""
WITH d AS ({DEDUPE_ROW_KEYS_SQL}),
f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9))[7] AS src FROM d)
SELECT src AS value, count(*) AS n FROM f WHERE upper(src) <> 'NULL' GROUP BY src
"""

FIELD_VALUE_COUNTS_SQL = r"""
WITH s AS (SELECT regexp_replace(line, '\t+$', '') AS t FROM ingest_lines),
f AS (SELECT string_split(t, chr(9)) AS p FROM s WHERE t <> '')
SELECT p[1] AS value, count(*) AS n FROM f GROUP BY p[1]
"""

AREA_EVENT_SCAN_SQL = f"""
WITH k AS ({DEDUPE_ROW_KEYS_SQL}), f AS (SELECT row_id, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM k),
t AS (
  SELECT row_id, TRY_CAST(f[5] AS DOUBLE) AS latitude, TRY_CAST(f[6] AS DOUBLE) AS longitude, TRY_CAST(f[2] AS DATE) AS dtg,
         {", ".join(f"CASE WHEN upper(f[{i}]) <> 'NULL' THEN f[{i}] END AS {c}" for i, c in ((1, "loc"), (3, "type"), (4, "atr"), (7, "src")))},
         CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS fat
  FROM f
)
SELECT * FROM t WHERE latitude BETWEEN 6 AND 8 AND longitude BETWEEN 5 AND 7 AND dtg BETWEEN '2005-01-01' AND '2009-12-31'
"""
