"""Bulk ingest of tab-separated event feed lines into a keyed cell table.

The pipeline, all in one lazy plan:

1. ``classify_lines``: split each line (trailing tabs dropped), mark lines
   without exactly eight fields as malformed, build the row key of the rest
   and the first reason a key cannot be built.
2. ``keep_one_per_key``: one line per row key, the smallest (file, offset)
   winning, with the number of copies. Keys include the date, so a key group
   is small; the aggregate is partial (map-side) first.
3. ``to_cells``: one cell per field in family ``cf``; a field whose text is
   ``NULL`` in any case gives no cell, empty text gives a cell.
4. ``assign_buckets``: the sorted range bucket of each row key given split
   points: the number of splits strictly below the key.
5. ``write_cells``: range-partition on the row key, sort within partitions and
   write one folder per bucket inside the ingest's own folder. A re-run replaces
   that folder, so it leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.functions.keys import FEED_FIELDS, split_feed_line, with_key_columns
from gritstone.functions.parsing import strict_iso_date

DEFAULT_INGEST_TS = 1356998400000
CELL_FAMILY = "cf"

CELL_COLUMNS = ["row_id", "family", "qualifier", "visibility", "ts", "value"]
CELL_SCHEMA = "row_id string, family string, qualifier string, visibility string, ts long, value string, bucket int"


def classify_lines(lines: DataFrame, key_fn: Callable[[dict[str, Column]], Column] | None = None,
                   fields: Sequence[str] = FEED_FIELDS, sep: str = "\t") -> DataFrame:
    """Every line with ``n_fields``, ``status`` and, for accepted lines, fields and key.

    ``status`` is ``malformed``, ``key_rejected`` or ``valid``. ``key_fn``
    replaces the geo-temporal key: it receives the field columns by name and
    returns the key column (NULL rejects the line with reason ``key invalid``).
    """
    parts = split_feed_line(F.col("line"), sep)
    n = len(fields)
    with_parts = lines.select("file", "offset", "line", parts.alias("_parts"))
    accepted = F.size("_parts") == n
    typed = with_parts.select(
        "file", "offset", "line",
        F.size("_parts").cast("int").alias("n_fields"),
        *[F.when(accepted, F.get(F.col("_parts"), i)).alias(name) for i, name in enumerate(fields)],
    )
    if key_fn is None:
        keyed = with_key_columns(typed).drop("zorder", "reverse_time")
    else:
        keyed = typed.withColumn("row_id", key_fn({name: F.col(name) for name in fields}))
        keyed = keyed.withColumn("reason", F.when(F.col("row_id").isNull(), F.lit("key invalid")))
    ok = F.col("n_fields") == n
    keyed = keyed.withColumns({
        "row_id": F.when(ok, F.col("row_id")),
        "reason": F.when(ok, F.col("reason")),
    })
    return keyed.withColumn(
        "status",
        F.when(~ok, F.lit("malformed"))
        .when(F.col("reason").isNotNull() | F.col("row_id").isNull(), F.lit("key_rejected"))
        .otherwise(F.lit("valid")),
    )


def malformed(classified: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Lines without exactly one field per name (no key is computed for them)."""
    return classified.filter(F.col("n_fields") != len(fields)).select("file", "offset", "line", "n_fields")


def key_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "key_rejected").select(
        "file", "offset", "lat", "lon", "dtg", F.coalesce("reason", F.lit("key invalid")).alias("reason")
    )


def keep_one_per_key(classified: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """One line per row key: the smallest (file, offset), with ``copies``.

    A line is valid exactly when it has a row key. Lines without one form a group with no keys to count, which is
    dropped afterwards: a filter on the lines would be pushed below the key projection and build every key twice.
    """
    payload = F.struct("file", "offset", "line", *fields)
    best = classified.groupBy("row_id").agg(
        F.min_by(payload, F.struct("file", "offset")).alias("w"), F.count("row_id").alias("copies")
    ).filter(F.col("copies") > 0)
    return best.select("row_id", *[F.col("w")[c].alias(c) for c in ["file", "offset", "line", *fields]], "copies")


def _is_stored(value: Column) -> Column:
    """Whether a field gives a cell: empty text does, NULL and the word NULL do not."""
    return value.isNotNull() & (F.upper(value) != "NULL")


def to_cells(kept: DataFrame, ts: int, fields: Sequence[str] = FEED_FIELDS, family: str = CELL_FAMILY,
             visibility: dict[str, str] | None = None) -> DataFrame:
    """One cell per field of each kept line; fields equal to NULL (any case) are skipped."""
    visibility = visibility or {}
    cells = F.array(*[
        F.struct(F.lit(q).alias("qualifier"), F.lit(visibility.get(q, "")).alias("visibility"), F.col(q).alias("value"))
        for q in fields
    ])
    exploded = kept.select("row_id", F.inline(cells))
    return exploded.filter(_is_stored(F.col("value"))).select(
        "row_id", F.lit(family).alias("family"), "qualifier", "visibility",
        F.lit(ts).cast("long").alias("ts"), "value",
    )


def sorted_splits(spark: SparkSession, splits: DataFrame, col: str = "split") -> list[str]:
    """The distinct split points sorted as text."""
    distinct = splits.select(F.col(col).alias("s")).filter(F.col("s").isNotNull()).distinct()
    return [r["s"] for r in distinct.orderBy("s").collect()]


def bucket_of(key: Column, splits: Sequence[str]) -> Column:
    """Number of the sorted ``splits`` strictly below ``key`` (byte-wise), i.e. buckets 0..len(splits).

    A binary search: each step adds a power of two where the split that far up is still below the key. The splits enter
    the plan as one text, which the optimizer turns into one constant array.
    """
    if not splits:
        return F.lit(0)
    points = F.from_json(F.lit(json.dumps(list(splits))), "array<string>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(splits).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(F.get(points, below + step - 1) < key, below + step).otherwise(below))


def assign_buckets(df: DataFrame, splits: Sequence[str], key: str = "row_id") -> DataFrame:
    return df.withColumn("bucket", bucket_of(F.col(key), splits))


def bucket_summary(kept: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Rows and key range of every bucket, empty buckets included.

    Each bucket gets one line that counts for nothing, so that no join is needed to find the empty ones.
    """
    every = kept.sparkSession.range(0, len(splits) + 1).select(
        F.lit(None).cast("string").alias("row_id"), F.col("id").cast("int").alias("bucket"), F.lit(0).alias("n")
    )
    keys = assign_buckets(kept.select("row_id"), splits).withColumn("n", F.lit(1))
    return keys.unionByName(every).groupBy("bucket").agg(
        F.sum("n").alias("rows"), F.min("row_id").alias("min_row_id"), F.max("row_id").alias("max_row_id")
    )


def ingest_metrics(classified: DataFrame, kept: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Six counts that reconcile an ingest: lines = malformed + key_rejected + duplicates + ingested."""
    per_line = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "key_rejected").alias("key_rejected"),
    )
    stored = sum((_is_stored(F.col(name)).cast("long") for name in fields), F.lit(0))
    per_key = kept.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates"),
        F.count(F.lit(1)).alias("ingested"),
        F.coalesce(F.sum(stored), F.lit(0)).alias("cells"),
    )

    def rows(counts: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("n")) for c in counts.columns]
        return counts.select(F.inline(F.array(*pairs)))

    return rows(per_line).unionByName(rows(per_key))


def write_cells(cells: DataFrame, path: str, batch: str) -> None:
    """Store bucketed cells as ``batch`` of the table at ``path``, replacing that batch as a whole and no other.

    Rows are range-partitioned on the row key (so buckets, being key ranges,
    are spread over many tasks rather than one task each) and sorted within
    each partition, so every written file is sorted by row key.
    """
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        cells.repartitionByRange(n, "row_id")
        .sortWithinPartitions("bucket", "row_id", "family", "qualifier", "visibility")
        .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch={batch}")
    )


def read_cells(spark: SparkSession, path: str, batch: str | None = None) -> DataFrame:
    """The cells of one batch, or of the whole table."""
    folder = path if batch is None else f"{path}/batch={batch}"
    return spark.read.schema(CELL_SCHEMA).parquet(folder).select(*CELL_COLUMNS, "bucket")


def write_rejects(classified: DataFrame, path: str) -> None:
    """Quarantine malformed lines and key rejects, one folder per kind, with reasons."""
    bad = classified.filter(F.col("status") != "valid").select(
        "status", "file", "offset", "line", "n_fields",
        F.when(F.col("status") == "malformed", F.format_string("%d fields", F.col("n_fields")))
        .otherwise(F.coalesce("reason", F.lit("key invalid"))).alias("reason"),
    )
    bad.write.mode("overwrite").partitionBy("status").parquet(path)


def scan_area(cells: DataFrame, latitude: tuple[int, int], longitude: tuple[int, int], dates: tuple[str, str]) -> DataFrame:
    """Events of an ingested cell table in a box of whole degrees and a range of dates, all ends included.

    Interleaved digits keep the order of both coordinates, so every key in the box lies between those of its corners.
    That range reaches the Parquet scan, whose files are sorted by key; then the coordinates themselves decide.
    """
    low, high = (
        "".join(a + b for a, b in zip(f"{lat + 90:03d}", f"{lon + 90:03d}", strict=True))
        for lat, lon in zip(latitude, longitude, strict=True)
    )
    near = cells.where((F.col("row_id") >= low) & (F.col("row_id") < high + "~"))
    events = near.groupBy("row_id").agg(*[F.max(F.when(F.col("qualifier") == name, F.col("value"))).alias(name) for name in FEED_FIELDS])
    return events.select(
        "row_id", F.col("lat").try_cast("double").alias("latitude"), F.col("lon").try_cast("double").alias("longitude"),
        strict_iso_date(F.col("dtg")).alias("dtg"), "loc", "type", "atr", "src",
        F.when(F.col("fat").rlike(r"^[0-9]+\z"), F.col("fat").try_cast("long")).alias("fat"),
    ).where(F.col("latitude").between(*latitude) & F.col("longitude").between(*longitude)).where(
        F.col("dtg").between(*[F.lit(day).cast("date") for day in dates])
    )
