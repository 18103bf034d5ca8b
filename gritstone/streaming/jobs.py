"""The cell-put, web-log and feed jobs run as Structured Streaming queries.

Every stream uses the same restart-safe shape: ``foreachBatch`` writes the
micro-batch's output into its own ``batch=<id>`` folder, so a batch replayed
after a failure overwrites exactly what it wrote before, and the query's
checkpoint records progress. It lies beside the stored batches, in a place that
does not depend on the session, so a new session goes on where the last stopped. Results are read from the stored batches and
merged with the same operators as the batch jobs, deduplicating on the
record identity (mutation id, line position), so late and replayed records
are applied once and arrival order does not change the result.

``run_available`` processes everything available now and stops; a service
would use a processing-time trigger on the same query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.operators import cells, ingest
from gritstone.plans import cells as cell_jobs
from gritstone.session import input_tag, output_path
from gritstone.sources.tables import load, table_path
from gritstone.streaming.blocks import MergedBlocks

NEWEST_SCHEMA = (
    "row_id string, family string, qualifier string, visibility string, "
    "newest struct<ts: bigint, mutation_id: bigint, pos: int, value: string>"
)


def source_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table, with the schema taken from the table."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        # A table stored as one file: stream its folder, admitting only that file name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under ``batch=<id>``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all input available now through ``handler`` and wait for the end."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _locations(spark: SparkSession, name: str, source: str):
    """Where a stream keeps its progress and its results, the same in every session."""
    root = output_path(spark, "streams", f"{name}-{input_tag(source)}")
    return f"{root}/progress", f"{root}/results"


def stream_mutation_cells(spark: SparkSession, source: str, store: str, checkpoint: str, as_of) -> DataFrame:
    """Check each micro-batch of puts against the date constraint, store every version of the accepted cells, and
    send rejected mutations with their codes to a side output.

    A mutation id seen in several batches is resolved on read exactly as in the batch job (first arrival wins), so
    replays and late copies apply once, also where the first copy holds no value. Returns the current accepted cells.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = cells.check_date_constraint(batch, as_of).withColumn("arrival", cells.arrival()).persist()
        accepted = checked.filter("accepted")
        versions = cells.versions_of(accepted).join(accepted.select("mutation_id", "arrival"), "mutation_id")
        write_batch(versions, f"{store}/cells", batch_id)
        write_batch(checked.select("mutation_id", "arrival"), f"{store}/arrivals", batch_id)
        write_batch(checked.filter(~F.col("accepted")).select("mutation_id", "row_id", "codes", "arrival"),
                    f"{store}/rejected", batch_id)
        checked.unpersist()

    run_available(source_stream(spark, source), handle, checkpoint)
    versions, seen = spark.read.parquet(f"{store}/cells"), spark.read.parquet(f"{store}/arrivals")
    first = seen.groupBy("mutation_id").agg(F.min("arrival").alias("arrival"))
    return cells.current_cells(cells.dedupe_versions(versions.join(first, ["mutation_id", "arrival"])))


def stream_mutations(spark: SparkSession, data_dir: str, as_of=dt.date(2013, 6, 30)) -> DataFrame:
    source = table_path(data_dir, cell_jobs.MUTATIONS)
    checkpoint, store = _locations(spark, f"mutations-{as_of}", source)
    return stream_mutation_cells(spark, source, store, checkpoint, as_of)


def stream_timely_cells(spark: SparkSession, source: str, store: str, checkpoint: str, as_of, max_delay: dt.timedelta,
                        max_files: int | None = None) -> DataFrame:
    """The current cells of all puts that arrived at most ``max_delay`` after their timestamp and keep the date constraint.

    Lateness is a matter of the put alone, not of what the stream has seen before, so batches may come in any size and
    order. Late puts, and rejected ones that are not late, go whole to side outputs. Of the rest only the newest version
    of each cell is kept, in merged blocks; a put that is seen again changes nothing. A put without timestamp or arrival
    is not late.
    """
    delay = F.unix_micros("received_at") - F.col("ts") * 1000
    late = F.coalesce(delay > int(max_delay / dt.timedelta(microseconds=1)), F.lit(False))
    blocks = MergedBlocks(spark, f"{store}/cells", cells.newest_versions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        codes = F.when(~F.col("late"), cells.violated_codes(F.col("updates"), as_of))
        checked = batch.withColumn("late", late).withColumn("codes", codes).persist()
        rejected = F.coalesce(F.size("codes") > 0, F.lit(False))
        write_batch(checked.filter("late").drop("late", "codes"), f"{store}/late", batch_id)
        write_batch(checked.filter(rejected).drop("late"), f"{store}/rejected", batch_id)
        versions = cells.versions_of(checked.filter(~F.col("late") & ~rejected))
        newest = F.struct("ts", "mutation_id", "pos", "value").alias("newest")
        blocks.add(versions.select(*cells.CELL_KEY, newest), batch_id)
        checked.unpersist()

    run_available(source_stream(spark, source, max_files), handle, checkpoint)
    return blocks.read(NEWEST_SCHEMA).select(*cells.CELL_KEY, "newest.ts", "newest.value")


def stream_mutations_late_window(spark: SparkSession, data_dir: str, as_of=dt.date(2013, 6, 30),
                                 max_delay: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Current cells from a stream of puts with a bound on lateness; late and rejected puts are stored aside."""
    source = table_path(data_dir, cell_jobs.MUTATIONS)
    checkpoint, store = _locations(spark, f"timely-{as_of}-{max_delay.total_seconds():.0f}s", source)
    return stream_timely_cells(spark, source, store, checkpoint, as_of, max_delay)


def stream_country_counts(spark: SparkSession, source: str, lookup: DataFrame, store: str,
                          checkpoint: str) -> DataFrame:
    """Per micro-batch, request counts per country from the stream joined to a static
    lookup; the running total is the sum over merged blocks of batches."""
    pairs = lookup.select("ip", "country").filter(F.col("ip").isNotNull())
    blocks = MergedBlocks(spark, store, lambda parts: parts.groupBy("country").agg(F.sum("requests").alias("requests")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_ip = batch.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("k"))
        blocks.add(per_ip.join(pairs, "ip").select("country", F.col("k").alias("requests")), batch_id)

    run_available(source_stream(spark, source), handle, checkpoint)
    return blocks.read("country string, requests long")


def stream_weblog_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "weblog_entries")
    lookup_path = table_path(data_dir, "ip_countries")
    checkpoint, store = _locations(spark, "country-requests", source + "|" + lookup_path)
    return stream_country_counts(spark, source, spark.read.parquet(lookup_path), store, checkpoint)


def stream_feed_ingest(spark: SparkSession, source: str, splits: list[str], store: str, checkpoint: str,
                       ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    """Key and validate each micro-batch of feed lines, quarantine the bad ones as they
    arrive, and keep the valid ones; the cells are those of the smallest (file, offset)
    line per key over everything stored so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cls = ingest.classify_lines(batch).persist()
        write_batch(cls.filter(F.col("status") == "valid").drop("status", "reason"), f"{store}/valid", batch_id)
        write_batch(cls.filter(F.col("status") != "valid").select("status", "file", "offset", "line", "reason"),
                    f"{store}/quarantine", batch_id)
        cls.unpersist()

    run_available(source_stream(spark, source), handle, checkpoint)
    valid = spark.read.parquet(f"{store}/valid").drop("batch").dropDuplicates(["file", "offset"])
    kept = ingest.keep_one_per_key(valid.withColumn("status", F.lit("valid")))
    return ingest.assign_buckets(ingest.to_cells(kept, ingest_ts), splits)


def stream_ingest_events(spark: SparkSession, data_dir: str, ingest_ts: int = ingest.DEFAULT_INGEST_TS) -> DataFrame:
    source = table_path(data_dir, "ingest_lines")
    splits = ingest.sorted_splits(spark, load(spark, data_dir, "split_points"))
    checkpoint, store = _locations(spark, "feed-ingest", source)
    return stream_feed_ingest(spark, source, splits, store, checkpoint, ingest_ts)


def stream_fatality_sums(spark: SparkSession, source: str, store: str, checkpoint: str) -> DataFrame:
    """Keep each micro-batch of puts; totals sum the public ``cf:fat`` versions of every
    stored mutation, a mutation id seen in several batches counted once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*cells.MUTATION_COLUMNS), store, batch_id)

    run_available(source_stream(spark, source), handle, checkpoint)
    stored = spark.read.parquet(store).select(*cells.MUTATION_COLUMNS)
    versions = cells.versions_of(cells.distinct_mutations(stored))
    return cells.sum_versions(cells.public_only(cells.select_columns(versions, [("cf", "fat")])))


def stream_fatality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, cell_jobs.MUTATIONS)
    checkpoint, store = _locations(spark, "fatality-totals", source)
    return stream_fatality_sums(spark, source, store, checkpoint)



STREAM_MUTATIONS_LATE_WINDOW_SQL = """
WITH timely AS (
  SELECT * FROM cell_mutations
  WHERE NOT coalesce(epoch_us(received_at) - ts * 1000 > 7 * 86400000000, false)
), checked AS (
  SELECT *, len(list_filter(updates, lambda u: coalesce(u.qualifier = 'dtg', false) AND NOT coalesce(
      regexp_full_match(u.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(u.value AS DATE) <= DATE '2013-06-30', false))) AS bad
  FROM timely
), versions AS (
  SELECT mutation_id, row_id, ts, unnest(updates) AS u, unnest(range(len(updates))) AS pos FROM checked WHERE bad = 0
)
SELECT row_id, u.family AS family, u.qualifier AS qualifier, coalesce(u.visibility, '') AS visibility, ts, u.value AS value
FROM versions WHERE u.family IS NOT NULL AND u.qualifier IS NOT NULL AND u.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id, u.family, u.qualifier, coalesce(u.visibility, '')
  ORDER BY ts DESC NULLS LAST, mutation_id DESC NULLS LAST, pos DESC, u.value DESC) = 1
"""
