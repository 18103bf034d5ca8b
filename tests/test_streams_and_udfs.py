"""Streams converge to the batch result across restarts; caller functions
equal their native counterparts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from gritstone.operators import cells
from gritstone.plans import custom, events
from gritstone.streaming import jobs
from rows import assert_same, spark_bag


def _slices(spark, table_path, n, folder):
    """Write a table as ``n`` files in arrival order, returning the file paths."""
    df = spark.read.parquet(table_path)
    ordered = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(*df.columns[:2])))
    paths = []
    for i in range(1, n + 1):
        p = os.path.join(folder, f"part-{i}")
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_mutation_stream_survives_restart(spark, sf_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staged = os.path.join(scratch, "staged")
    parts = _slices(spark, f"{sf_dir}/cell_mutations.parquet", 3, staged)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")

    def arrive(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(incoming, f"{i}-{f}"))

    arrive(0)
    first = jobs.stream_mutation_cells(spark, incoming, store, ckpt, "2013-06-30")
    assert first.count() > 0
    # A restart with the same checkpoint picks up only the new files.
    arrive(1)
    arrive(2)
    final = jobs.stream_mutation_cells(spark, incoming, store, ckpt, "2013-06-30")
    # Running again with nothing new changes nothing.
    again = jobs.stream_mutation_cells(spark, incoming, store, ckpt, "2013-06-30")
    checked = cells.check_date_constraint(spark.read.parquet(f"{sf_dir}/cell_mutations.parquet"), "2013-06-30")
    batch = cells.current_cells(cells.versions_of(checked.filter("accepted")))
    assert_same(spark_bag(final), spark_bag(batch))
    assert_same(spark_bag(again), spark_bag(batch))


def test_fatality_stream_equals_batch(spark, sf_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parts = _slices(spark, f"{sf_dir}/cell_mutations.parquet", 2, os.path.join(scratch, "in"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(incoming, f"{i}-{f}"))
    # Replay the first file under another name: its mutations must count once.
    for f in os.listdir(parts[0]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[0], f), os.path.join(incoming, f"replay-{f}"))
    got = jobs.stream_fatality_sums(spark, incoming, os.path.join(scratch, "s"), os.path.join(scratch, "c"))
    versions = cells.versions_of(cells.distinct_mutations(spark.read.parquet(f"{sf_dir}/cell_mutations.parquet")))
    want = cells.sum_versions(cells.public_only(cells.select_columns(versions, [("cf", "fat")])))
    assert_same(spark_bag(got), spark_bag(want))


def test_row_script_drops_headers(spark, sf_dir):
    got = custom.row_transform_udtf(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/incident_reports.parquet")
    assert got.count() == raw.filter(~F.col("loc").eqNullSafe("LOCATION")).count()
    assert got.filter(F.col("loc") == "LOCATION").count() == 0


def test_scalar_function_in_sql(spark, sf_dir):
    out = custom.scalar_udf_apply(spark, sf_dir)
    assert out.count() == spark.read.parquet(f"{sf_dir}/incident_reports.parquet").count()
    rows = out.select("loc", "place").distinct().collect()
    assert len(rows) > 10
    for r in rows:
        assert r.place == (r.loc and " ".join(w.capitalize() for w in r.loc.strip().split(" "))), r
