"""Stored cell tables: what a second ingest, another feed, a replay and a new session leave in them."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from gritstone.operators import cells, ingest
from gritstone.plans import cells as cell_jobs
from gritstone.plans import custom, events
from gritstone.plans import ingest as ingest_jobs
from gritstone.session import output_root
from gritstone.streaming import jobs
from rows import assert_same, spark_bag

LINES = "file string, offset long, line string"


def _feed(spark, days, lat="10"):
    """Made-up feed lines, one a day, at one latitude."""
    rows = [("f", i, f"Kara\t2012-01-{d:02d}\tRiot\tNULL\t{lat}.{i}\t20.5\tTimes\t") for i, d in enumerate(days)]
    return spark.createDataFrame([(f, i, line + "3") for f, i, line in rows], LINES)


def _splits(spark, *points):
    return spark.createDataFrame([(p,) for p in points], "split string")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="stored-", dir="/tmp")


def test_second_ingest_replaces_the_first(spark, folder):
    table = f"{folder}/cells"
    few, many = _splits(spark, "11"), _splits(spark, "110", "1110", "112")
    large = ingest_jobs.run_bulk_ingest(spark, _feed(spark, range(1, 20)), many, table, "a")
    assert large.count() == 19 * 7  # the field NULL gives no cell
    again = ingest_jobs.run_bulk_ingest(spark, _feed(spark, range(1, 20)), few, table, "a")
    assert again.count() == 19 * 7
    small = ingest_jobs.run_bulk_ingest(spark, _feed(spark, [5]), few, table, "a")
    assert small.count() == 7
    other = ingest_jobs.run_bulk_ingest(spark, _feed(spark, [5, 6], lat="11"), few, table, "b")
    assert other.count() == 14
    assert ingest.read_cells(spark, table).count() == 21


def test_ingest_without_valid_lines(spark, folder):
    bad = spark.createDataFrame([("f", 0, "only\tthree\tfields")], LINES)
    got = ingest_jobs.run_bulk_ingest(spark, bad, _splits(spark, "11"), f"{folder}/cells", "a")
    assert got.count() == 0
    assert spark.read.parquet(f"{folder}/cells_quarantine").first().reason == "3 fields"
    metrics = {r.metric: r.n for r in spark.read.parquet(f"{folder}/cells_metrics").collect()}
    assert metrics == {"lines": 1, "malformed": 1, "key_rejected": 0, "duplicates": 0, "ingested": 0, "cells": 0}


def test_ingested_files_are_sorted(spark, folder, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/ingest_lines.parquet")
    splits = spark.read.parquet(f"{sf_dir}/split_points.parquet")
    ingest_jobs.run_bulk_ingest(spark, lines, splits, f"{folder}/cells", "a")
    files = glob.glob(f"{folder}/cells/*/*/*.parquet")
    assert len(files) > 3
    for f in files:
        keys = pq.ParquetFile(f).read(["row_id"])["row_id"].to_pylist()
        assert keys == sorted(keys), f


def test_metrics_reconcile(spark, sf_dir):
    n = {r.metric: r.n for r in ingest_jobs.ingest_metrics(spark, sf_dir).collect()}
    assert n["lines"] == n["malformed"] + n["key_rejected"] + n["duplicates"] + n["ingested"]
    assert n["duplicates"] > 0 and n["cells"] == ingest_jobs.bulk_ingest_events(spark, sf_dir).count()


def test_delimited_ingest_stores_cells_and_rejects(spark, folder):
    lines = spark.createDataFrame([("f", 0, "a|1|x"), ("f", 2, "b|2"), ("f", 4, "|3|y")], LINES)
    got = custom.ingest_delimited(lines, "id,n:p1,word:p2", ["id"], f"{folder}/t", "a", sep="|", ingest_ts=5)
    want = {("a", "cf", "id", "", 5, "a"), ("a", "cf", "n", "p1", 5, "1"), ("a", "cf", "word", "p2", 5, "x")}
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r)[1:] for r in ingest.read_cells(spark, f"{folder}/t").drop("bucket").collect()} == {w[1:] for w in want}
    bad = {(r.line, r.reason) for r in spark.read.parquet(f"{folder}/t_quarantine").collect()}
    assert bad == {("b|2", "2 fields"), ("|3|y", "key invalid")}


def test_puts_of_two_feeds_are_merged(spark, folder):
    kind = ("mutation_id string, row_id string, ts long, received_at timestamp, "
            "updates array<struct<family string, qualifier string, visibility string, value string>>")

    def puts(*rows):
        return spark.createDataFrame([(m, r, ts, None, [("cf", "fat", None, v)]) for m, r, ts, v in rows], kind)

    def stored():
        return {(r.row_id, r.value) for r in cells.current_cells(cell_jobs.read_versions(spark, folder)).collect()}

    first, second = puts(("m1", "r1", 1, "1"), ("m2", "r2", 9, "2")), puts(("m3", "r2", 5, "old"), ("m4", "r1", 2, "new"))
    cell_jobs.upsert_mutations(spark, first, folder, "first")
    cell_jobs.upsert_mutations(spark, second, folder, "second")
    assert stored() == {("r1", "new"), ("r2", "2")}
    cell_jobs.upsert_mutations(spark, first, folder, "first")
    assert stored() == {("r1", "new"), ("r2", "2")}
    assert cell_jobs.read_versions(spark, folder).count() == 4


def test_stored_birthdays_take_less_than_their_pairs(spark, folder):
    """Made-up people born on one day, and events on that day."""
    reports = spark.range(3000).selectExpr(
        "'x' as loc", "concat('5/3/', 1990 + id % 4) as event_date", "'1990' as year", "concat('kind ', id % 3) as event_type", "'a' as actor",
        "'1.0' as latitude", "'2.0' as longitude", "'s' as source", "'0' as fatalities",
    )
    names = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "incident_reports.parquet")).columns
    reports.toDF(*names).write.parquet(f"{folder}/incident_reports.parquet")
    days = {r.event_date for r in events.clean_events_df(spark, folder).select("event_date").distinct().collect()}
    people = spark.range(400).selectExpr("concat('name ', id) as name", "concat('born ', sha2(string(id), 256)) as description", f"'1900-{min(days):%m-%d}' as birthday")
    people.union(people.limit(1).selectExpr("name", "description", "'1900'")).write.parquet(f"{folder}/notable_people.parquet")
    stored = events.birthday_events(spark, folder)
    assert stored.count() == 400 * 3000 + 1 and stored.where("event_date is null").count() == 1
    assert stored.where("name is not null and event_date is not null").groupBy("name", "event_date", "event_type").count().where("count != 250").isEmpty()
    assert sum(os.path.getsize(f.removeprefix("file://").removeprefix("file:")) for f in stored.inputFiles()) < 1_200_000 / 8


def test_birthday_that_is_no_date_matches_nothing(spark, folder):
    """Made-up people and one event on a leap day."""
    event = ("Kara", "29/2/2004", "2004", "Riot", "x", "1", "2", "Times", "1")
    spark.createDataFrame([event], "loc string, event_date string, year string, event_type string, actor string, "
                          "latitude string, longitude string, source string, fatalities string").write.parquet(
        f"{folder}/incident_reports.parquet")
    spark.createDataFrame([("A", "1901-02-29", ""), ("B", "1904-02-29", "")], "name string, birthday string, description string"
                          ).write.parquet(f"{folder}/notable_people.parquet")
    got = {r.name: (r.events, r.first_year) for r in events.birthday_match_counts(spark, folder).collect()}
    assert got == {"A": (0, None), "B": (1, 2004)}


STREAMS = {
    "cell_mutations": (jobs.stream_mutations, "streams/mutations-*/results/rejected"),
    "weblog_entries": (jobs.stream_weblog_country_counts, None),
    "ingest_lines": (jobs.stream_ingest_events, "streams/feed-ingest-*/results/quarantine"),
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_goes_on_where_another_session_stopped(spark, folder, sf_dir, table, request):
    """Each session has a checkpoint folder of its own; progress and results must not depend on it."""
    before = output_root(spark)
    request.addfinalizer(lambda: spark.conf.set("spark.gritstone.output.dir", before))
    spark.conf.set("spark.gritstone.output.dir", f"{folder}/out")
    stream, side = STREAMS[table]
    for name in {table, "ip_countries", "split_points"}:
        rows = pq.read_table(f"{sf_dir}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        half = len(rows) // 2 if name == table else len(rows)
        pq.write_table(rows[:half], f"{folder}/{name}.parquet/first.parquet")
        if name == table:
            late = rows[half:]

    def side_rows():
        return side and spark.read.parquet(f"{output_root(spark)}/{side}").count()

    first, aside = spark_bag(stream(spark, folder)), side_rows()
    spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    assert_same(spark_bag(stream(spark, folder)), first)
    assert side_rows() == aside
    pq.write_table(late, f"{folder}/{table}.parquet/second.parquet")
    assert_same(spark_bag(stream(spark, folder)), spark_bag(stream(spark, sf_dir)))
