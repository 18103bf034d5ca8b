"""Merged blocks of a stream, and the stream of puts with a bound on lateness."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gritstone.streaming.blocks import MergedBlocks, covering
from gritstone.streaming.jobs import stream_timely_cells

PUTS = ("mutation_id long, row_id string, ts long, received_at timestamp, "
        "updates array<struct<family string, qualifier string, visibility string, value string>>")
DAY = 86_400_000


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="blocks-", dir="/tmp")


def _sums(parts):
    return parts.groupBy("k").agg(F.sum("n").alias("n"))


def _part(spark, batch):
    return spark.createDataFrame([("all", 1), (f"k{batch % 2}", batch), ("all", 0)], "k string, n long")


def test_largest_complete_blocks_cover_every_batch_once():
    assert covering([], 3) == []
    assert covering([(0, 0), (1, 0), (2, 0), (2, 1), (3, 0)], 3) == [(3, 0), (2, 1)]
    assert covering([(8, 2), (8, 1), (8, 0), (5, 1), (2, 1)], 3) == [(8, 2)]
    assert covering([(2, 0), (1, 0), (0, 0)], 3) == [(2, 0), (1, 0), (0, 0)]


def test_blocks_stay_few_and_survive_a_stop_while_merging(spark, folder):
    def stopped(parts):
        if parts.inputFiles():
            raise RuntimeError("stopped before the merged block is written")
        return _sums(parts)

    def result():
        return {r.k: r.n for r in MergedBlocks(spark, folder, _sums, 3).read("k string, n long").collect()}

    assert result() == {}
    first = MergedBlocks(spark, folder, _sums, 3)
    for batch in range(5):
        first.add(_part(spark, batch), batch)
    assert first.live() == [(4, 0), (3, 0), (2, 1)]
    assert not os.path.exists(f"{folder}/level=0/last=0")
    with pytest.raises(RuntimeError):
        MergedBlocks(spark, folder, stopped, 3).add(_part(spark, 5), 5)
    assert result() == {"all": 6, "k0": 6, "k1": 9}
    second = MergedBlocks(spark, folder, _sums, 3)
    for batch in range(5, 10):
        second.add(_part(spark, batch), batch)
    assert second.live() == [(9, 0), (8, 2)]
    assert result() == {"all": 10, "k0": 20, "k1": 25}


def _put(number, row, ts, delay_ms, *updates):
    """A made-up put that arrives ``delay_ms`` after its timestamp."""
    arrived = None if ts is None else dt.datetime.fromtimestamp((ts + delay_ms) / 1000, dt.timezone.utc)
    return number, row, ts, arrived, list(updates)


def test_late_and_rejected_puts_go_aside_whatever_the_batches(spark, folder):
    loc = ("cf", "loc", None)
    puts = [
        _put(1, "a", 10 * DAY, 7 * DAY, (*loc, "on the bound")),
        _put(2, "a", 11 * DAY, 7 * DAY + 1, (*loc, "late")),
        _put(3, "b", 10 * DAY, 0, (*loc, "x"), ("meta", "dtg", "p1", "2012-1-5")),
        _put(4, "b", 9 * DAY, 0, (*loc, "first"), ("cf", "loc", "", "second"), ("cf", "dtg", "", "2012-02-29")),
        _put(5, "b", 10 * DAY, 8 * DAY, ("cf", "dtg", "", None)),
        _put(6, "c", 10 * DAY, 0, ("cf", "dtg", "", None), (*loc, "x")),
        _put(7, "c", None, 0, (*loc, "no time"), (None, "loc", "", "x"), ("cf", None, "", "x"), ("cf", "fat", "", None)),
        _put(8, None, DAY, 0, (*loc, "no row")),
        (9, "d", DAY, None, None),
    ]
    want = {("a", "loc", "", 10 * DAY, "on the bound"), ("b", "loc", "", 9 * DAY, "second"), ("b", "dtg", "", 9 * DAY, "2012-02-29"),
            ("c", "loc", "", None, "no time"), (None, "loc", "", DAY, "no row")}
    for name, order in {"forward": puts, "backward": puts[::-1]}.items():
        source, store = f"{folder}/{name}/puts", f"{folder}/{name}/store"

        def current():
            rows = stream_timely_cells(spark, source, store, f"{folder}/{name}/progress", dt.date(2013, 6, 30), dt.timedelta(days=7), 1)
            return {(r.row_id, r.qualifier, r.visibility, r.ts, r.value) for r in rows.collect()}

        for put in order[:5]:
            spark.createDataFrame([put], PUTS).coalesce(1).write.mode("append").parquet(source)
        current()
        for put in [*order[5:], order[0]]:
            spark.createDataFrame([put], PUTS).coalesce(1).write.mode("append").parquet(source)
        assert current() == want
        assert current() == want
        aside = {kind: {r.mutation_id for r in spark.read.parquet(f"{store}/{kind}").collect()} for kind in ("late", "rejected")}
        assert aside == {"late": {2, 5}, "rejected": {3, 6}}
