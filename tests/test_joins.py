"""Joins and components that send and store little."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from gritstone.operators import components
from gritstone.operators.joins import joined_with_few
from gritstone.session import checkpoint_root


def test_join_with_few_keeps_all_matches_and_leaves_others_out_of_the_shuffle(spark):
    wide = spark.range(20000).select(F.col("id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("part"), F.lit("text").alias("text"))
    few = spark.createDataFrame([(k, k % 5, k) for k in range(0, 20000, 100)] + [(1, 1, -1), (1, 1, -2), (30000, 0, 0), (None, 1, 0)], "k long, part long, n long")
    joined = joined_with_few(wide, few, ["k", "part"])
    assert joined.columns == ["k", "part", "text", "n"]
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, wide.join(few, ["k", "part"]).collect()))


def test_a_star_of_links_takes_one_round_and_leaves_one_table(spark, monkeypatch):
    made = []

    class Counted(components.PassingSteps):
        def cut_lineage(self, df):
            made.append(df)
            return super().cut_lineage(df)

    monkeypatch.setattr(components, "PassingSteps", Counted)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("step-*"))
    parts = components.connected_components(spark.range(1, 3000).select(F.lit(0).alias("a"), F.col("id").alias("b")))
    assert parts.where("component = 0").count() == 3000
    # The links, one round's moves and what it leaves of the links, and where each vertex ended.
    assert len(made) == 4
    assert len(set(folder.glob("step-*")) - before) == 1
