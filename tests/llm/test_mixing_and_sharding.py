"""Systematic mixing and tree sharding on made-up rows, odd ones included."""

from __future__ import annotations

import random
from collections import defaultdict

from gritstone.llm.mixing import drawn, mixed
from gritstone.llm.sharding import even_tree, grown, sharded, shard_of
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes: dict, most: int = 3) -> dict:
    """Plain repeated sharing, as a check on the closed form."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, full = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        rest, open_ = sum(sizes.values()) - sum(full.values()), [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return share | full
        full |= {s: most * sizes[s] for s in over}


def made_up_rows():
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 5), rng.choice(["a"] * 30 + ["b", "é", "Z", "", None] + ["m"] * 5), "clash") for i in range(3000)]
    return rows + [(9001, None, "a", None), (9002, "", "empty", None), (None, "x y", "b", None), (5, "x y", "b", None), (5, "x y", "b", None)]


def test_mix_meets_its_targets(spark):
    rows = made_up_rows()
    got = mixed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3 and r["size"] == len((r.text or "").split())
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1.5 * longest[s]
    again = mixed(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_drawn_rows_are_the_copies(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert drawn(docs).columns == docs.columns
    assert drawn(docs).count() == mixed(docs).agg(F.sum("copies")).first()[0]
    assert mixed(docs.limit(0)).count() == drawn(docs.limit(0)).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    tree = even_tree(8)
    got = sharded(docs, tree).withColumn("more", shard_of(F.col("doc_id"), grown(tree, 8))).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.more in (r.shard, 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.07 < sum(r.more == 8 for r in got) / len(got) < 0.15
    assert max(map(len, slots.values())) < 1.35 * min(map(len, slots.values()))
    assert sharded(docs.limit(0), tree).count() == 0


def test_changed_weight_moves_rows_only_into_its_subtrees(spark):
    tree = even_tree(8)
    heavier = {**tree, "region1": {**tree["region1"], "rack1": {6: 1.0, 7: 3.0}}}
    ids = spark.range(20000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new"))
    moves = {(r.old, r.new): r["count"] for r in ids.where("old != new").groupBy("old", "new").count().collect()}
    # Region 0 only loses rows; inside region 1, rack 0 only loses to rack 1; inside rack 1, shard 6 only to shard 7.
    assert moves and all(new >= 4 for _, new in moves)
    assert all(new in (6, 7) for old, new in moves if old in (4, 5)) and all(new == 7 for old, new in moves if old == 6)
