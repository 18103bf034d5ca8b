"""The exact join of shingle sets against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
from pathlib import Path

from gritstone.operators.components import connected_components
from gritstone.session import checkpoint_root
from gritstone.llm.shingle_join import shingle_groups
from test_near_duplicates import SCHEMA, brute_force, edited


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(300)]
    # Alike to the original only, whose id is the largest; then a chain in which only neighbours are alike.
    texts = [" ".join(base[: 20 * i] + [f"a{i}"] * 14 + base[20 * i + 14 :]) for i in range(1, 14)] + [" ".join(base)]
    texts += [" ".join(f"c{k}" for k in range(12 * i, 12 * i + 200)) for i in range(15)]
    for _ in range(12):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.choice([8, 12, 60, 200]))]
        texts += [edited(words, rng, rng.choice([0, 1, 2, 3])) for _ in range(rng.choice([1, 2, 12]))]
    texts += ["", None, "   ", "One two", "one\ttwo\n", "one  two three", "é É", "É é", "x " * 30000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = shingle_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: found[:2] for i, found in brute_force(rows, 80).items()}


def test_odd_rows(spark):
    assert shingle_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, "a b c d e f", None), (7, "a b c d e f", None), (None, "a b c d e f", None), (8, "A b c d e f", None)]
    got = sorted((tuple(r) for r in shingle_groups(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(7, 2, 7), (7, 2, 7), (8, 2, 7), (None, 2, None)]


def test_long_chain_of_links(spark):
    order = random.Random(1).sample(range(10**9), 1000)
    parts = connected_components(spark.createDataFrame([*zip(order, order[1:]), (-5, -5)], "a long, b long")).collect()
    assert {(r.id, r.component) for r in parts} == {(i, min(order)) for i in order} | {(-5, -5)}


def test_passing_steps_are_removed(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("step-*"))
    found = shingle_groups(spark.createDataFrame([(1, "a b c d e f g h i j", None), (2, "a b c d e f g h i J k", None), (3, "other", None)], SCHEMA))
    # What is left: the components and the groups that the result reads.
    assert len(set(folder.glob("step-*")) - before) == 2
    assert sorted(map(tuple, found.collect())) == [(1, 6, 1), (2, 7, 1), (3, 1, 3)]
