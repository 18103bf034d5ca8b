"""Reach and cycles against a plain search, on graphs made up for the test."""

from __future__ import annotations

import random

import pytest

from gritstone.operators.reach import approx_reach, cycle_members, reach_counts


def plain_reach(edges: set) -> dict[str, set]:
    below = {}
    for a, b in edges:
        below.setdefault(a, set()).add(b)
    out = {}
    for i in {end for edge in edges for end in edge}:
        seen, new = set(), [i]
        while new:
            fresh = below.get(new.pop(), set()) - seen
            seen |= fresh
            new.extend(fresh)
        out[i] = seen
    return out


def chart(seed: int, size: int, second: float, back: int) -> set:
    """A chart with one manager each, a second one for some, and a few edges anywhere."""
    draw = random.Random(seed)
    edges = {(draw.randrange(max(0, i - 9), i), i) for i in range(1, size) if draw.random() < 0.97}
    edges |= {(draw.randrange(i), i) for i in range(1, size) if draw.random() < second}
    edges |= {(draw.randrange(size), draw.randrange(size)) for _ in range(back)}
    return {(f"v {a}", f"v {b}") for a, b in edges}


#: A ring with one manager each and people below it, one who manages only themselves, and a short chain.
RING = {("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r2", "x"), ("x", "y"), ("self", "self"), ("c1", "c2"), ("c2", "c3")}


@pytest.mark.parametrize("edges", [RING, chart(1, 120, 0.1, 2), chart(2, 90, 0.3, 6)], ids=["ring", "tall", "tangled"])
def test_reach_and_cycles_match_a_plain_search(spark, edges):
    expected = plain_reach(edges)
    table = spark.createDataFrame(sorted(edges), "src string, dst string")
    vertices = spark.createDataFrame([(i,) for i in expected], "id string")
    reach = {i: len(found - {i}) for i, found in expected.items()}
    assert {r.id: (r.reachable, r.on_cycle) for r in reach_counts(vertices, table).collect()} == {i: (reach[i], i in expected[i]) for i in expected}
    parts = {i: sorted(j for j in expected[i] if i in expected[j]) for i in expected if i in expected[i]}
    assert {r.id: (r.component, r.size) for r in cycle_members(vertices, table).collect()} == {i: (part[0], len(part)) for i, part in parts.items()}
    assert all(abs(r.approx_reachable - reach[r.id]) <= 0.1 * reach[r.id] for r in approx_reach(vertices, table).collect())
