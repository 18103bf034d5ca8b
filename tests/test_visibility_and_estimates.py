"""Jobs on what users may see, on levels of the org chart and on estimated counts, against plain recomputations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from gritstone.plans import cells, events, graph, weblogs
from raw_tables import data_root, duck
from test_labels import python_visible


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def _current(tables):
    return duck(tables).sql(cells.CURRENT_SQL).fetchall()


def _users(tables):
    """Names with each of their token sets; a name may have several rows."""
    rows = duck(tables).sql("SELECT user_name, auths FROM user_auths").fetchall()
    return [(name, {token.strip(" ") for token in (auths or "").split(",")} - {""}) for name, auths in rows]


def test_visible_cells(spark, tables):
    want = Counter(row for row in _current(tables) if python_visible(row[3], {"p1", "p4"}))
    assert 0 < len(want) < len(_current(tables))
    assert Counter(tuple(row) for row in cells.visible_cells(spark, tables).collect()) == want


def test_what_each_user_sees(spark):
    tables = os.path.join(data_root(), "sf0.001")
    current, users = _current(tables), _users(tables)
    assert len({name for name, _ in users}) == len(users)
    levels, counts = Counter(), {}
    for name, auths in users:
        seen = [row for row in current if python_visible(row[3], auths)]
        levels.update((name, row[0], row[3], row[5]) for row in seen if row[1:3] == ("cf", "trt_lvl"))
        counts[name] = (len(seen), len({row[0] for row in seen}))
    assert levels and len(set(counts.values())) > 1
    assert Counter(tuple(row) for row in cells.visible_threat_levels(spark, tables).collect()) == levels
    assert {row[0]: tuple(row[1:]) for row in cells.user_visible_cell_counts(spark, tables).collect()} == counts


def test_rows_are_not_listed_for_each_user(spark):
    plan = cells.user_visible_cell_counts(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "user_name" in plan and "row_id" not in plan


def test_hop_levels_add_up_to_all_vertices(spark, tables):
    following = defaultdict(set)
    for edge in graph.org_graph_edges(spark, tables).collect():
        following[edge.src].add(edge.dst)
    vertices = {row.id for row in graph.org_vertices(spark, tables).collect()}
    source = next(v for v in sorted(vertices) if following[v] - {v})
    level, seen, want, hops = {source}, set(), {}, 0
    while level := {v for u in level for v in following[u]} - seen:  # the source itself is reached only by a cycle
        seen |= level
        hops += 1
        want[hops] = len(level)
    want[None] = len(vertices - seen)
    assert want[None] > 0
    assert {row.hops: row.vertices for row in graph.hop_level_counts(spark, tables, source).collect()} == want


def test_sources_of_many_events(spark, tables):
    known = [row.source for row in events.clean_incident_reports(spark, tables).collect() if row.source is not None]
    want = {name: n for name, n in Counter(known).items() if n >= 0.01 * len(known)}
    got = {row.source: row.approx_events for row in events.heavy_hitter_sources(spark, tables).collect()}
    assert set(got) == set(want) and all(abs(got[name] - n) <= 0.001 * len(known) for name, n in want.items())


def test_estimated_clients_of_each_country(spark, tables):
    want = dict(duck(tables).sql(
        "SELECT country, count(DISTINCT ip) FROM weblog_entries JOIN ip_countries USING (ip) WHERE country IS NOT NULL GROUP BY country").fetchall())
    got = {row.country: row.distinct_ips for row in weblogs.approx_distinct_ips_by_country(spark, tables).collect()}
    assert set(got) == set(want) and all(abs(got[name] - n) <= max(1, 0.05 * n) for name, n in want.items())
