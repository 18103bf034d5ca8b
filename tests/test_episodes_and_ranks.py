"""Episodes, influence and estimated reach against plain recomputations, on made-up rows and on the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from gritstone.operators import episodes as episode_steps
from gritstone.operators.components import connected_components
from gritstone.operators.episodes import episodes
from gritstone.operators.graph import approx_reach, influence
from gritstone.plans import events as event_jobs
from gritstone.plans import graph as graph_jobs


def distance(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_episodes(rows) -> list[tuple]:
    rows = [r for r in rows if r[1] and r[2] is not None and r[3] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    left, out = set(range(len(rows))), []
    while left:
        group, new = [], [left.pop()]
        while new:
            i = new.pop()
            group.append(i)
            near = [j for j in left if abs((rows[i][1] - rows[j][1]).days) <= 7 and distance(rows[i][2:4], rows[j][2:4]) <= 5]
            left.difference_update(near)
            new += near
        own = [rows[i] for i in group]
        deaths = [r[4] for r in own if r[4] is not None]
        means = [round(sum(r[k] for r in own) / len(own), 6) for k in (2, 3)]
        out.append((min(r[1] for r in own), max(r[1] for r in own), len(own), len({r[0] for r in own}), sum(deaths) if deaths else None, *means))
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    return sorted(((*r[:5], round(r[5], 6), round(r[6], 6)) for r in df.collect()), key=str)


def test_episodes_equal_all_pairs(spark):
    rng, day = random.Random(4), dt.date(2001, 1, 1)
    centres = [(10.0, 20.0), (-33.3, 179.999), (-33.3, -179.999), (89.99, 5.0), (89.99, -170.0)]
    rows = []
    for _ in range(700):
        lat, lon = rng.choice(centres)
        rows.append((rng.choice("abc"), day + dt.timedelta(rng.randrange(1500)), round(lat + rng.choice([0, 0, 0.01, 0.04, -0.05]), 4), lon + rng.choice([0, 0, 0.0005]), rng.choice([None, 0, 3])))
    rows += [("a", None, 1.0, 1.0, 1), ("a", day, None, 1.0, 1), ("a", day, 98.2, 1.0, 1)]
    schema = "loc string, event_date date, latitude double, longitude double, fatalities int"
    assert found(episodes(spark.createDataFrame(rows, schema))) == plain_episodes(rows)
    assert episodes(spark.createDataFrame([], schema)).count() == 0


def test_links_do_not_grow_with_the_square_of_density(spark, monkeypatch):
    links = []
    monkeypatch.setattr(episode_steps, "connected_components", lambda pairs: links.append(pairs.count()) or connected_components(pairs))
    # Made-up events: 400 spots within a square of 4 km, all on one day.
    rows = [("a", dt.date(2001, 1, 1), 10 + i * 0.0018, 20 + j * 0.0018, 1) for i in range(20) for j in range(20)]
    schema = "loc string, event_date date, latitude double, longitude double, fatalities int"
    assert [r.events for r in episodes(spark.createDataFrame(rows, schema)).collect()] == [400]
    assert links[0] < 400


def test_episodes_of_stored_reports(spark, odd_dir):
    rows = [(r.loc, r.event_date, r.latitude, r.longitude, r.fatalities) for r in event_jobs.clean_events_df(spark, odd_dir).collect()]
    assert found(event_jobs.conflict_episodes(spark, odd_dir)) == plain_episodes(rows)


def plain_ranks(ids, edges) -> dict[str, float]:
    above = {i: [a for a, b in edges if b == i] for i in ids}
    ranks = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(200):
        spread = sum(ranks[i] for i in ids if not above[i])
        new = dict.fromkeys(ids, (0.15 + 0.85 * spread) / len(ids))
        for i in ids:
            for a in above[i]:
                new[a] += 0.85 * ranks[i] / len(above[i])
        ranks = new
    return ranks


def plain_reach(ids, edges) -> dict[str, int]:
    below = {i: [] for i in ids}
    for a, b in edges:
        below[a].append(b)
    out = {}
    for i in ids:
        seen, new = {i}, [i]
        while new:
            for j in below[new.pop()]:
                if j not in seen:
                    seen.add(j)
                    new.append(j)
        out[i] = len(seen) - 1
    return out


def test_ranks_and_reach_of_a_small_chart(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "b"), ("e", "e"), ("f", "a")]
    ids = [*"abcdefg", "alone"]
    vertices, table = spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(edges, "src string, dst string")
    ranks, expected = {r.id: r.rank for r in influence(vertices, table).collect()}, plain_ranks(ids, edges)
    assert ranks.keys() == expected.keys() and all(abs(ranks[i] / expected[i] - 1) < 0.01 for i in ids) and abs(sum(ranks.values()) - 1) < 1e-9
    assert {r.id: r.approx_reachable for r in approx_reach(vertices, table).collect()} == plain_reach(ids, edges)


def test_ranks_of_stored_chart(spark, odd_dir):
    _, vertices, edges = graph_jobs.org_graph(spark, odd_dir)
    ids, pairs = [r.id for r in vertices.collect()], [tuple(r) for r in edges.collect()]
    ranks, expected = {r.id: r.rank for r in graph_jobs.org_influence(spark, odd_dir).collect()}, plain_ranks(ids, pairs)
    assert ranks.keys() == expected.keys() and all(abs(ranks[i] / expected[i] - 1) < 0.01 for i in ids)
