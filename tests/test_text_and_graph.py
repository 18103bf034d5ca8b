"""Tokens, n-grams and graph traversals on small rows built here."""

from __future__ import annotations

import random
from collections import deque

from gritstone.operators import graph, text


def _lines(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, offset long, line string")


def test_tokens_keep_inner_empties(spark):
    lines = _lines(spark, ["a  b", "  x y  ", "", "   ", "t\tab c"])
    got = sorted((r.offset, r.pos, r.token) for r in text.tokenize(lines).collect())
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (1, 1, ""), (1, 2, "x"), (1, 3, "y"),
                   (4, 0, "t\tab"), (4, 1, "c")]


def test_ngrams(spark):
    lines = _lines(spark, ["a b c", "a", "a  b", ""])
    got = sorted((r.offset, r.pos, r.gram) for r in text.line_ngrams(lines, 2).collect())
    assert got == [(0, 0, "a b"), (0, 1, "b c"), (2, 0, "a "), (2, 1, " b")]
    tri = sorted((r.offset, r.gram) for r in text.line_ngrams(lines, 3).collect())
    assert tri == [(0, "a b c"), (2, "a  b")]
    uni = sorted(r.gram for r in text.line_ngrams(lines, 1).collect())
    assert uni == ["", "a", "a", "a", "b", "b", "c"]


def test_ngram_frequencies_count_lines_by_their_id(spark):
    lines = spark.createDataFrame([
        ("f", 0, "a b a b"), ("f", 0, "a b a b"), ("f", 0, "a b c"), ("g", 0, "a b"), (None, 1, "a b"), (None, 1, "a b"), ("f", None, "b c"),
        ("f", 2, None), ("f", 3, "  "), ("f", 4, "a"),
    ], "file string, offset long, line string")
    assert sorted(map(tuple, text.ngram_frequencies(lines).collect())) == [("a b", 8, 3), ("b a", 2, 1), ("b c", 2, 2)]
    assert text.ngram_frequencies(lines.limit(0)).collect() == []


def test_ngrams_are_counted_where_lines_are_split(spark):
    plan = text.ngram_frequencies(_lines(spark, ["a b c"]))._jdf.queryExecution().executedPlan().toString()
    after_split, _, before = plan.partition("Generate posexplode")
    # Only the sums per gram are shuffled, and lines before they are split.
    assert (after_split.count("Exchange"), before.count("Exchange")) == (1, 1)


def test_keyword_occurrences(spark):
    lines = _lines(spark, ["oil Oil oil, oil", "gas"])
    kw = spark.createDataFrame([("oil",), ("oil",), ("coal",)], "token string")
    assert text.match_keywords(lines, kw).count() == 2
    counts = {r.keyword: (r.occurrences, r.lines) for r in text.keyword_counts(lines, kw).collect()}
    assert counts == {"oil": (2, 1), "coal": (0, 0)}


def _bfs(adj, source):
    dist = {}
    q = deque()
    for t in adj.get(source, ()):
        if t not in dist:
            dist[t] = 1
            q.append(t)
    while q:
        v = q.popleft()
        for t in adj.get(v, ()):
            if t not in dist:
                dist[t] = dist[v] + 1
                q.append(t)
    return dist


def test_graph_jobs_match_plain_search(spark):
    rng = random.Random(3)
    n = 40
    ids = [f"v {i}" for i in range(n)]
    edges = {(rng.choice(ids), rng.choice(ids)) for _ in range(70)}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    vertices_df = spark.createDataFrame([(i,) for i in ids], "id string")
    edges_df = spark.createDataFrame(sorted(edges), "src string, dst string")
    source = ids[0]
    got = {r.id: r.hops for r in graph.shortest_hops(vertices_df, edges_df, source).collect()}
    want = _bfs(adj, source)
    assert got == {i: want.get(i) for i in ids}
    closure = graph.transitive_closure(edges_df)
    reach = {r.id: (r.reachable, r.on_cycle) for r in graph.reach_counts(vertices_df, edges_df).collect()}
    for i in ids:
        d = _bfs(adj, i)
        assert reach[i] == (len([k for k in d if k != i]), i in d), i
    comps = {r.id: (r.component, r.size) for r in graph.cycle_components(closure).collect()}
    for i in ids:
        d = _bfs(adj, i)
        if i in d:
            members = sorted(k for k in d if i in _bfs(adj, k))
            assert comps[i] == (members[0], len(members))
        else:
            assert i not in comps


def test_adjacency_parsing(spark):
    rows = ["A 1\trole:x\tsubordinates:B 2,C 3,B 2\r", "B 2\trole:y\tsubordinates:none\r",
            "C 3\trole:z\tsubordinates:C 3,\t\r", "bad line", "D 4\trole:w\tsubordinates:none"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(rows)], "file string, offset long, line string")
    owners, vertices, edges = graph.adjacency_to_graph(lines)
    assert sorted((r.src, r.dst) for r in edges.collect()) == [("A 1", "B 2"), ("A 1", "C 3"), ("C 3", "C 3")]
    assert sorted(r.id for r in vertices.collect()) == ["A 1", "B 2", "C 3", "D 4"]
    paths = graph.path_exists(vertices, edges, "A 1", "C 3").first()
    assert paths.connected and paths.source_found and paths.dest_found
    assert not graph.path_exists(vertices, edges, "A 1", "A 1").first().connected
    assert graph.path_exists(vertices, edges, "C 3", "C 3").first().connected
    assert not graph.path_exists(vertices, edges, "A 1", "Z 9").first().dest_found
