"""Periodic runs against a search over all periods, on made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gritstone.llm.repeats import collapsed, periodic_runs, with_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i >= max(24 - period, 2 * period) and (i, end + period) not in seen:
                seen.add((i, end + period))
                out.append((i, end + period - i, period))
            i = end + 1
    return sorted(out)


def test_runs_and_collapsed_texts(spark):
    rng, rows = random.Random(5), []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("abC") for _ in range(rng.randrange(1, 60))] * rng.choice([1, 1, 3])
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 400)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words), "clash"))
    rows += [(900, None, None), (901, "", None), (902, " \n", None), (903, "x " * 30000, None), (904, "a A " * 2000 + "é", None), (None, "y " * 30, None), (7, "y " * 30, None), (7, "y " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = with_runs(docs).withColumn("short", collapsed(F.col("text"), F.col("runs"))).collect()
    assert len(got) == len(rows)
    texts = {(i, t) for i, t, _ in rows}
    for r in got:
        assert (r.doc_id, r.text) in texts
        words, runs = (r.text or "").split(), [tuple(x) for x in r.runs]
        expected = {903: [(0, 30000, 1)], 904: [(0, 4000, 2)]}.get(r.doc_id) or plain_runs(words)
        assert runs == expected
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert r.short == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).count() == with_runs(docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, least=10)
