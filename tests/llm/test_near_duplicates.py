"""Near-duplicate groups against a brute-force comparison of all pairs, on made-up texts."""

from __future__ import annotations

import os
import random
import re
import time

import corpus_pipeline
from gritstone.llm.near_duplicates import near_duplicate_groups, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent: int) -> dict:
    sets = [(i, shingles(t)) for i, t, _ in rows]
    part = {i: i for i, _ in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                part[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets}


def edited(words: list[str], rng: random.Random, changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 200, 700]))]
        for _ in range(rng.choice([1, 2, 12])):
            rows.append(edited(base, rng, rng.choice([0, 1, 2, 3, len(base) // 40])))
    rows += ["", None, "   ", "One two", "one\ttwo\n", "one  two three", "é É", "é É", "É é", "x " * 30000, "x " * 31000]
    ids = rng.sample(range(1, 5000), len(rows))
    rows = [(i, t, "clash") for i, t in zip(ids, rows)]
    for percent in (80, 85):
        got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, percent)


def test_links_only_through_a_hub_or_a_chain(spark):
    base = [f"w{i}" for i in range(300)]
    # Copies of one text with different words changed: alike to the original only, whose id is the largest.
    rows = [(i, " ".join(base[: 20 * i] + [f"a{i}"] * 12 + base[20 * i + 12 :]), None) for i in range(1, 14)] + [(99, " ".join(base), None)]
    # A chain in which only neighbours are alike.
    rows += [(200 + i, " ".join(f"c{k}" for k in range(12 * i, 12 * i + 200)), None) for i in range(15)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 85).collect()}
    assert got == brute_force(rows, 85)
    assert {c for i, (_, c, _) in got.items() if i >= 200} == {200}


def test_different_texts_under_one_id_stay(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    # The second text of 7 is a near copy of 3; that must not take the others of 7 along.
    rows = [(7, one, None), (7, two, None), (7, two, None), (3, three, None), (7, three + " end", None), (8, one, None), (9, "", None)]
    left = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(7, one), (7, two), (3, three), (9, "")])


def test_odd_rows(spark):
    empty = near_duplicate_groups(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id", "kept"] and empty.count() == 0
    rows = [(7, "a b c d e f", None), (7, "a b c d e f", None), (None, "a b c d e f", None), (8, "A b c d e f", None)]
    got = sorted(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False), (None, 2, None, True)]


def test_stage_leaves_no_shuffle_files(spark, tmp_path):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffle_files() -> set[str]:
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    # Made-up texts: three copies of each, with one word changed.
    rows = [(i, " ".join(f"w{i // 3}x{k}" for k in range(60)) + f" end{i}", "a") for i in range(30)]
    before = shuffle_files()
    corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").write.parquet(str(tmp_path / "kept"))
    deadline = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 10
