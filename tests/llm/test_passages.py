"""Repeated passages in made-up texts."""

from __future__ import annotations

import random

from gritstone.llm.passages import repeated_passages, without_repeated_passages

SCHEMA = "doc_id long, text string, n_chars long, words string"


def test_repeats_are_found_and_cut(spark):
    rng = random.Random(1)

    def fresh(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    shared, other, long_line = fresh(60), fresh(25), fresh(30000)
    near = shared.rsplit(" ", 3)[0] + " a b c"
    texts = {1: f"{fresh(30)}\n{shared}\n{fresh(30)}", 2: f"{near}\n{fresh(40)}", 3: f"{fresh(50)}\n\n{shared.upper()}", 4: fresh(300), 5: shared,
             6: f"{other}\nshort line\n{other}", 7: f"{fresh(22)}\nshort line", 8: None, 9: "", 10: "\n\n", 11: long_line, 12: f"x\n{long_line}\n"}
    rows = [(i, t, None if t is None else len(t), "clash") for i, t in texts.items()] + [(None, shared, 1, None), (4, texts[4], 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id, r.paragraph, r.first_doc_id, r.first_paragraph, r.removed) for r in repeated_passages(docs).collect())
    assert got == [(1, 1, 1, 1, False), (2, 0, 1, 1, True), (3, 2, 1, 1, True), (5, 0, 1, 1, True), (6, 0, 6, 0, False), (6, 2, 6, 0, True),
                   (11, 0, 11, 0, False), (12, 1, 11, 0, True)]
    left = without_repeated_passages(docs)
    assert left.columns == docs.columns
    left = {r.doc_id: r for r in left.collect() if r.doc_id is not None}
    assert set(left) == set(texts) - {5} and left[12].text == "x\n" and left[12].n_chars == 2
    assert left[6].text == f"{other}\nshort line" and left[3].text == texts[3].split("\n")[0] + "\n"
    assert all(left[i].text == texts[i] for i in (1, 4, 7, 8, 9, 10, 11))


def test_passages_inside_and_across_lines(spark):
    """A made-up passage inside longer lines and wrapped over short ones, in texts that are otherwise different."""
    rng = random.Random(2)

    def fresh(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    shared, own = fresh(60), {i: (fresh(40), fresh(40)) for i in range(1, 5)}
    wrapped = "\n".join(" ".join(shared[i : i + 9]) for i in range(0, 60, 9))
    texts = {i: " ".join([*a, *shared, *b]) for i, (a, b) in own.items()}
    texts[3] = "\n".join([" ".join(own[3][0]), wrapped, " ".join(own[3][1])])
    # Another text under the same doc_id keeps its own words.
    rows = [(i, t, len(t), None) for i, t in texts.items()] + [(2, " ".join(fresh(150)), 1, None), (5, "x " * 500, 1000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [r for r in repeated_passages(docs).collect() if r.doc_id < 5]
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in found} == {(1, 1, False), (2, 1, True), (3, 1, True), (4, 1, True)}
    assert all(40 <= r.start and r.start + r.words <= 100 and r.words >= 40 and r.start == r.first_start for r in found)
    left = {(r.doc_id, r.text) for r in without_repeated_passages(docs).collect()}
    assert (1, texts[1]) in left and (2, rows[4][1]) in left
    for i in (2, 3, 4):
        text = next(t.split() for d, t in left if d == i and t != rows[4][1])
        assert text[:40] == own[i][0] and text[-40:] == own[i][1] and len(text) <= 100


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).count() == without_repeated_passages(docs).count() == 0


def test_no_passage_is_lost(spark):
    """Made-up words: a line that goes as a near copy must not be the place that keeps a passage found elsewhere."""
    line = [f"a{i}" for i in range(200)]
    shared = [f"s{i}" for i in range(40)]
    near = line[:80] + shared[:12] + line[92:]
    edited = line[:80] + shared + line[120:]
    texts = {1: " ".join(line), 2: " ".join(near), 3: " ".join([f"x{i}" for i in range(90)] + near[70:110] + [f"y{i}" for i in range(90)]), 4: " ".join(edited), 5: " ".join([f"z{i}" for i in range(90)] + shared)}
    docs = spark.createDataFrame([(i, t, len(t), None) for i, t in texts.items()], SCHEMA)
    left = " ".join(r.text for r in without_repeated_passages(docs).collect()).split()
    assert set(" ".join(texts[i] for i in (1, 3, 4, 5)).split()) <= set(left)
    assert sum(w == "s20" for w in left) == 1 and sum(w == "a100" for w in left) <= 2
