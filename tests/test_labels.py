"""Visibility labels: the native evaluator against a direct Python one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gritstone.functions.labels import auth_set, is_visible
from gritstone.operators import cells


def python_visible(label: str, auths: set[str]) -> bool:
    """A recursive-descent reading of the label grammar, for comparison."""
    if label == "":
        return True
    pos = 0

    def parse_expr():
        nonlocal pos
        values = [parse_term()]
        op = None
        while pos < len(label) and label[pos] in "|&":
            if op is not None and label[pos] != op:
                raise ValueError("mixed operators")
            op = label[pos]
            pos += 1
            values.append(parse_term())
        if op == "&":
            return all(values)
        return any(values)

    def parse_term():
        nonlocal pos
        if pos < len(label) and label[pos] == "(":
            pos += 1
            v = parse_expr()
            if pos >= len(label) or label[pos] != ")":
                raise ValueError("unbalanced")
            pos += 1
            return v
        start = pos
        while pos < len(label) and label[pos] not in "|&()":
            pos += 1
        if start == pos:
            raise ValueError("empty operand")
        return label[start:pos] in auths

    try:
        v = parse_expr()
    except ValueError:
        return False
    return v if pos == len(label) else False


def test_label_examples(spark):
    cases = [
        ("(p1|p2|p3)", ["p1"], True), ("(p4|p5)", ["p1"], False), ("p1&p2", ["p1"], False),
        ("", [], True), ("p1&p2", ["p1", "p2"], True), ("(p1|p2)&p4", ["p2", "p4"], True),
        ("p5&(p3|p6)", ["p5", "p6"], True), ("p1|p2&p5", ["p1", "p2", "p5"], False),
        ("(p2", ["p2"], False), ("p1||p3", ["p1", "p3"], False), ("p7)", ["p7"], False),
        ("P1", ["p1"], False), ("((p1))", ["p1"], True), ("()", [], False),
    ]
    df = spark.createDataFrame(cases, "label string, auths array<string>, want boolean")
    for r in df.select("label", "want", is_visible(F.col("label"), F.col("auths")).alias("got")).collect():
        assert r.got == r.want, r.label


def test_random_labels_match_python(spark):
    rng = random.Random(7)
    tokens = ["p1", "p2", "p3", "p4"]

    def gen(depth=0):
        if depth > 2 or rng.random() < 0.3:
            return rng.choice(tokens)
        op = rng.choice("|&")
        parts = [gen(depth + 1) for _ in range(rng.randint(2, 3))]
        text = op.join(parts)
        return f"({text})" if rng.random() < 0.7 else text

    labels = [gen() for _ in range(150)] + ["p1|p2&p3", "(p1", "p1)", "|p1", "p1|", "(p1)(p2)"]
    auth_sets = [[], ["p1"], ["p2", "p3"], ["p1", "p4"], tokens]
    rows = [(lab, a) for lab in labels for a in auth_sets]
    df = spark.createDataFrame(rows, "label string, auths array<string>")
    for r in df.select("label", "auths", is_visible(F.col("label"), F.col("auths")).alias("got")).collect():
        assert r.got == python_visible(r.label, set(r.auths)), (r.label, r.auths)


def test_auth_text_parsing(spark):
    df = spark.createDataFrame([("p2, p6",), ("",), ("p1,,p3",)], "a string")
    got = [sorted(r.s) for r in df.select(auth_set(F.col("a")).alias("s")).collect()]
    assert got == [["p2", "p6"], [], ["p1", "p3"]]


def test_user_label_pairs_match_python(spark):
    # Made-up users and labels for the test.
    users = spark.createDataFrame(
        [("u1", "p1"), ("u2", "p1,p2"), ("u3", ""), ("u4", "P1"), ("u5", "p2, p5")], "user_name string, auths string"
    )
    labels = ["", "p1", "p1&p2", "(p1|p5)", "p2&(p5|p9)", "p1|p2&p5", "(p2"]
    cell_rows = spark.createDataFrame([(f"r{i}", lab) for i, lab in enumerate(labels)], "row_id string, visibility string")
    got = {(r.user_name, r.visibility) for r in cells.user_label_visibility(cell_rows, users).collect()}
    auths = {"u1": {"p1"}, "u2": {"p1", "p2"}, "u3": set(), "u4": {"P1"}, "u5": {"p2", "p5"}}
    want = {(u, lab) for u, a in auths.items() for lab in labels if python_visible(lab, a)}
    assert got == want
