"""The manifest against a plain recomputation, on made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from gritstone.llm.manifest import folded, manifest, record_digest, siblings


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """The root of a tree and, for each leaf, the text of its siblings level by level."""
    proofs, leaves = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + arity, len(nodes))) for a in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in leaves[k]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != k)
        nodes, leaves = [digest("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in leaves[i]] for run in runs]
    return nodes[0], proofs


def test_equals_plain_tree(spark):
    rows = [(i * 7 % 613, source, f"text {i}", "clash") for source, n in (("a", 300), ("b", 1), (None, 17), ("é", 16), ("Z", 2)) for i in range(n)]
    rows += [(None, "a", "no id", "x"), (7, "a", "again", "x"), (7, "a", "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    for arity in (2, 16):
        found = manifest(docs.withColumn("leaf", record_digest("doc_id", "text")), arity=arity)
        got = found.select("source", "doc_id", "leaf", "subroot", "root", siblings(F.col("path")), folded(F.col("leaf"), F.col("path"))).collect()
        groups = {}
        for doc_id, source, text, _ in rows:
            groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, record(doc_id, text)))
        names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
        trees = [plain_tree([leaf for *_, leaf in sorted(groups[name])], arity) for name in names]
        root, above = plain_tree([subroot for subroot, _ in trees], arity)
        expected = [
            (name, leaf, subroot, root, proof + top, root)
            for name, (subroot, proofs), top in zip(names, trees, above) for (*_, leaf), proof in zip(sorted(groups[name]), proofs)
        ]
        assert sorted((r[0], *r[2:]) for r in got if r[0]) == sorted(e for e in expected if e[0])
        assert sorted(r[2:] for r in got if not r[0]) == sorted(e[1:] for e in expected if not e[0])


def test_changed_row_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "a", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", record_digest("text").alias("leaf"), record_digest(F.when(F.col("doc_id") == 3, F.lower("text")).otherwise(F.col("text"))).alias("now"))
    found = manifest(leaves).where(folded(F.col("now"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [3]
    assert manifest(leaves.where("false")).count() == 0
