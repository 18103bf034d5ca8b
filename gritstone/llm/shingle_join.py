"""Exact similarity join of shingle sets, with answers as groups of linked documents.

Every set lists its rarest shingles in an index, each with its place in the set. The places bound how much two sets of a
list can have in common, so whole blocks of a list are skipped. What is known about a set's likeness to the first of its
list also bounds its likeness to the others, which spares most comparisons that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.operators.components import connected_components
from gritstone.operators.joins import joined_with_few
from gritstone.llm.near_duplicates import set_identity, text_sets
from gritstone.llm.words import hash_words, shingle_hashes, slices
from gritstone.session import PassingSteps, cut_lineage

#: Shingles are counted in so many bins, sent in parts of so many; the counts only decide which shingles pass as rare.
BINS, PART = 1 << 20, 1 << 16
#: So many sets of each index list are compared with all others of the list before anything else.
LEADERS = 4


def rarity_classes(texts: DataFrame, size: int) -> np.ndarray:
    """For each bin of shingle hashes the logarithm of how often one of them occurs, a byte each."""

    def counted(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        parts = {k: x for k, x in parts.items() if x.any()}
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["part", "seen"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BINS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                seen += np.bincount((shingle_hashes(hash_words(data, offsets)[0], size) >> np.uint64(44)).astype(np.int64), minlength=BINS)
        yield counted({k: seen[k * PART : (k + 1) * PART] for k in range(BINS // PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(seen.as_buffer(), np.int64)
        yield counted(total)

    counts = np.zeros(BINS, np.int64)
    for row in texts.select("text").mapInArrow(count, "part int, seen binary").repartition("part").mapInArrow(add, "part int, seen binary").collect():
        counts[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["seen"], np.int64)
    return (3 * np.log2(counts + 1)).astype(np.uint8)


def ranked_items(items: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The members of a set as numbers whose order is the same for all sets: rare ones first, equals by their hash."""
    rank = classes[(items >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
    return np.sort(rank << np.uint64(56) | items >> np.uint64(8)).view(np.int64)


def needed(n: Column, m: Column, percent: int) -> Column:
    """The least number of common members that makes sets of these sizes similar."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _indexed_sets(texts: DataFrame, classes: np.ndarray, percent: int, size: int, steps: PassingSteps) -> DataFrame:
    """One row for each distinct set: id, begin (its smallest doc_id and text), n, high, low and its rarest members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, n, high, low, rare = [], [], [], [], []
            for k, items in enumerate(text_sets(batch.column(2), size)):
                if len(items):
                    identity = set_identity(items)
                    rows.append(k), n.append(len(items)), high.append(identity[0]), low.append(identity[1])
                    rare.append(ranked_items(items, classes)[: len(items) - -(-percent * len(items) // 100) + 1])
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "text_id", "n", "high", "low", "rare"],
            )

    found = texts.select("doc_id", "text_id", "text").mapInArrow(run, "doc_id long, text_id long, n long, high long, low long, rare array<long>")
    return steps.cut_lineage(
        found.groupBy("high", "low").agg(F.min(F.struct("doc_id", "text_id")).alias("begin"), F.first("n").alias("n"), F.first("rare").alias("rare"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _compared(pairs: DataFrame, sets: DataFrame, texts: DataFrame, classes: np.ndarray, percent: int, size: int, steps: PassingSteps) -> DataFrame:
    """``pairs`` (a, b) with linked and the bounds of what they have in common, least and most.

    The rare members alone show for most pairs that they fall short; full sets are made only for the rest.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [ranked_items(x, classes) for x in text_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.list_(pa.int64()))], ["id", "items"])

    sides = [sets.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("rare").alias(f"rare_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    last = F.least(F.array_max("rare_a"), F.array_max("rare_b"))
    rest = [F.col(f"n_{s}") - F.size(F.filter(f"rare_{s}", lambda x: x <= F.col("last"))) for s in "ab"]
    most = F.size(F.array_intersect("rare_a", "rare_b")) + F.least(*rest)
    bounded = steps.cut_lineage(both.withColumn("last", last).select("a", "b", "n_a", "n_b", most.cast("long").alias("most")))
    likely = bounded.where(F.col("most") >= needed(F.col("n_a"), F.col("n_b"), percent))
    ids = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    wanted = steps.cut_lineage(sets.join(ids, "id").select("id", "begin.*"))
    full = steps.cut_lineage(joined_with_few(texts, wanted, ["doc_id", "text_id"]).select("id", "text").mapInArrow(members, "id long, items array<long>"))
    exact = (
        likely.select("a", "b").join(full.select(F.col("id").alias("a"), F.col("items").alias("of_a")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("items").alias("of_b")), "b")
        .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("exact")).distinct()
    )
    linked = F.coalesce("exact", F.lit(0)) >= needed(F.col("n_a"), F.col("n_b"), percent)
    return steps.cut_lineage(bounded.join(exact, ["a", "b"], "left").select("a", "b", F.coalesce("exact", F.lit(0)).alias("least"), F.coalesce("exact", "most").alias("most"), linked.alias("linked")))


def shingle_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` / 100 or more between their shingle sets.

    ``docs``: doc_id, text; other columns are ignored. Returns per row doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id reachable over links, itself included). No similar pair is missed.

    Words are split at ASCII white space, with A-Z as a-z; a set holds the distinct runs of ``size`` words, or all words
    as one run if there are fewer. A null or empty text has no set and no links. A row without doc_id has no links and a
    null component_id. Texts with equal sets are one set from the start, whatever their number.

    Steps: 1. Each set is compared with the first one and a few others of every index list it stands in. 2. In each list, blocks of sets
    of one size, place and component are matched with blocks of other components that they could be similar to.
    3. Of the sets in these blocks, those are compared that the first comparison does not already rule out: what u and v
    have in common is at most what u shares with the first set, and all that v has besides it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    steps = PassingSteps()
    named = texts.where("doc_id is not null")
    classes = rarity_classes(named, size)
    sets = _indexed_sets(named, classes, percent, size, steps)

    # Dealt by shingle once; both the choice of lists and the lists themselves are read from there.
    postings = sets.select("id", "n", F.posexplode("rare").alias("place", "item")).select("item", "id", "n", (F.col("n") - F.col("place")).alias("left")).repartition("item")
    lists = postings.groupBy("item").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("n").alias("least_n"), F.max("left").alias("most_left"))
    worth = (F.col("first") < F.col("last")) & (F.col("most_left") >= needed(F.col("least_n"), F.col("least_n"), percent))
    index = steps.cut_lineage(postings.join(lists.where(worth).select("item", "first"), "item"))
    # Copies tend to be closer to the text they were made from, often the earliest one, than to each other.
    aged = index.join(sets.select("id", "begin.doc_id"), "id").groupBy("item")
    one = F.struct("id", "n", "left")
    leaders = aged.agg(F.array_distinct(F.array(F.min_by(one, "doc_id"), F.min_by(one, "id"), *[F.min_by(one, F.xxhash64("id", F.lit(k))) for k in range(LEADERS - 2)])).alias("leaders"))
    begin = index.join(leaders, "item").select("id", "n", "left", F.explode("leaders").alias("leader")).where(
        (F.col("id") != F.col("leader.id")) & (F.least("left", "leader.left") >= needed(F.col("n"), F.col("leader.n"), percent))
    ).select("id", F.col("leader.id").alias("leader"))
    begun = _compared(begin.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), sets, named, classes, percent, size, steps)
    links = begun.where("linked").select("a", "b")
    parts = connected_components(links)

    placed = index.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("item").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other").select("item")
    placed = steps.cut_lineage(placed.join(mixed, "item"))
    block = ["n", "left", "component"]
    blocks = placed.groupBy("item", *block).count()
    one, other = (blocks.select("item", *[F.col(c).alias(f"{c}_{s}") for c in block]) for s in "uv")
    reach = F.least("left_u", "left_v") >= needed(F.col("n_u"), F.col("n_v"), percent)
    met = steps.cut_lineage(one.join(other, "item").where((F.col("component_u") < F.col("component_v")) & reach))
    # What each set has in common with the first of its list, which has all of itself; nothing is known of sets not compared.
    shared = placed.join(begun.select(F.col("a").alias("first"), F.col("b").alias("id"), "least", "most"), ["first", "id"], "left").select(
        "item", "id", *block, F.coalesce("least", F.when(F.col("id") == F.col("first"), F.col("n")), F.lit(0)).alias("least"), F.coalesce("most", "n").alias("most")
    )
    for side in "uv":
        met = met.join(shared.select("item", *[F.col(c).alias(f"{c}_{side}") for c in (*block, "id", "least", "most")]), ["item", *[f"{c}_{side}" for c in block]])
    derived = F.least(F.col("most_u") + F.col("n_v") - F.col("least_v"), F.col("most_v") + F.col("n_u") - F.col("least_u"))
    open_ = met.where(derived >= needed(F.col("n_u"), F.col("n_v"), percent)).select(F.least("id_u", "id_v").alias("a"), F.greatest("id_u", "id_v").alias("b")).distinct()
    further = _compared(open_.join(begun, ["a", "b"], "left_anti"), sets, named, classes, percent, size, steps).where("linked").select("a", "b")
    if not further.isEmpty():
        parts = connected_components(links.union(further))

    def identities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(items), *set_identity(items)) for items in text_sets(batch.column(1), size)]
            columns = zip(*found, strict=True) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_shingles", "high", "low"])

    members = sets.select("id", "high", "low", "begin.doc_id").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = cut_lineage(members.join(heads, "component").select("high", "low", "component_id"))
    steps.clear()
    rows = texts.select("doc_id", "text").mapInArrow(identities, "doc_id long, n_shingles long, high long, low long")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
    return rows.join(groups, ["high", "low"], "left").select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))
