"""Groups of near-duplicate documents: MinHash bands propose, odd sketches and full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gritstone.llm.minhash import band_keys, band_rows, linked_components, min_samples, odd_sketch
from gritstone.llm.words import hash_words, shingle_sets, slices
from gritstone.operators.joins import joined_with_few
from gritstone.session import cut_lineage


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for _, data, offsets in slices(texts):
        yield from shingle_sets(*hash_words(data, offsets), size)


def set_identity(items: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share: the sum of the members and that of their squares."""
    wide = items | np.uint64(1)
    return int(items.sum().view(np.int64)), int((wide * wide * items).sum().view(np.int64))


def _grouped(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """For each row of ``docs`` doc_id, text_id (a hash of the text), n (size of its set) and head, the first
    (doc_id, text_id) of its group; null for an empty set."""
    rows = band_rows(percent)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for items in text_sets(batch.column(1), size):
                if len(items):
                    least = min_samples(items)
                    out.append((len(items), *set_identity(items), band_keys(least, rows), odd_sketch(least)))
                else:
                    out.append((0, 0, 0, None, None))
            n, high, low, bands, sketch = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))],
                ["doc_id", "text_id", "n", "high", "low", "bands", "sketch"],
            )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.view(np.int64) for x in text_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    # Two texts may carry one doc_id, so a set is named by a number of its own and found again by both.
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"))
    found = cut_lineage(texts.mapInArrow(signatures, "doc_id long, text_id long, n long, high long, low long, bands array<long>, sketch array<long>"))
    sets = cut_lineage(
        found.where("n > 0 and doc_id is not null").groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "text_id")).alias("begin"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    def members(ids: DataFrame) -> DataFrame:
        wanted = cut_lineage(sets.join(ids, "id").select("id", "begin.*"))
        return joined_with_few(texts, wanted, ["doc_id", "text_id"]).select("id", "text").mapInArrow(full_sets, "id long, items array<long>")

    parts = linked_components(sets, members, percent)
    classes = sets.select("id", "high", "low", "begin").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = classes.join(classes.groupBy("component").agg(F.min("begin").alias("head")), "component").select("high", "low", "head")
    return found.select("doc_id", "text_id", "n", "high", "low").join(groups, ["high", "low"], "left").select(
        "doc_id", "text_id", "n", F.when(F.col("n") > 0, F.col("head")).alias("head")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs``: doc_id, text; other columns are ignored. Returns per row doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id reachable over links, itself included) and kept (whether that is its own).

    Words are split at ASCII white space, with A-Z as a-z. A text of fewer words is one shingle. A null or empty text
    has no set and no links. Rows that share a doc_id count as one document. A row without doc_id has no links, a null
    component_id and is kept. Copies with equal sets are one set from the start, whatever their number.
    """
    own = F.col("doc_id").isNotNull()
    found = _grouped(docs, percent, size).select("doc_id", F.col("n").alias("n_shingles"), F.when(own, F.coalesce("head.doc_id", "doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Documents without links stay, also empty ones and those without doc_id, and so do different texts under one doc_id.
    Of rows that repeat both doc_id and text one stays.
    """
    own = F.struct("doc_id", "text_id")
    kept = (
        _grouped(docs, percent, size).where(F.col("doc_id").isNotNull() & (F.col("head").isNull() | (F.col("head") == own)))
        .select(F.col("doc_id").alias("id_"), F.col("text_id").alias("text_id_")).distinct()
    )
    copy = F.row_number().over(Window.partitionBy("id_", "text_id_").orderBy("id_"))
    once = docs.join(kept, (F.col("doc_id") == F.col("id_")) & (F.xxhash64("text") == F.col("text_id_"))).withColumn("copy_", copy).where("copy_ = 1")
    return once.select(*docs.columns).union(docs.where("doc_id is null"))
