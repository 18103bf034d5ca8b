"""Passages that repeat across documents: near-duplicate paragraphs by MinHash banding, checked by exact Jaccard, and
equal runs of words wherever they lie, found by keys at places that follow from the words themselves."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gritstone.llm.minhash import band_keys, band_rows, linked_components, min_samples_of_runs, odd_sketch
from gritstone.llm.words import hash_words, line_starts, mix, shingle_sets, slices
from gritstone.operators.joins import joined_with_few
from gritstone.session import cut_lineage

SAMPLES = 48
SKETCH_WORDS = 4
SHINGLE = 5
#: Of so many neighbouring runs of words at least one gets a key.
SPACING = 11

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _signatures(min_words: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                lines, row, number = line_starts(data, offsets)
                words, bounds = hash_words(data, lines)
                long = np.flatnonzero(np.diff(bounds) >= max(min_words, SHINGLE))
                if not len(long):
                    continue
                full = len(words) - SHINGLE + 1
                runs = mix(sum(words[k : k + full] * np.uint64(2 * 977**k + 1) for k in range(SHINGLE)))
                counts = np.diff(bounds)[long] - SHINGLE + 1
                starts = np.cumsum(counts) - counts
                items = runs[np.arange(counts.sum()) + np.repeat(bounds[long] - starts, counts)]
                least = min_samples_of_runs(items, starts, SAMPLES)
                owner = np.repeat(np.arange(len(long), dtype=np.uint64), counts)
                keys = np.sort(owner << np.uint64(40) | items >> np.uint64(24))
                distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])] >> np.uint64(40)).astype(np.int64), minlength=len(long))
                place = items * (np.arange(len(items), dtype=np.uint64) - np.repeat(starts, counts).astype(np.uint64) + np.uint64(1))
                bands, sketch = band_keys(least, rows), odd_sketch(least, SKETCH_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row[long])), batch.column(2).take(pa.array(first + row[long])),
                        pa.array(number[long]), pa.array(bounds[long] - bounds[np.searchsorted(row, row[long])]),
                        pa.array(np.diff(bounds)[long]), pa.array(distinct),
                        pa.array(np.add.reduceat(mix(place), starts).view(np.int64)),
                        pa.array(np.add.reduceat(mix(place ^ np.uint64(0x5555)), starts).view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), bands.shape[1]).cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), sketch.shape[1]).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_id", "paragraph", "start", "words", "n", "high", "low", "bands", "sketch"],
                )

    return run


def chosen_runs(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, key) of some runs of ``size`` words: the smallest key of every ``SPACING`` neighbouring runs.

    The choice depends on nothing but these words, so any ``size + SPACING - 1`` words that two texts share give both
    the same key. ``row``: the text of each word; no run crosses texts.
    """
    full = len(words) - size + 1
    if full < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    keys = np.zeros(full, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[k : k + full]
    most = np.uint64(2**64 - 1)
    keys = np.where(row[:full] == row[size - 1 :], mix(keys), most)
    padded = np.pad(keys, SPACING - 1, constant_values=most)
    least = np.lib.stride_tricks.sliding_window_view(padded, SPACING).argmin(axis=1) + np.arange(full + SPACING - 1) - (SPACING - 1)
    at = np.unique(least[(least >= 0) & (least < full)])
    at = at[keys[at] != most]
    if not len(at):
        return at, keys[at]
    # Where few words alternate, every place is a smallest one: of equal keys in a row one each ``size`` words is enough.
    new = np.append(True, (keys[at[1:]] != keys[at[:-1]]) | (np.diff(at) >= size))
    step = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // size
    at = at[new | np.append(False, step[1:] != step[:-1])]
    return at, keys[at]


def _runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                lines, row, number = line_starts(data, offsets)
                words, bounds = hash_words(data, lines)
                line = np.repeat(np.arange(len(row)), np.diff(bounds))
                at, keys = chosen_runs(words, row[line], size)
                of = row[line[at]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + of)), batch.column(2).take(pa.array(first + of)),
                        pa.array(number[line[at]]), pa.array(at - bounds[np.searchsorted(row, of)]), pa.array(keys.view(np.int64)),
                    ],
                    ["doc_id", "text_id", "paragraph", "start", "key"],
                )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the wanted paragraphs (number, id) of each text."""
    for batch in batches:
        ids, sets = [], []
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            lines = text.as_py().split("\n")
            for one in wanted.as_py():
                if one["paragraph"] < len(lines):
                    (_, data, offsets), = slices(pa.array([lines[one["paragraph"]]]))
                    ids.append(one["id"])
                    sets.append(next(shingle_sets(*hash_words(data, offsets), SHINGLE)).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])


def _repeated_lines(texts: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Lines of ``min_words`` words or more that have a near copy, with the first place of their group."""
    rows = band_rows(percent, SAMPLES, 1e-4)
    # Read twice rather than stored: the second time only the narrow columns are wanted, the bands being as large as the text.
    found = texts.mapInArrow(
        _signatures(min_words, rows),
        "doc_id long, text_id int, paragraph long, start long, words long, n long, high long, low long, bands array<long>, sketch array<long>",
    )
    place = F.struct("doc_id", "paragraph", "start", "text_id")
    sets = cut_lineage(
        found.groupBy("high", "low")
        .agg(F.min(place).alias("begin"), F.max(place).alias("end"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    def members(ids: DataFrame) -> DataFrame:
        wanted = cut_lineage(
            sets.join(ids, "id").select("id", "begin.*").groupBy("doc_id", "text_id")
            .agg(F.collect_list(F.struct("paragraph", "id")).alias("wanted"))
        )
        return joined_with_few(texts, wanted, ["doc_id", "text_id"]).select("text", "wanted").mapInArrow(_full_sets, "id long, items array<long>")

    parts = linked_components(sets, members, percent, SAMPLES, SKETCH_WORDS)
    classes = sets.select("id", "high", "low", "begin", "end").join(parts, "id", "left").where("component is not null or begin < end")
    classes = classes.withColumn("component", F.coalesce("component", "id"))
    first = classes.groupBy("component").agg(F.min("begin").alias("first"))
    groups = classes.join(first, "component").select("high", "low", "first")
    return (
        found.select("doc_id", "text_id", "paragraph", "start", "words", "high", "low").join(groups, ["high", "low"])
        .select("doc_id", "text_id", "paragraph", "start", "words", "first", (place != F.col("first")).alias("removed"))
    )


def _repeated_runs(texts: DataFrame, removed: DataFrame, size: int) -> DataFrame:
    """Runs of ``size`` words or more that are equal to an earlier one, and those earlier ones, wherever lines end.

    Runs that touch ``removed`` lines (doc_id, text_id, start, words) don't count: were one of them the first place of a
    passage, no copy would be left.
    """
    runs = texts.mapInArrow(_runs(size), "doc_id long, text_id int, paragraph long, start long, key long")
    common = cut_lineage(runs.groupBy("key").count().where("count > 1").select("key"))
    hits = runs.join(common, "key").withColumn("gone", F.lit(None).cast("long"))
    gone = removed.select("doc_id", "text_id", F.lit(None).cast("long").alias("paragraph"), "start", F.lit(None).cast("long").alias("key"), (F.col("start") + F.col("words")).alias("gone"))
    within = Window.partitionBy("doc_id", "text_id").orderBy("start")
    before = F.coalesce(F.max("gone").over(within) > F.col("start"), F.lit(False))
    ahead = F.first(F.when(F.col("gone").isNotNull(), F.col("start")), ignorenulls=True).over(within.rowsBetween(1, Window.unboundedFollowing))
    behind = F.coalesce(ahead < F.col("start") + size, F.lit(False))
    left = cut_lineage(hits.unionByName(gone).withColumn("touches", before | behind).where("gone is null and not touches").drop("gone", "touches"))

    place = F.struct("doc_id", "paragraph", "start", "text_id")
    firsts = left.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("key", "first")
    shift = F.col("start") - F.col("first.start")
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    # A run that overlaps its own first place is no second copy.
    hits = left.join(firsts, "key").withColumn("shift", shift).where(~same_text | (shift == 0) | (shift >= size))
    source = ["doc_id", "text_id", "first.doc_id", "first.text_id", "shift"]
    along = Window.partitionBy(*source).orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("start").over(along) + size, F.lit(True))
    return (
        hits.withColumn("opens", opens.cast("int")).withColumn("part", F.sum("opens").over(along))
        .groupBy("doc_id", "text_id", F.col("first.doc_id").alias("of"), F.col("first.text_id").alias("of_text"), "shift", "part")
        .agg(F.min("paragraph").alias("paragraph"), F.min("start").alias("start"), (F.max("start") - F.min("start") + size).alias("words"), F.min("first").alias("first"))
        .select("doc_id", "text_id", "paragraph", "start", "words", "first", (place != F.col("first")).alias("removed"))
    )


def _repeated(docs: DataFrame, percent: int, min_words: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_id")).where("doc_id is not null and text is not null")
    lines = cut_lineage(_repeated_lines(texts, percent, min_words))
    first = lines.where("not removed").select("doc_id", "text_id", "paragraph", F.col("start").alias("from"), (F.col("start") + F.col("words")).alias("to")).distinct()
    runs = _repeated_runs(texts, lines.where("removed").select("doc_id", "text_id", "start", "words").distinct(), min_words)
    # First places inside a line that is one itself say nothing new.
    known = F.coalesce((F.col("start") + F.col("words") <= F.col("to")) & ~F.col("removed"), F.lit(False))
    return lines.unionByName(runs.join(first, ["doc_id", "text_id", "paragraph"], "left").where(~known).select(*lines.columns))


def repeated_passages(docs: DataFrame, percent: int = 80, min_words: int = 20) -> DataFrame:
    """Every passage of ``min_words`` words or more that has a copy, in another document or in its own.

    ``docs``: doc_id, text; other columns are ignored. Passages are of two kinds, which may overlap:

    * Lines with a near copy. Two lines are alike if their sets of five-word shingles have a Jaccard similarity of
      ``percent`` / 100 or more; groups are the components of such links. Bands are tuned for recall: a pair at the
      exact threshold is missed about once in ten thousand.
    * Equal runs of words anywhere: inside longer lines, or wrapped over several. Any ``min_words`` + 10 common words
      are found, shorter runs often; up to 10 words at either end of a run may be left out.

    Returns doc_id, paragraph (the line it starts in, from 0), start (its first word's number in the text, from 0),
    words, first_doc_id, first_paragraph and first_start (the first place by doc_id, then position) and removed (false
    for that first place, true elsewhere).

    Null and empty texts have no passages; rows without doc_id take no part. Rows that repeat a doc_id and a text are
    one document, so their equal passages are one place.
    """
    return _repeated(docs, percent, min_words).select(
        "doc_id", "paragraph", "start", "words",
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("first_paragraph"), F.col("first.start").alias("first_start"),
        "removed",
    )


def without_words(text: str, spans: np.ndarray) -> str:
    """``text`` without the words in ``spans`` (first word, word after the last, in turn); lines left without words go too."""
    out, n, spans = [], 0, sorted(zip(spans[::2].tolist(), spans[1::2].tolist(), strict=True))
    for line in text.split("\n"):
        words = [m.span() for m in _WORD.finditer(line)]
        keep = np.ones(len(words), bool)
        for a, b in spans:
            if a < n + len(words) and b > n:
                keep[max(a - n, 0) : b - n] = False
        n += len(words)
        if keep.all():
            out.append(line)
        elif keep.any():
            # A word goes with the space after it, the last of a line with the space before.
            ends = [a for a, _ in words[1:]] + [len(line)]
            last = int(np.flatnonzero(keep)[-1])
            kept = [line[a : b if i < last else words[i][1]] for i, ((a, _), b) in enumerate(zip(words, ends, strict=True)) if keep[i]]
            out.append(line[: words[0][0]] + "".join(kept))
    return "\n".join(out)


def without_repeated_passages(docs: DataFrame, percent: int = 80, min_words: int = 20) -> DataFrame:
    """``docs`` with each repeated passage left only in its first place.

    All columns stay; ``n_chars`` is counted anew where there is one. A document is dropped only if passages were
    removed from it and no word is left. Other documents, also empty ones and those without doc_id, stay as they are.
    """
    cut = (
        _repeated(docs, percent, min_words).where("removed").groupBy(F.col("doc_id").alias("cut_doc_id"), F.col("text_id").alias("cut_text_id"))
        .agg(F.flatten(F.collect_set(F.array("start", F.col("start") + F.col("words")))).alias("cut_words"))
    )

    def shorten(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else without_words(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    is_cut = F.col("cut_doc_id").isNotNull()
    kept = F.pandas_udf(shorten, "string")(F.when(is_cut, F.col("text")), F.col("cut_words"))
    joined = docs.join(cut, (F.col("doc_id") == F.col("cut_doc_id")) & (F.hash("text") == F.col("cut_text_id")), "left").withColumn("kept_text", kept)
    joined = joined.withColumn("text", F.when(is_cut, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(is_cut, F.length("text")).otherwise(F.col("n_chars")))
    return joined.where(~is_cut | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
