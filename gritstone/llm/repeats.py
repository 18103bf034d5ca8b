"""Periodic runs in texts: stretches of words that go on repeating themselves, of any period.

Documents are cut into overlapping tiles, one set of tiles for each octave of periods, with tiles as long as the periods
need. A tile finds the periods that hold at its boundary and how far they reach inside it. The fragments of all tiles are
shuffled by document and period and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gritstone.llm.words import hash_words, mix, slices, word_spans

#: Distance of the tiles for the smallest periods; those of the next octave lie twice as far apart, and so on.
NARROWEST = 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _doubled(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each place on, up to ``longest`` words or more."""
    out = [words]
    while 1 << len(out) - 1 < min(longest, len(words) // 2):
        half, size = out[-1], 1 << len(out) - 1
        out.append(mix(half[:-size] * _FACTOR + half[size:]))
    return out


def _alike(hashes: list[np.ndarray], a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from places a and b on (with ``back``: before them) are equal, ``limit`` at most: the values of
    the Z-function at a tile's boundary, for many tiles at once."""
    found = np.zeros(len(a), np.int64)
    for level in reversed(range(len(hashes))):
        size = 1 << level
        for _ in range(2 if level == len(hashes) - 1 else 1):
            fits = np.flatnonzero(found + size <= limit)
            x, y = (a[fits] - found[fits] - size, b[fits] - found[fits] - size) if back else (a[fits] + found[fits], b[fits] + found[fits])
            found[fits[hashes[level][x] == hashes[level][y]]] += size
    return found


def _smallest_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``."""
    out = np.arange(n + 1)
    for k in range(2, int(n**0.5) + 1):
        if out[k] == k:
            multiples = out[k * k :: k]
            multiples[multiples == np.arange(k * k, n + 1, k)] = k
    return out


def _primitive(hashes: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from each place on are no repetition of fewer words."""
    ok, left = np.ones(len(at), bool), period.copy()
    factors = _smallest_factors(int(period.max(initial=1)))
    while len(open_ := np.flatnonzero(ok & (left > 1))):
        prime = factors[left[open_]]
        left[open_] //= prime
        step = period[open_] // prime
        rest = period[open_] - step
        ok[open_] = _alike(hashes, at[open_], at[open_] + step, rest) < rest
    return ok


def fragments(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, period, start, end) of the periodic stretches that each tile sees, in word numbers of the row.

    ``words``: word hashes; ``bounds``: the first word of each row, closed by their number. A run of period q that is 3q
    long has a boundary in its first s words, where s < q <= 2s, and s words behind it come again q words later.
    """
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    hashes = _doubled(words, int(sizes.max(initial=0)))
    spacing = NARROWEST
    while 3 * spacing <= sizes.max(initial=0) and spacing.bit_length() <= len(hashes):
        window = hashes[spacing.bit_length() - 1]
        for least in ([1, spacing + 1] if spacing == NARROWEST else [spacing + 1]):
            later = window[least:]
            tiles = -(-len(later) // spacing)
            later = np.pad(later, (0, tiles * spacing - len(later))).reshape(tiles, spacing)
            tile, further = np.nonzero(later == window[: tiles * spacing : spacing][:, None])
            at, period = tile * spacing, further + least
            inside = at + period + spacing <= len(words)
            at, period = at[inside], period[inside]
            inside = row[at] == row[at + period + spacing - 1]
            at, period = at[inside], period[inside]
            own = _primitive(hashes, at, period)
            at, period = at[own], period[own]
            of = row[at]
            ahead = _alike(hashes, at, at + period, np.minimum(bounds[of + 1] - at, 4 * spacing) - period)
            behind = _alike(hashes, at, at + period, np.minimum(at - bounds[of], spacing), back=True)
            long = ahead + behind >= period
            yield of[long], period[long], (at - behind - bounds[of])[long], (at + period + ahead - bounds[of])[long]
        spacing *= 2


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in slices(batch.column(2)):
            for row, *found in fragments(*hash_words(data, offsets, fold=False)):
                if len(row):
                    of = pa.array(first + row)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *map(pa.array, found)], ["doc_id", "text_id", "period", "start", "end"])


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """All runs of ``docs`` (doc_id, text): doc_id, text_id (a hash of the text), start, length and period in words.

    A run is a stretch of words in which words ``period`` apart are equal, for no smaller period, that no neighbouring
    word extends. It has ``least`` words and ``times`` periods or more; smaller values than the defaults are refused. Words are split at
    ASCII white space and compared exactly. Null and empty texts have no runs; rows that repeat a doc_id and a text give
    their runs once. Other columns are ignored.
    """
    if least < 3 * NARROWEST or times < 3:
        raise ValueError("runs need 24 words and 3 periods at least")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    found = texts.mapInArrow(_tiles, "doc_id long, text_id long, period long, start long, end long")
    along = Window.partitionBy("doc_id", "text_id", "period").orderBy("start", "end")
    # Tiles overlap by a period or more inside a run; two runs of one period never do.
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    stitched = (
        found.withColumn("opens", opens).withColumn("part", F.sum("opens").over(along)).groupBy("doc_id", "text_id", "period", "part")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    )
    return stitched.where((F.col("length") >= least) & (F.col("length") >= times * F.col("period"))).select("doc_id", "text_id", "start", "length", "period")


def with_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with runs, the array of each text's periodic runs (start, length, period) in this order; empty if none."""
    runs = (
        periodic_runs(docs, least, times).groupBy(F.col("doc_id").alias("of_id"), F.col("text_id").alias("of_text"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )
    own = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text"))
    none = F.expr("cast(array() as array<struct<start: bigint, length: bigint, period: bigint>>)")
    return docs.drop("runs").join(runs, own, "left").withColumn("runs", F.coalesce("runs", none)).drop("of_id", "of_text")


def kept_words(texts: pa.Array, spans: list[np.ndarray]) -> pa.Array:
    """Each text's words outside its spans (first word, word after the last, in turn), joined by one space."""
    out = []
    for first, data, offsets in slices(texts):
        starts, ends = word_spans(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        change = np.zeros(len(starts) + 1, np.int64)
        for k in range(len(offsets) - 1):
            if len(spans[first + k]):
                np.add.at(change, bounds[k] + spans[first + k][::2], 1)
                np.add.at(change, bounds[k] + spans[first + k][1::2], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        row = np.searchsorted(bounds, kept, "right") - 1
        # A kept word takes the byte after it along, as a space, unless it is the last of its row.
        spaced = np.append(row[1:] == row[:-1], False) if len(kept) else np.empty(0, bool)
        taken = np.zeros(len(data) + 1, np.int8)
        np.add.at(taken, starts[kept], 1)
        np.add.at(taken, ends[kept] + spaced, -1)
        new = data.copy()
        new[ends[kept][spaced]] = 32
        taken = np.cumsum(taken[:-1], dtype=np.int8) > 0
        places = np.append(0, np.cumsum(taken))[offsets]
        out.append(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(new[taken])))
    return pa.concat_arrays(out) if out else pa.array([], pa.large_string())


def collapsed(text: Column, runs: Column) -> Column:
    """``text`` with each run cut to its first period, its words joined by one space; null and empty texts are empty."""

    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return kept_words(pa.array(texts, pa.large_string()), list(spans)).to_pandas()

    spans = F.flatten(F.transform(runs, lambda r: F.array(r["start"] + r["period"], r["start"] + r["length"])))
    return F.pandas_udf(run, "string")(F.coalesce(text, F.lit("")), spans)
