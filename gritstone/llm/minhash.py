"""MinHash samples, their bands and odd sketches, and the links between sets whose bands collide."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.operators.components import connected_components
from gritstone.llm.words import mix
from gritstone.session import PassingSteps

SAMPLES = 120

_RANDOM = np.random.default_rng(120)
_FACTOR = _RANDOM.integers(0, 2**31, SAMPLES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)[:, None]
_ROW = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(percent: int, samples: int = SAMPLES, most_missed: float = 1e-6) -> int:
    """Most samples a band may hold so that two sets of this similarity miss each other in all bands that rarely."""
    return max([1] + [r for r in range(1, 9) if (1 - (percent / 100) ** r) ** (samples // r) <= most_missed])


def min_samples(items: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set of 64-bit hashes."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(samples, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (short[k : k + 2048] * _FACTOR[:samples] + _SHIFT[:samples]).min(axis=1), out=least)
    return least


def min_samples_of_runs(items: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """As ``min_samples`` for many non-empty runs of ``items``, given where each starts: one row of samples a run."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), samples), np.uint32)
    for k in range(samples):
        out[:, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], starts)
    return out


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key a band: sets that agree on all its samples share it. One row of samples a set, or a single set's."""
    bands = least.shape[-1] // rows
    parts = (least[..., : bands * rows].astype(np.uint64) * _ROW[: bands * rows]).reshape(*least.shape[:-1], bands, rows).sum(axis=-1)
    return mix(parts + np.arange(bands, dtype=np.uint64)).view(np.int64)


def odd_sketch(least: np.ndarray, words: int = 8) -> np.ndarray:
    """Parity bitmap of the samples in ``words`` integers of 64 bits: each sample flips one bit, so the samples that
    two sets share cancel in the XOR of their bitmaps. ``least``: one row of samples a set, or a single set's."""
    rows = np.atleast_2d(least).astype(np.uint64)
    width = 64 * words
    bits = (mix(rows * _ROW[: rows.shape[1]]) % np.uint64(width)).astype(np.int64) + width * np.arange(len(rows))[:, None]
    odd = np.bincount(bits.ravel(), minlength=width * len(rows)).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(*least.shape[:-1], words)


def most_differing_bits(percent: int, samples: int = SAMPLES, words: int = 8) -> int:
    """Largest XOR count that a pair of this similarity can plausibly show: five standard deviations above the mean.

    The number of differing samples is binomial, and each flips two of the n bits. A bit stays set if it is flipped an
    odd number of times, so f flips leave n/2 * (1 - exp(-2f/n)) set bits; both sources of chance are added up.
    """
    p, n = 1 - percent / 100, 64 * words
    flips = 2 * samples * p
    from_samples = (2 * np.exp(-2 * flips / n)) ** 2 * samples * p * (1 - p)
    from_places = n / 4 * (1 - np.exp(-4 * flips / n)) - flips * np.exp(-4 * flips / n)
    return int(np.ceil(n / 2 * (1 - np.exp(-2 * flips / n)) + 5 * np.sqrt(from_samples + from_places)))


def similar(common, a, b, percent: int):
    """Whether sets of sizes a and b with so many common members reach the similarity, in whole numbers.

    Works on Spark columns and on NumPy arrays alike."""
    return 100 * common >= percent * (a + b - common)


def _differing(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def _links_across(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links between different components inside a bucket, by exact comparison of the full sets.

    Takes rows sorted by bucket; the last bucket of each batch waits for the rest of its rows.
    """

    def links(ids: np.ndarray, part: np.ndarray, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        parts, which, counts = np.unique(part, return_inverse=True, return_counts=True)
        if len(parts) == 1:
            return
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        names, items = np.unique(np.concatenate(sets), return_inverse=True)
        starts, mine = np.cumsum(sizes) - sizes, np.zeros(len(names), np.int64)
        # Of two components one is not the largest, so its members find every link.
        for x in np.flatnonzero(which != counts.argmax()):
            own = items[starts[x] : starts[x] + sizes[x]]
            mine[own] = 1
            common = np.add.reduceat(mine[items], starts)
            mine[own] = 0
            y = np.flatnonzero((which != which[x]) & similar(common, sizes[x], sizes, percent))
            # One link joins a component; more between the same two would only grow with the square of their sizes.
            joined, first = np.unique(which[y], return_index=True)
            yield np.minimum(ids[x], ids[y[first]]), np.maximum(ids[x], ids[y[first]])
            which[np.isin(which, joined)] = which[x]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                if not len(batch):
                    continue
                waiting.append(batch)
                if batch["bucket"].iloc[-1] == waiting[0]["bucket"].iloc[0]:
                    continue
            rows = pd.concat(waiting) if waiting else pd.DataFrame()
            if not len(rows):
                continue
            bucket, *columns = (rows[c].to_numpy() for c in ("bucket", "id", "component", "items"))
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist()
            ends = [*starts[1:], len(rows)] if batch is None else starts[1:]
            waiting = [rows.iloc[starts[-1] :]]
            found = [pair for a, b in zip(starts, ends, strict=False) for pair in links(*(c[a:b] for c in columns))]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return run


def linked_components(sets: DataFrame, members: Callable[[DataFrame], DataFrame], percent: int, samples: int = SAMPLES, words: int = 8, block: int = 1 << 20) -> DataFrame:
    """Components of the graph that links sets whose Jaccard similarity reaches ``percent`` / 100.

    ``sets``: id, n (size), bands, sketch, one row a set. ``members`` gives, for a table of ids, their full sets
    (id, items); the sketches
    hold ``samples`` samples in ``words`` integers. Returns id, component (its smallest id) for the linked ones.

    First every bucket of a band is linked to its smallest id: as many pairs as members. The odd sketches drop pairs
    that cannot be similar, the full sets confirm the others. Pairs inside a component need no further look. What may
    still be missing are links between different components that meet in a bucket of three or more. Those buckets are
    compared by their full sets where they lie, so that no list of pairs arises; buckets of over ``block`` set members are
    cut into blocks, and every two blocks meet in one task.
    """
    steps = PassingSteps()
    limit = most_differing_bits(percent, samples, words)
    sketches = sets.select("id", "n", "sketch")
    # Partial counts and minima, then a join: no bucket is brought into one task.
    placed = sets.select("id", "n", F.explode("bands").alias("band"))
    buckets = steps.cut_lineage(placed.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1"))
    shared = steps.cut_lineage(placed.join(buckets, "band"))

    full = steps.cut_lineage(members(shared.select("id").distinct()))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that are similar: by size and sketch first, then by their full sets."""
        sides = [sketches.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab"]
        likely = steps.cut_lineage(
            pairs.distinct().join(sides[0], "a").join(sides[1], "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .where(_differing("sketch_a", "sketch_b") <= limit)
            .select("a", "b")
        )
        both = likely.join(full.select(F.col("id").alias("a"), F.col("items").alias("of_a")), "a").join(
            full.select(F.col("id").alias("b"), F.col("items").alias("of_b")), "b"
        )
        common = F.size(F.array_intersect("of_a", "of_b"))
        return steps.cut_lineage(both.where(similar(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"))

    links = confirmed(shared.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    parts = connected_components(links)
    large = shared.where("size > 2").join(parts, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = large.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.sum("n").alias("members")).where("one < other")
    crowded = (
        large.join(mixed.select("band", F.ceil(F.col("members") / block).alias("blocks")), "band")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    together = crowded.join(full, "id").repartition("bucket").sortWithinPartitions("bucket")
    missed = steps.cut_lineage(together.mapInPandas(_links_across(percent), "a long, b long").distinct())
    if not missed.isEmpty():
        parts = connected_components(links.union(missed))
    steps.clear()
    return parts
