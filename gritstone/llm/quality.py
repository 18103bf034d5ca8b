"""Document quality learned from preferences: a Bradley-Terry model over pairs of a good and a bad text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.llm.words import hash_words, slices
from gritstone.session import cut_lineage

#: About how many labelled rows are compared with each other.
BLOCK_ROWS = 4000


class Ranking(NamedTuple):
    """Weights of the features, and the score that separates good from bad."""

    weights: np.ndarray
    threshold: float


def features(texts: pa.Array) -> np.ndarray:
    """For each whole text: square roots of the shares of each ASCII character and of all other bytes, the share of
    distinct words, and the mean length of a word. A text without words has zeros there."""
    out = np.zeros((len(texts), 131), np.float32)
    for first, data, offsets in slices(texts):
        rows, sizes = len(offsets) - 1, np.diff(offsets)
        row = np.repeat(np.arange(rows), sizes)
        counts = np.bincount(row * 129 + np.minimum(data, 128), minlength=rows * 129).reshape(rows, 129)
        out[first : first + rows, :129] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
        words, bounds = hash_words(data, offsets)
        number = np.diff(bounds)
        keys = np.sort(np.repeat(np.arange(rows, dtype=np.uint64), number) << np.uint64(40) | words >> np.uint64(24))
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
        out[first : first + rows, 129] = distinct / np.maximum(number, 1)
        out[first : first + rows, 130] = np.minimum(1, sizes / np.maximum(number, 1) / 20) * (number > 0)
    return out


def text_features(text: Column) -> Column:
    """The features of each text as an array."""
    return F.pandas_udf(lambda texts: pd.Series(list(features(pa.array(texts, pa.large_string())))), "array<float>")(text)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "good"])
    return pd.DataFrame({"good": [rows["good"].to_numpy(bool).tobytes()], "x": [np.stack(rows["x"].to_numpy()).astype(np.float32).tobytes()]})


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for good, x in zip(batch["good"], batch["x"], strict=True):
            good = np.frombuffer(good, bool)
            yield good, np.frombuffer(x, np.float32).reshape(len(good), -1).astype(float)


def _newton_sums(weights: np.ndarray, pairs_each: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds up slope, curvature and number of the pairs in each task's blocks."""
    size = len(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size + size * size + 1)
        for good, x in _unpacked(batches):
            rare, common = sorted((np.flatnonzero(good), np.flatnonzero(~good)), key=len)
            if not len(rare):
                continue
            draw = np.random.default_rng(0).choice(common, (len(rare), pairs_each))
            for first in range(0, len(rare), 500):
                some = rare[first : first + 500]
                difference = (x[np.repeat(some, pairs_each)] - x[draw[first : first + 500].ravel()]) * (1 if good[rare[0]] else -1)
                lose = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
                sums[:size] += difference.T @ lose
                sums[size:-1] += ((difference * (lose * (1 - lose))[:, None]).T @ difference).ravel()
                sums[-1] += len(lose)
        yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})

    return run


def learn_ranking(labelled: DataFrame, pairs_each: int = 20, penalty: float = 1e-3) -> Ranking:
    """Fit the ranking to all rows of ``labelled``: good (boolean), and text or its features x. Rows with a null are ignored.

    The rows are dealt into blocks of some thousand, in which each row of the rarer label meets ``pairs_each`` drawn rows
    of the other. The chance that the good one wins is logistic in the difference of the features, fitted by Newton's
    method on sums over all blocks. The threshold parts the scores of all rows at the share of bad ones. Without rows
    of both labels all scores are equal and count as good.
    """
    if "x" not in labelled.columns:
        labelled = labelled.where("text is not null").withColumn("x", text_features(F.col("text")))
    rows = cut_lineage(labelled.where("x is not null and good is not null").select(F.xxhash64(*labelled.columns).alias("order"), "good", "x"))
    count, good = rows.agg(F.count("*"), F.count_if("good")).first()
    if good in (0, count):
        return Ranking(np.zeros(131), 0.0)
    dealt = rows.groupBy(F.pmod("order", F.lit(max(1, count // BLOCK_ROWS))).alias("block"))
    blocks = cut_lineage(dealt.applyInPandas(_block, "good binary, x binary"))
    weights = np.zeros(131)
    for _ in range(12):
        parts = blocks.mapInPandas(_newton_sums(weights, pairs_each), "place int, value double")
        sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
        pairs = max(sums[-1], 1)
        slope, curve = sums[:131] / pairs - penalty * weights, sums[131:-1].reshape(131, 131) / pairs + penalty * np.eye(131)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, x in _unpacked(batches):
            yield pd.DataFrame({"score": x @ weights})

    scores = cut_lineage(blocks.mapInPandas(scored, "score double"))
    last_bad = scores.agg(F.percentile_approx("score", 1 - good / count, 100000)).first()[0]
    first_good = scores.where(F.col("score") > last_bad).agg(F.min("score")).first()[0]
    return Ranking(weights, last_bad if first_good is None else (last_bad + first_good) / 2)


def quality_score(text: Column, ranking: Ranking, cut: float = 0.3) -> Column:
    """Score from 0 to 1 that reaches ``cut`` exactly where the ranking reaches its threshold. Null counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        above = features(pa.array(texts, pa.large_string())) @ ranking.weights - ranking.threshold
        return pd.Series(1 / (1 + (1 - cut) / cut * np.exp(-np.clip(above, -50, 50))))

    return F.pandas_udf(run, "double")(text)
