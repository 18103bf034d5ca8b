"""Scoring texts with a smoothed two-word language model of the whole corpus, run as a weighted backoff automaton.

The automaton has a state for each word, the last one read. An arc leads on for each word seen after it; a failure arc
leads to the start state, which knows every word. It grows with the corpus, so no task holds all of it. Texts are read
in blocks. A block asks for the counts of just the words and pairs in it, each part of the key range answers all
blocks, and the block then runs its texts through its own piece of the automaton.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gritstone.llm.words import hash_words, mix, slices
from gritstone.session import cut_lineage

BLOCK_BYTES = 8 << 20
#: Stands after the last word of a text, and so before the first one of the next.
END = np.uint64(0x454E44)
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Compressed by byte place, as most values are small."""
    return zlib.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, with the words' hashes: sorted, each once a block."""
    for batch in batches:
        for first, data, offsets in slices(batch.column("text"), BLOCK_BYTES):
            words, bounds = hash_words(data, offsets)
            sizes = np.diff(bounds) + 1
            tokens = np.full(sizes.sum(), END)
            last = np.cumsum(sizes) - 1
            tokens[np.delete(np.arange(len(tokens)), last)] = words
            names, number = np.unique(tokens, return_inverse=True)
            own = batch.slice(first, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in (
                    (own.column("doc_id").to_pylist(), pa.list_(pa.int64())), (own.column("learn").to_pylist(), pa.list_(pa.bool_())),
                    (sizes, pa.list_(pa.int32())), (names.tobytes(), pa.binary()), (_pack(number.astype(np.uint32)), pa.binary()))],
                ["doc_ids", "learn", "sizes", "names", "tokens"],
            )


def _read(block: dict) -> tuple[np.ndarray, ...]:
    """(texts' sizes, words' hashes, each token's word, the word before, the pairs sorted, each token's pair, learn)."""
    sizes, names = np.asarray(block["sizes"], np.int64), np.frombuffer(block["names"], np.uint64)
    number = _unpack(block["tokens"], np.uint32)
    before = np.append(np.searchsorted(names, END), number[:-1]).astype(np.uint32)
    pairs = mix(names[before] * _PLACE[0] + names[number] * _PLACE[1])
    return sizes, names, number, before, *np.unique(pairs, return_inverse=True), np.repeat(np.asarray(block["learn"], bool), sizes)


def text_scores(docs: DataFrame, fallback: float = 0.9) -> DataFrame:
    """Score every text of ``docs``: doc_id, text, learn (boolean; null: no). The model is learned from the rows to learn.

    Words are split at ASCII white space, with A-Z as a-z; an end follows the last one. A word w has the probability
    b(w) = (c + 0.5) / (N + 0.5 (V + 1)), where c is its count, N that of all tokens and V the number of different ones
    in the learned texts. After a known word h it is (1 - ``fallback``) c(hw) / c(h) + ``fallback`` b(w).

    Returns per row doc_id, learn, n_tokens, n_known (tokens with c > 0), train_tokens (N), base_score (sum of log10 b)
    and score (log10 of the text's probability). A null text is empty: one end. Repeated rows count each. Words and pairs
    are told apart by 64 bits.
    """
    spark = docs.sparkSession
    bits = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    blocks = cut_lineage(
        texts.mapInArrow(_blocks, "doc_ids array<long>, learn array<boolean>, sizes array<int>, names binary, tokens binary")
        .withColumn("block", F.monotonically_increasing_id())
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each part of the key range the block's words and pairs there, with their counts in its learned texts."""
        edges = np.arange(2**bits, dtype=np.uint64)
        for batch in batches:
            for block in batch.to_pylist():
                _, names, number, _, pairs, pair, learn = _read(block)
                counts = [np.bincount(x[learn], minlength=len(of)).astype(np.uint32) for x, of in ((number, names), (pair, pairs))]
                cuts = [np.append(np.searchsorted(of, edges << np.uint64(64 - bits)), len(of)) for of in (names, pairs)]
                rows = []
                for part in range(2**bits):
                    (a, b), (c, d) = (cut[part : part + 2] for cut in cuts)
                    if b > a or d > c:
                        rows.append((block["block"], part, names[a:b].tobytes(), _pack(counts[0][a:b]), _pack(np.diff(pairs[c:d], prepend=np.uint64(0))), _pack(counts[1][c:d])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.binary()] * 4), strict=True)],
                    ["block", "part", "names", "name_counts", "pairs", "pair_counts"],
                )

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        """Counts over all blocks, in the order in which each block asked."""
        out = {"block": asked["block"], "part": asked["part"]}
        for key, counts in (("names", "name_counts"), ("pairs", "pair_counts")):
            # Pairs come as steps from one to the next, which are shorter.
            keys = [np.frombuffer(k, np.uint64) if key == "names" else np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in asked[key]]
            different, which = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(which, np.concatenate([_unpack(c, np.uint32) for c in asked[counts]]), len(different)).astype(np.uint64)
            out[counts] = [_pack(x) for x in np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])]
            if key == "names":
                out["known"] = [int((total > 0).sum())] + [0] * (len(asked) - 1)
                out["tokens"] = [int(total.sum())] + [0] * (len(asked) - 1)
        return pd.DataFrame(out)

    answers = cut_lineage(
        blocks.mapInArrow(ask, "block long, part int, names binary, name_counts binary, pairs binary, pair_counts binary")
        .groupBy("part").applyInPandas(answer, "block long, part int, name_counts binary, pair_counts binary, known long, tokens long")
    )
    sums = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("known"), F.lit(0)).alias("known")).first()
    total, mass = sums["tokens"], sums["tokens"] + 0.5 * (sums["known"] + 1)

    def run(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """One pass over the block's texts: an arc where the pair is known, else the failure arc and the start state's."""
        block, found = block.iloc[0].to_dict(), found.sort_values("part")
        sizes, _, number, before, _, pair, _ = _read(block)
        word, both = (np.concatenate([_unpack(x, np.uint64) for x in found[c]]).astype(float) for c in ("name_counts", "pair_counts"))
        base = (word[number] + 0.5) / mass
        state = word[before]
        step = np.where(state > 0, (1 - fallback) * both[pair] / np.maximum(state, 1) + fallback * base, base)
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "doc_id": pd.array(block["doc_ids"], "Int64"), "learn": block["learn"], "n_tokens": sizes,
            "n_known": np.add.reduceat((word[number] > 0).astype(np.int64), starts), "train_tokens": total,
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(step), starts),
        })

    schema = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(run, schema)
