"""Packing documents into training sequences: linear grouping of long pieces, best fit for short ones.

Only the number of pieces of each length matters to the plan, and lengths are at most the sequence length. So the
driver plans over that histogram, whatever the number of documents, and Spark numbers the pieces and looks them up.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gritstone.llm.numbering import numbered
from gritstone.session import cut_lineage

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of byte strings and their ranks; its end-of-text mark follows the last rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@functools.cache
def _slow_tokenizer(ranks_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(ranks_file.removesuffix(".tiktoken") + ".json")


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The ids of a text. Runs of white space of about a million characters exceed the stack of the fast tokenizer's
    pattern; such texts go to the other form of the same vocabulary, a ``.json`` file beside the ranks."""
    try:
        return encoder(ranks_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_slow_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids, np.uint32)


def pieces(docs: DataFrame, ranks_file: str, capacity: int) -> DataFrame:
    """Tokenize each text, close it with id 0 and cut it from the end into pieces of ``capacity`` ids, the first shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py() or "", ranks_file), 0).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*out) if out else [()] * 5)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def equal_groups(counts: Mapping[int, int], groups: int) -> list[dict[int, int]]:
    """Cut a histogram of lengths, in ascending order, into groups of equally many items."""
    total, seen, out = sum(counts.values()), 0, defaultdict(dict)
    for length, n in sorted(counts.items()):
        while n:
            group = seen * groups // total
            fit = min(n, -(-(group + 1) * total // groups) - seen)
            out[group][length] = fit
            seen, n = seen + fit, n - fit
    return list(out.values())


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (items of each size) and how often to use them: the linear program's optimum, rounded down.

    Columns are generated: the dual prices of the current basis value each size, and a knapsack over the capacity
    finds the configuration worth most. When none is worth more than a sequence, the basis is optimal.
    """
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / basis.diagonal()
    for _ in range(50 * len(sizes)):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            value = worth[room - sizes[fits]] + price[fits]
            best = int(value.argmax())
            worth[room], last[room] = (value[best], fits[best]) if value[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        uses -= ratio[leaves] * change
        uses[leaves] = ratio[leaves]
        uses = np.maximum(uses, 0)
        basis[:, leaves] = column
    return [(basis[:, k].astype(int), int(uses[k] + 1e-9)) for k in range(len(sizes)) if uses[k] >= 1]


def plan(counts: Mapping[int, int], capacity: int, groups: int = 48, small: int = 8) -> list[tuple[int, list[int]]]:
    """Kinds of sequences as (how many, lengths inside) that hold each length exactly as often as ``counts`` says.

    Lengths over ``capacity`` / ``small`` are large. They form ``groups`` groups of equal cardinality, count as the
    largest of their group, and fill the best configurations of these few sizes. Actual lengths then take the places
    of the rounded ones. All others go, longest first, into the tightest gap that holds them, or open a sequence.
    """
    counts = {length: n for length, n in counts.items() if n}
    kinds = [(counts.pop(capacity), [capacity])] if capacity in counts else []
    large = {length: n for length, n in counts.items() if length * small > capacity}
    rest = defaultdict(int, {length: n for length, n in counts.items() if length not in large})
    grouped = equal_groups(large, groups) if large else []
    merged: dict[int, dict[int, int]] = {}
    for group in grouped:  # groups with the same largest length count as one size
        own = merged.setdefault(max(group), {})
        for length, n in group.items():
            own[length] = own.get(length, 0) + n
    sizes = np.array(sorted(merged), int)
    queues = [[[length, n] for length, n in sorted(merged[size].items())] for size in sizes.tolist()]
    configurations = best_configurations(sizes, np.array([sum(n for _, n in q) for q in queues], float), capacity) if large else []
    for places, uses in configurations:
        wanted = [(queues[k], int(n)) for k, n in enumerate(places) if n]
        while uses and all(sum(n for _, n in q) >= k for q, k in wanted):
            times = min([uses, *(q[-1][1] // k for q, k in wanted)])
            inside = []
            for queue, k in wanted:
                for _ in range(1 if times else k):
                    queue[-1][1] -= times * k or 1
                    inside += [queue[-1][0]] * (k if times else 1)
                    if not queue[-1][1]:
                        queue.pop()
            kinds.append((times or 1, inside))
            uses -= times or 1
    for queue in queues:
        for length, n in queue:
            rest[length] += n
    # Best fit by counts: kinds by the room they have left; a bit of ``open_`` is set where there are any.
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    open_ = 0
    for n, inside in kinds:
        by_room[capacity - sum(inside)].append((n, inside))
        open_ |= 1 << capacity - sum(inside)
    for length, n in sorted(rest.items(), reverse=True):
        while n:
            if fitting := open_ >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                there, inside = by_room[room].pop()
                used, each = min(there, n), 1
                if there > used:
                    by_room[room].append((there - used, inside))
            else:
                room, inside, each = capacity, [], min(n, capacity // length)
                used = n // each
            if room != capacity and not by_room[room]:
                open_ &= ~(1 << room)
            left = room - each * length
            by_room[left].append((used, inside + [length] * each))
            open_ |= 1 << left
            n -= used * each
    return [kind for same in by_room.values() for kind in same]


def layout(kinds: list[tuple[int, list[int]]]) -> np.ndarray:
    """Runs (length, first number, first sequence, offset), sorted: the pieces of a length, numbered from 0, lie in
    consecutive sequences at one offset until the next run of that length."""
    used: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for n, inside in kinds:
        offset = 0
        for length in inside:
            runs.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def packed(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None) -> DataFrame:
    """Pack the tokens of all ``docs`` (doc_id, text) into few sequences of at most ``capacity`` ids.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers), sequence_id and offset (its gapless place there). Documents end
    with id 0, and only longer ones are cut. A null or empty text is that one id. Repeated rows are packed each; other
    columns are ignored. ``ranks_file`` is by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    found = cut_lineage(pieces(docs, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity))
    runs = layout(plan({r["length"]: r["count"] for r in found.groupBy("length").count().collect()}, capacity))
    order = runs[:, 0] << 44 | runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = runs[np.searchsorted(order, length << 44 | number, "right") - 1] if len(number) else runs[:0]
            columns = [*batch.columns[:-1], pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = numbered(found, "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256)), ["doc_id", "piece", "ids_crc32"], "number")
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
