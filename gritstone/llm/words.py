"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z count as a-z unless said. All functions work on
slices of about a megabyte, so memory is bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_RANDOM = np.random.default_rng(64)
_EXACT = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER = _EXACT[_FOLD]
_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size, made = max(n, SLICE_BYTES), []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > SLICE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and where each row starts in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows with about ``limit`` bytes, one row at least."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word and the byte after its last; no word crosses rows."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = _SPACE[data]
    opens, closes = np.empty(n, bool), np.empty(n, bool)
    opens[1:], closes[:-1] = gap[:-1], gap[1:]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    return np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row the index of its first word (one more entry closes the last row).

    With ``fold`` A-Z count as a-z."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    power, inverse = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LETTER if fold else _EXACT)[data] * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of each row starts (closed by the end of the data), its row, and its number in the row."""
    opens = np.zeros(len(data) + 1, bool)
    opens[np.flatnonzero(data == 10) + 1] = True
    opens[offsets] = True
    lines = np.flatnonzero(opens)
    if len(lines) and lines[-1] != len(data):
        lines = np.append(lines, len(data))
    # Of rows that start at the same byte only the last has text; a line opened by a row's last newline is empty.
    row = np.searchsorted(offsets, lines[:-1], "right") - 1
    return lines, row, np.arange(len(row)) - np.searchsorted(row, row)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, also of those that cross rows."""
    full = max(0, len(words) - size + 1)
    runs = np.zeros(full, np.uint64)
    for k in range(size):
        runs += words[k : k + full] * _PLACE[k]
    return mix(runs)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row its distinct shingles of ``size`` words, sorted; fewer words make one shingle, none an empty set."""
    runs = shingle_hashes(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
