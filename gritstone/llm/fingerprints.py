"""Document fingerprints that add up: a multiset hash over paragraphs.

A fingerprint is a wide vector, the sum of the vectors of all paragraphs (lines): 16 lanes modulo 2**32 from a
cryptographic hash of the paragraph, and 256 lanes modulo 2**16 to which each run of up to three words in it adds or
takes one. So paragraphs may come in any order, and a paragraph is inserted or deleted by adding or subtracting its own
fingerprint. The first lanes tell whether two multisets are equal, the others estimate how alike they are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gritstone.llm.words import hash_words, line_starts, mix, slices

LANES = 256
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _exact(text: str) -> np.ndarray:
    digests = b"".join([hashlib.blake2b(line.encode("utf-8", "surrogatepass")).digest() for line in text.split("\n")])
    return np.frombuffer(digests, "<u4").reshape(-1, 16).sum(axis=0, dtype=np.uint32)


def _alike(texts: pa.Array) -> np.ndarray:
    out = np.zeros((len(texts), LANES), np.int16)
    for first, data, offsets in slices(texts):
        lines, row, _ = line_starts(data, offsets)
        words, bounds = hash_words(data, lines)
        line = np.repeat(np.arange(len(row)), np.diff(bounds))
        runs = words * _PLACE[0]
        for k in (1, 2):
            runs[:-k] += np.where(line[k:] == line[:-k], words[k:] * _PLACE[k], np.uint64(0))
        runs = mix(runs)
        lane = row[line] * LANES + (runs % np.uint64(LANES)).astype(np.int64)
        sums = np.bincount(lane, np.where(runs >> np.uint64(63), 1, -1), minlength=LANES * (len(offsets) - 1))
        out[first : first + len(offsets) - 1] = sums.astype(np.int64).astype(np.int16).reshape(-1, LANES)
    return out


def _read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data, "<u4", 16), np.frombuffer(data, "<i2", offset=64)


def _write(exact: np.ndarray, alike: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u4").tobytes() + alike.astype("<i2").tobytes()).decode()


def fingerprinted(rows: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """``rows`` with each text column in ``texts`` replaced by the fingerprint of its whole text, under the name given.

    A fingerprint is base64 text. Null counts as empty; all other columns stay, repeated and empty rows too.
    """
    schema = StructType([StructField(texts.get(f.name, f.name), StringType() if f.name in texts else f.dataType) for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                if name in texts:
                    column = pa.array([_write(_exact(text.as_py() or ""), alike) for text, alike in zip(column, _alike(column), strict=True)], pa.string())
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def changed(whole: str, part: str, sign: int) -> str:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``part``."""
    (a, x), (b, y) = _read(whole), _read(part)
    return _write(a + b if sign > 0 else a - b, x + y if sign > 0 else x - y)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: cosine of the counts of three-word runs behind two fingerprints; 1 if the fingerprints are equal."""

    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.array([_read(f)[1] for f in side], float).reshape(len(side), LANES) for side in (left, right))
        norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return pd.Series(np.where(left == right, 1.0, np.clip((x * y).sum(axis=1) / np.maximum(norms, 1), 0, 1)))

    return F.pandas_udf(run, "double")(a, b)
