"""Language identification by cross-parsing: how few phrases of a language's reference text make up a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gritstone.llm.words import slices

#: Code for a text without letters.
UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW = 512
#: Bits a byte above which a text is in none of the languages, and bits that any text may cost besides. Texts in a
#: learned language take 1.8 to 3.7, those in another one mostly 4.2 to 8.
FOREIGN_BITS, SPARE_BITS = 4.2, 64

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:97] = _LETTER[123:128] = 32


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text with every run of ASCII characters that are no letters as one space."""
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the substrings of ``text``; state 0 starts."""
    after, link, longest, last = [{}], [-1], [0], 0
    for symbol in text:
        new, state = len(after), last
        after.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in after[state]:
            after[state][symbol] = new
            state = link[state]
        if state >= 0:
            found = after[state][symbol]
            if longest[found] == longest[state] + 1:
                link[new] = found
            else:
                copy = len(after)
                after.append(dict(after[found]))
                longest.append(longest[state] + 1)
                link.append(link[found])
                link[found] = link[new] = copy
                while state >= 0 and after[state].get(symbol) == found:
                    after[state][symbol] = copy
                    state = link[state]
        last = new
    return after


def _parser(reference: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """(column of each byte, table, columns). A cell holds twice the next state's row, plus 1 if a new phrase begins
    because the reference has no longer match; the last column is the padding, which changes nothing."""
    after = suffix_automaton(reference)
    known = sorted(set(reference))
    width = len(known) + 2
    column = np.full(256, len(known), np.int32)
    column[known] = np.arange(len(known))
    start = np.ones(width, np.int32)
    for symbol, state in after[0].items():
        start[column[symbol]] = 2 * state * width + 1
    table = np.tile(start, (len(after), 1))
    for state, moves in enumerate(after):
        for symbol, to in moves.items():
            table[state, column[symbol]] = 2 * to * width
    table[0] = start
    table[:, -1] = 0
    return column, table.ravel(), width


def phrases(data: np.ndarray, offsets: np.ndarray, parser: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Phrases that each row parses into, given the ``parser`` of a reference text. All windows of all rows advance together; a phrase ends with its window."""
    column, table, width = parser
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), windows)
    starts = offsets[:-1][row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    left = np.minimum(offsets[1:][row] - starts, WINDOW)
    order = np.argsort(-left, kind="stable")
    starts, left, codes = starts[order], left[order], column[data]
    state, found = np.zeros(len(row), np.int32), np.zeros(len(row), np.int32)
    active = np.searchsorted(-left, -np.arange(WINDOW), "left")
    for k in range(WINDOW):
        n = int(active[k])
        if not n:
            break
        cell = table[state[:n] + codes[starts[:n] + k]]
        found[:n] += cell & 1
        state[:n] = cell >> 1
    return np.bincount(row[order], found, len(sizes))


def learn_languages(labelled: DataFrame, documents: int = 160, excerpt: int = 300) -> dict[str, bytes]:
    """A reference text for each language: excerpts from about ``documents`` of its texts, chosen by a hash.

    ``labelled``: text, lang; rows with a null are ignored. The sample is bounded for each language, and copies of a text
    count once. Every language gives one excerpt at least.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"), F.min(draw).alias("least")).collect()
    if not sizes:
        return {}
    limits = {r["lang"]: max(r["least"] + 1, int(min(1.0, 1.3 * documents / max(1, r["texts"])) * (1 << 30))) for r in sizes}
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - excerpt, F.lit(1))) + 1
    rows = (
        known.where(draw < limit)
        .select("lang", draw.alias("draw"), F.lower(F.substring("text", begin.cast("int"), F.lit(excerpt))).alias("part")).distinct().collect()
    )
    out = {}
    for lang in sorted(limits):
        chosen = sorted((r["draw"], r["part"]) for r in rows if r["lang"] == lang)[:documents]
        data = np.frombuffer(" ".join(part for _, part in chosen).encode(), np.uint8)
        if len(data):
            out[lang] = _letters(data, np.array([0, len(data)]))[0].tobytes()
    return out


def name_languages(batches: Iterator[pa.Array], references: Mapping[str, bytes], reject: bool) -> Iterator[pa.Array]:
    """(lang_pred, score) of each text in lower case. The parsers take about 20 MB a language, so they last as long as
    the batches do: Python workers go on to other tasks, which need the memory."""
    names = sorted(references)
    parsers = [_parser(references[name]) for name in names]
    place = [np.log2(len(references[name]) + 1) for name in names]
    for texts in batches:
        bits, sizes = np.zeros((len(texts), len(names))), np.zeros(len(texts))
        for first, data, offsets in slices(texts):
            data, offsets = _letters(data, offsets)
            sizes[first : first + len(offsets) - 1] = np.diff(offsets)
            for k, parser in enumerate(parsers):
                bits[first : first + len(offsets) - 1, k] = phrases(data, offsets, parser) * place[k]
        best = bits.argmin(axis=1)
        named = texts.is_valid().to_numpy(zero_copy_only=False)
        if reject:
            named = named & (bits.min(axis=1) <= FOREIGN_BITS * sizes + SPARE_BITS)
        excess = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(1, 1000 / np.maximum(sizes, 1))[:, None]
        found = np.where(named, np.array(names, object)[best], UNDETERMINED)
        yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.where(named, 1 / np.exp2(-excess).sum(axis=1), 0.0))], names=["lang_pred", "score"])


def predicted_languages(docs: DataFrame, references: Mapping[str, bytes], reject: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score, replaced if they exist.

    A text costs the number of its phrases times the bits that name a place in the reference; the cheapest language
    wins, ties going to the first name. The score is its share when each language weighs 2 to the minus its bits for a
    thousand bytes at most. A null text or one without a letter is ``und`` with score 0, as is all without references.
    With ``reject`` so is a text that even the cheapest language parses hardly better than unrelated text.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return name_languages(batches, references, reject)

    if not references:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    predict = F.arrow_udf(run, "lang_pred string, score double")
    return docs.withColumn("found_", predict(F.when(F.col("text").rlike(LETTER), F.lower("text")))).select(*docs.columns, "found_.*")


def identified(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages; without references, those whose text has a letter."""
    if not references:
        return docs.where(F.col("text").rlike(LETTER))
    return predicted_languages(docs, references, reject=True).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)
