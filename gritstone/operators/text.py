"""Tokens, n-grams and keyword matches over text lines.

Lines are identified by ``(file, offset)``. Every operator here is a narrow
map over lines (one ``posexplode``), so it scales with the scan; the counting
operators add one partial-then-final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gritstone.functions.text import ngrams, tokens
from gritstone.operators.joins import join_lookup
from gritstone.session import cut_lineage

LINE_ID = ("file", "offset")


def tokenize(lines: DataFrame, line_col: str = "line", ids: Sequence[str] = LINE_ID) -> DataFrame:
    """One row per token: the line id, zero-based ``pos`` and ``token``."""
    return lines.select(*ids, F.posexplode(tokens(F.col(line_col))).alias("pos", "token")).select(
        *ids, F.col("pos").cast("int").alias("pos"), "token"
    )


def line_ngrams(lines: DataFrame, n: int = 2, line_col: str = "line", ids: Sequence[str] = LINE_ID) -> DataFrame:
    """One row per run of ``n`` consecutive tokens of a line, in order, not deduplicated."""
    return lines.select(*ids, F.posexplode(ngrams(tokens(F.col(line_col)), n)).alias("pos", "gram")).select(
        *ids, F.col("pos").cast("int").alias("pos"), "gram"
    )


def ngram_frequencies(lines: DataFrame, n: int = 2, line_col: str = "line", ids: Sequence[str] = LINE_ID) -> DataFrame:
    """Per distinct gram: occurrences over all lines and the number of lines holding it.

    Lines are dealt out whole, before they are split: grams with their line's id are several times longer, and hardly
    any repeat within a line. So each task counts the grams of its own lines, and sends one row per gram to be summed.
    As it holds a count per gram and line, the lines go to four times as many tasks as other shuffles have.
    """
    tasks = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = line_ngrams(lines.repartition(tasks, *ids), n, line_col, ids)
    per_line = grams.groupBy("gram", *ids).agg(F.count(F.lit(1)).alias("k"))
    return per_line.groupBy("gram").agg(
        F.sum("k").cast("long").alias("n_occurrences"), F.count(F.lit(1)).cast("long").alias("n_lines")
    )


def keyword_set(keywords: DataFrame, col: str = "token") -> DataFrame:
    """The distinct keyword texts, exact (a trailing space is part of a keyword)."""
    return keywords.select(F.col(col).alias("token")).filter(F.col("token").isNotNull()).distinct()


def match_keywords(lines: DataFrame, keywords: DataFrame, line_col: str = "line",
                   ids: Sequence[str] = LINE_ID) -> DataFrame:
    """One row per token occurrence equal to a keyword (exact, case-sensitive)."""
    return join_lookup(tokenize(lines, line_col, ids), keyword_set(keywords), "token", "left_semi").select(
        *ids, "pos", "token"
    )


def keyword_counts(lines: DataFrame, keywords: DataFrame, line_col: str = "line",
                   ids: Sequence[str] = LINE_ID) -> DataFrame:
    """Per distinct keyword: matching token occurrences and lines (0 and 0 when unmatched)."""
    matches = match_keywords(lines, keywords, line_col, ids)
    per_line = matches.groupBy("token", *ids).agg(F.count(F.lit(1)).alias("k"))
    per_kw = per_line.groupBy("token").agg(F.sum("k").alias("occurrences"), F.count(F.lit(1)).alias("lines"))
    return keyword_set(keywords).join(per_kw, "token", "left").select(
        F.col("token").alias("keyword"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def pair_scores(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Log-likelihood ratio of every pair of neighbouring non-empty tokens: how far its frequency is from chance.

    Pairs are counted once and stored; the counts of first and second tokens are sums over distinct pairs, so a
    frequent word is never gathered with all its occurrences.
    """
    found = tokens(F.col(line_col))
    after = F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0)))
    pairs = lines.where(F.col(line_col).isNotNull()).select(
        F.inline(F.arrays_zip(found.alias("first_token"), after.alias("second_token")))
    ).toDF("first_token", "second_token")
    counts = cut_lineage(
        pairs.where("first_token <> '' and second_token <> ''").groupBy("first_token", "second_token").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    total = F.lit(float(counts.agg(F.sum("occurrences")).first()[0] or 0))
    k, a, b = (F.col(c).cast("double") for c in ("occurrences", "of_first", "of_second"))

    def part(seen: Column, chance: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / chance)).otherwise(0.0)

    ratio = 2 * (
        part(k, a * b / total) + part(a - k, a * (total - b) / total) + part(b - k, (total - a) * b / total)
        + part(total - a - b + k, (total - a) * (total - b) / total)
    )
    return (
        counts.join(counts.groupBy("first_token").agg(F.sum("occurrences").alias("of_first")), "first_token")
        .join(counts.groupBy("second_token").agg(F.sum("occurrences").alias("of_second")), "second_token")
        .select("first_token", "second_token", "occurrences", (a * b / total).alias("expected"), F.greatest(ratio, F.lit(0.0)).alias("score"))
    )
