"""Tokens and n-grams of text lines as native array expressions.

Tokens are separated by single spaces: trailing spaces are removed first, and
inner or leading empty tokens are kept, so ``'a  b'`` has the tokens ``a``,
empty, ``b``. A line that is empty or only spaces has no tokens. Tabs and
punctuation belong to tokens and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The space-separated tokens of a line (empty array for a blank line)."""
    stripped = F.regexp_replace(line, " +$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def ngrams(toks: Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by single spaces, in order.

    Built by zipping ``n`` shifted slices of the token array, so each line
    costs O(n * tokens) and no lambda re-evaluates the token array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    count = F.size(toks) - F.lit(n - 1)
    grams = F.slice(toks, 1, count)
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(toks, k + 1, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(count >= 1, grams).otherwise(F.array().cast("array<string>"))
