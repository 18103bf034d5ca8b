"""Cell visibility labels evaluated against a set of authorisation tokens.

A label is empty (public) or an expression of tokens joined by ``|`` (or) and
``&`` (and), grouped with parentheses. ``|`` and ``&`` may not be mixed
without parentheses. A malformed label (mixed operators, unbalanced
parentheses, an empty operand) is never visible. Token matching is exact and
case-sensitive.

Evaluation is a native expression: each token is replaced by ``1`` or ``0``
by membership in the authorisation array, then innermost groups that hold a
single kind of operator are folded to one digit until nothing changes (a label
of length L needs at most L folds). A well-formed label folds to one digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPERATORS = ["|", "&", "(", ")"]
# Splits before and after every operator character, keeping the operators.
_SPLIT = r"(?=[|&()])|(?<=[|&()])"

# Folding rules: a parenthesised or whole-label run of digits under one operator.
_FOLDS = [
    (r"\(1(&1)*\)", "1"),
    (r"\((?:[01]&)*0(?:&[01])*\)", "0"),
    (r"\(0(\|0)*\)", "0"),
    (r"\((?:[01]\|)*1(?:\|[01])*\)", "1"),
    (r"^1(&1)*$", "1"),
    (r"^(?:[01]&)*0(?:&[01])*$", "0"),
    (r"^0(\|0)*$", "0"),
    (r"^(?:[01]\|)*1(?:\|[01])*$", "1"),
]


def label_tokens(label: Column) -> Column:
    """The distinct authorisation tokens a label mentions."""
    pieces = F.split(label, _SPLIT, -1)
    return F.array_distinct(F.filter(pieces, lambda p: ~p.isin(_OPERATORS) & (p != "")))


def _fold(expr: Column) -> Column:
    for pattern, repl in _FOLDS:
        expr = F.regexp_replace(expr, pattern, repl)
    return expr


def is_visible(label: Column, auths: Column) -> Column:
    """True when ``label`` is public or satisfied by the token array ``auths``."""
    pieces = F.split(label, _SPLIT, -1)
    digits = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(p.isin(_OPERATORS), p)
            .when(p == "", p)
            .when(F.array_contains(auths, p), F.lit("1"))
            .otherwise(F.lit("0")),
        ),
        "",
    )
    folded = F.aggregate(F.sequence(F.lit(0), F.length(label)), digits, lambda acc, _: _fold(acc))
    return F.coalesce(label, F.lit("")).eqNullSafe("") | (folded == "1")


def auth_set(auths_text: Column) -> Column:
    """Comma-separated authorisation text to a token array (trimmed, empties dropped)."""
    pieces = F.transform(F.split(auths_text, ",", -1), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))
