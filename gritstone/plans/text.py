"""Text line jobs: tokens, n-grams and keyword matches over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gritstone.operators import text
from gritstone.session import output_path
from gritstone.sources.tables import load

LINES = "text_lines"
KEYWORDS = "keyword_list"


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokenize(load(spark, data_dir, LINES))


def line_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every n-gram of every line, also written as text lines to an output folder (replaced)."""
    grams = text.line_ngrams(load(spark, data_dir, LINES), n)
    grams.select("gram").write.mode("overwrite").text(output_path(spark, f"line_ngrams_{n}"))
    return grams


def ngram_frequencies(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return text.ngram_frequencies(load(spark, data_dir, LINES), n)


def keyword_line_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.match_keywords(load(spark, data_dir, LINES), load(spark, data_dir, KEYWORDS))


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.keyword_counts(load(spark, data_dir, LINES), load(spark, data_dir, KEYWORDS))


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words with the log-likelihood ratio of its frequency against chance."""
    return text.pair_scores(load(spark, data_dir, LINES))


# ---- reference SQL (DuckDB dialect) over the raw tables as views -----------

# Tokens: trailing spaces removed, split on single spaces, blank lines give none.
TOKENS_SQL = r"""
SELECT file, "offset", CAST(i - 1 AS INT) AS pos, t[i] AS token
FROM (SELECT file, "offset", string_split(regexp_replace(line, ' +$', ''), ' ') AS t
      FROM text_lines WHERE regexp_replace(line, ' +$', '') <> ''),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
"""

LINE_TOKENS_SQL = TOKENS_SQL

LINE_NGRAMS_SQL = r"""
SELECT file, "offset", CAST(i - 1 AS INT) AS pos, array_to_string(t[i:i + 1], ' ') AS gram
FROM (SELECT file, "offset", string_split(regexp_replace(line, ' +$', ''), ' ') AS t
      FROM text_lines WHERE regexp_replace(line, ' +$', '') <> ''),
     LATERAL (SELECT unnest(range(1, len(t))) AS i)
"""

NGRAM_FREQUENCIES_SQL = f"""
WITH g AS ({LINE_NGRAMS_SQL})
SELECT gram, count(*) AS n_occurrences, count(DISTINCT (file, "offset")) AS n_lines FROM g GROUP BY gram
"""

KEYWORD_LINE_MATCHES_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT file, "offset", pos, token FROM t WHERE token IN (SELECT token FROM keyword_list)
"""

KEYWORD_MATCH_COUNTS_SQL = f"""
WITH m AS ({KEYWORD_LINE_MATCHES_SQL}), k AS (SELECT DISTINCT token FROM keyword_list)
SELECT k.token AS keyword, count(m.token) AS occurrences,
       count(DISTINCT CASE WHEN m.token IS NOT NULL THEN m.file || chr(0) || CAST(m."offset" AS VARCHAR) END) AS lines
FROM k LEFT JOIN m ON m.token = k.token GROUP BY k.token
"""

PHRASE_SCORES_SQL = r"""
WITH t AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM text_lines),
p AS (SELECT t[i] AS a, t[i + 1] AS b FROM t, LATERAL (SELECT unnest(range(1, len(t))) AS i) WHERE t[i] <> '' AND t[i + 1] <> ''),
k AS (SELECT a, b, count(*)::DOUBLE AS k FROM p GROUP BY a, b),
c AS (SELECT *, sum(k) OVER (PARTITION BY a) AS fa, sum(k) OVER (PARTITION BY b) AS fb, sum(k) OVER () AS n FROM k)
SELECT a AS first_token, b AS second_token, k::BIGINT AS occurrences, fa * fb / n AS expected,
  greatest(0, 2 * (k * ln(k * n / (fa * fb))
    + CASE WHEN fa > k THEN (fa - k) * ln((fa - k) * n / (fa * (n - fb))) ELSE 0 END
    + CASE WHEN fb > k THEN (fb - k) * ln((fb - k) * n / ((n - fa) * fb)) ELSE 0 END
    + CASE WHEN n - fa - fb + k > 0 THEN (n - fa - fb + k) * ln((n - fa - fb + k) * n / ((n - fa) * (n - fb))) ELSE 0 END)) AS score
FROM c
"""
