"""Fixed phrases of the text corpus: neighbouring words that occur together far more often than by chance.

Input: ``corpus_lines``, cut into the terms of :mod:`batchlens.plans.search`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import ASCII_WHITESPACE
from batchlens.operators.compute import with_columns_once
from batchlens.plans.corpus import TABLE
from batchlens.plans.search import composed, term_of
from batchlens.session import stored
from batchlens.sources.lines import read_table

LEAST_OCCURRENCES = 5
LEAST_SCORE = 10.83  # chance alone exceeds this in one of a thousand pairs

# DuckDB: pairs of neighbouring terms, scored by the log-likelihood ratio of their four counts.
CORPUS_PHRASES_SQL = r"""
WITH l AS (SELECT regexp_split_to_array(nfc_normalize(lower(line)), '[ \t\n\x0B\f\r]+') AS tokens FROM corpus_lines),
t AS (SELECT list_filter([regexp_replace(x, '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g') FOR x IN tokens], lambda x: x <> '') AS terms FROM l),
p AS (SELECT unnest(terms[1:len(terms) - 1]) AS first, unnest(terms[2:]) AS second FROM t WHERE len(terms) > 1),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, (sum(n) OVER (PARTITION BY first))::DOUBLE AS a, (sum(n) OVER (PARTITION BY second))::DOUBLE AS b, (sum(n) OVER ())::DOUBLE AS t FROM c),
o AS (SELECT *, [n, a - n, b - n, t - a - b + n] AS seen, [a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t] AS chance FROM s),
g AS (SELECT *, 2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / chance[i]) ELSE 0 END FOR i IN range(1, 5)]) AS score FROM o)
SELECT first, second, n::BIGINT AS n, score FROM g WHERE n >= 5 AND n > a * b / t AND score >= 10.83
"""


def neighbouring_terms(lines: DataFrame) -> DataFrame:
    """``first, second`` for every two terms that follow each other in a line."""
    tokens = F.split(composed(F.lower("line")), ASCII_WHITESPACE + "+")
    terms = with_columns_once(lines.select(tokens.alias("tokens")), {"terms": F.filter(F.transform("tokens", term_of), lambda t: t != "")})
    following = F.slice("terms", F.lit(2), F.greatest(F.size("terms"), F.lit(1)))
    return terms.select(F.inline(F.arrays_zip("terms", following))).toDF("first", "second").where("second is not null")


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio between the counts of a pair and those of independent words."""
    cells = [
        (both, first * second),
        (first - both, first * (total - second)),
        (second - both, (total - first) * second),
        (total - first - second + both, (total - first) * (total - second)),
    ]
    parts = [F.when(seen > 0, seen * F.ln(seen * total / chance)).otherwise(0.0) for seen, chance in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def corpus_phrases_of(lines: DataFrame, least: int = LEAST_OCCURRENCES, score: float = LEAST_SCORE) -> DataFrame:
    """``first, second, n, score`` of the pairs that occur ``least`` times or more, and more often than by chance.

    The pairs are counted once and stored; the counts of their words are sums
    of these. Only pairs with enough occurrences are joined.
    """
    counts = stored(neighbouring_terms(lines).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    firsts = counts.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    seconds = counts.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    frequent = counts.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second")
    a, b, n = F.col("a"), F.col("b"), F.col("n").cast("double")
    scored = frequent.where(n * total > a * b).select("first", "second", "n", log_likelihood(n, a, b, total).alias("score"))
    return scored.where(F.col("score") >= score)


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of the corpus with their occurrences and score."""
    return corpus_phrases_of(read_table(spark, data_dir, TABLE))
