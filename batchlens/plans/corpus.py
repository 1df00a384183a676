"""Word statistics over a free-text corpus stored as a line table.

Input: ``corpus_lines`` (``file, line_no, line``). Every row counts, repeated
lines included; a trailing carriage return is removed first. Words compare by
exact code points: case, punctuation and accents are kept.

Two token rules exist. *Space tokens* split on the single character U+0020;
*whitespace tokens* split on runs of ASCII whitespace. Both follow the JVM
split rule, so the empty string can be a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import non_empty, space_tokens, strip_cr, whitespace_tokens
from batchlens.operators.ordering import sort_by_measure, top_k, top_k_per_group
from batchlens.operators.sketches import distinct_estimate_per_group
from batchlens.operators.records import tokenize
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_tuple_text

TABLE = "corpus_lines"

# DuckDB: occurrences of every single-space token.
WORD_COUNT_SQL = r"""
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS s FROM corpus_lines),
t AS (
  SELECT CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS toks
  FROM l)
SELECT w AS word, count(*)::BIGINT AS n FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""

_WS_TOKENS_SQL = r"""
WITH l AS (SELECT file, regexp_replace(line, '\r$', '') AS s FROM corpus_lines),
t AS (
  SELECT file, CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS toks
  FROM l),
w AS (SELECT file, unnest(toks) AS word FROM t)
"""

# DuckDB: the four most frequent whitespace tokens, ties by word descending.
TOP_K_WORDS_SQL = _WS_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word ORDER BY n DESC, word DESC LIMIT 4
"""

# DuckDB: the four most frequent whitespace tokens, ties by word ascending.
TOP_K_WORDS_BY_COUNT_SQL = _WS_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word ORDER BY n DESC, word ASC LIMIT 4
"""

# DuckDB: per file, the three most frequent non-empty whitespace tokens.
TOP_K_WORDS_PER_FILE_SQL = _WS_TOKENS_SQL + """
, c AS (SELECT file, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY file, word)
SELECT file, rank::INTEGER AS rank, word, n FROM (
  SELECT file, word, n, row_number() OVER (PARTITION BY file ORDER BY n DESC, word ASC) AS rank FROM c)
WHERE rank <= 3
"""

# DuckDB: files containing each word and its total occurrences.
WORD_FILE_FREQUENCY_SQL = _WS_TOKENS_SQL + """
SELECT word, count(DISTINCT file)::BIGINT AS files, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word
"""

# DuckDB: lines, blank lines, tokens and distinct words per file.
DISTINCT_WORDS_PER_FILE_SQL = r"""
WITH l AS (SELECT file, regexp_replace(line, '\r$', '') AS s FROM corpus_lines),
t AS (
  SELECT file, list_filter(CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END,
              lambda x: x <> '') AS toks
  FROM l),
a AS (SELECT file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS blank_lines,
             sum(len(toks))::BIGINT AS tokens FROM t GROUP BY file),
d AS (SELECT file, count(DISTINCT word)::BIGINT AS distinct_words FROM (SELECT file, unnest(toks) AS word FROM t) GROUP BY file)
SELECT a.file, lines, blank_lines, tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM a LEFT JOIN d ON a.file = d.file
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def space_words(lines: DataFrame) -> DataFrame:
    """One row per single-space token: ``file, word``."""
    return lines.select("file", F.explode(space_tokens(strip_cr("line"))).alias("word"))


def whitespace_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per whitespace token: ``file, word``; optionally without empty tokens."""
    toks = whitespace_tokens(strip_cr("line"))
    if not keep_empty:
        toks = non_empty(toks)
    return lines.select("file", F.explode(toks).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` over a token table; partial counts combine before the shuffle."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_of(lines: DataFrame) -> DataFrame:
    """Single-space token counts, most frequent first, then word ascending."""
    return sort_by_measure(count_words(space_words(lines)), "n", ["word"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every single-space token of the corpus, most frequent first."""
    return word_count_of(_lines(spark, data_dir))


def top_k_words_of(lines: DataFrame, k: int = 4, word_descending: bool = True) -> DataFrame:
    """The ``k`` most frequent whitespace tokens; ties at the cut are not expanded."""
    word_order = F.col("word").desc() if word_descending else F.col("word").asc()
    return top_k(count_words(whitespace_words(lines)), [F.col("n").desc(), word_order], k)


def top_k_words(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Top whitespace tokens by count, ties broken by word descending."""
    return top_k_words_of(_lines(spark, data_dir), k, word_descending=True)


def top_k_words_by_count(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Top whitespace tokens by count, ties broken by word ascending."""
    return top_k_words_of(_lines(spark, data_dir), k, word_descending=False)


def top_k_words_per_file_of(lines: DataFrame, k: int = 3) -> DataFrame:
    """Per file, its ``k`` most frequent non-empty tokens with consecutive ranks."""
    counts = whitespace_words(lines, keep_empty=False).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["file"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("file", F.col("rank").cast("int"), "word", "n")


def top_k_words_per_file(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every corpus file, its k most frequent non-empty whitespace tokens."""
    return top_k_words_per_file_of(_lines(spark, data_dir), k)


def word_file_frequency_of(lines: DataFrame) -> DataFrame:
    """Per word: number of files containing it and total occurrences.

    Counted in two stages: per (word, file) first, so a hot word is combined
    within each map task before the per-word shuffle.
    """
    per_file = whitespace_words(lines, keep_empty=False).groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("n"))


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, how many corpus files contain it and how often it occurs overall."""
    return word_file_frequency_of(_lines(spark, data_dir))


def distinct_words_per_file_of(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, non-empty tokens and distinct words."""
    toks = lines.select("file", non_empty(whitespace_tokens(strip_cr("line"))).alias("toks"))
    profile = toks.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.size("toks") == 0, 1)).alias("blank_lines"),
        F.sum(F.size("toks")).cast("bigint").alias("tokens"),
    )
    vocab = (
        toks.select("file", F.explode("toks").alias("word"))
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return profile.join(vocab, "file", "left").select(
        "file", "lines", "blank_lines", "tokens", F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")
    )


def distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file: lines, tokens and distinct words."""
    return distinct_words_per_file_of(_lines(spark, data_dir))


def distinct_words_approx_of(lines: DataFrame) -> DataFrame:
    """Estimated distinct non-empty words per file, plus a ``file = null`` corpus row.

    Every file gets a row: a file without tokens keeps one null word (the
    sketch ignores it), so its estimate is 0.
    """
    toks = non_empty(whitespace_tokens(strip_cr("line")))
    words = lines.select("file", F.explode_outer(toks).alias("word"))
    return distinct_estimate_per_group(words, "file", "word", "approx_distinct", with_total=True)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct non-empty words in each file and in the corpus."""
    return distinct_words_approx_of(_lines(spark, data_dir))


def heavy_hitter_words_of(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all non-empty tokens, with their counts.

    The corpus total is one scan without a shuffle; the counts are exact, from
    a per-word aggregation with map-side combining, filtered against the
    total. At most ``1 / share`` words can pass, so the result is bounded.
    """
    tokens = lines.select(F.size(non_empty(whitespace_tokens(strip_cr("line")))).alias("k"))
    total = tokens.agg(F.sum("k").alias("t")).first()["t"] or 0
    counts = count_words(whitespace_words(lines, keep_empty=False))
    return counts.where(F.col("n") >= F.lit(float(total) * share)).select(
        "word", F.col("n").cast("bigint").alias("n_estimate")
    )


def heavy_hitter_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each make up at least 1% of all corpus tokens, with their counts."""
    return heavy_hitter_words_of(_lines(spark, data_dir))


# DuckDB: every single-space token with its line.
SPACE_TOKEN_ROWS_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM corpus_lines),
t AS (
  SELECT file, line_no, CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS toks
  FROM l)
SELECT file, line_no, unnest(toks) AS word FROM t
"""

# DuckDB: the word counts rendered as (word,n) text lines.
WORD_COUNT_LINES_SQL = "SELECT '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS line FROM (" + WORD_COUNT_SQL + ")"


def space_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token: ``file, line_no, word``."""
    return tokenize(_lines(spark, data_dir), "line", " ")


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``(word,n)`` text part files and read back as lines.

    The text goes to a fresh folder under the shared checkpoint location; the
    result is what a downstream reader of that folder sees.
    """
    out = fresh_dir(spark, "word-count-text")
    write_tuple_text(word_count(spark, data_dir), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")
