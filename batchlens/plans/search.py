"""A search index of the text corpus.

Input: ``corpus_lines`` (``file, line_no, line``). Terms ignore case, composed
or decomposed accents, and punctuation around a word.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.text import ASCII_WHITESPACE
from batchlens.plans.corpus import TABLE
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table

OUTSIDE_WORDS = r"[^\p{L}\p{M}\p{N}]+"

# DuckDB: the distinct lines of each term and file, and its occurrences there.
CORPUS_INVERTED_INDEX_SQL = r"""
WITH t AS (SELECT file, line_no, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS token FROM corpus_lines),
n AS (SELECT file, line_no, regexp_replace(nfc_normalize(lower(token)), '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g') AS term FROM t)
SELECT term, file, count(*)::BIGINT AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM n WHERE term <> '' GROUP BY term, file
"""


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode normalization form NFC, which no built-in function gives."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def term_of(token: Column) -> Column:
    """The token without punctuation around it; empty where nothing else is left."""
    return F.regexp_replace(token, rf"^{OUTSIDE_WORDS}|{OUTSIDE_WORDS}\z", "")


def index_terms(lines: DataFrame) -> DataFrame:
    """``term, file, line_no`` for every occurrence of a term."""
    text = lines.select("file", "line_no", composed(F.lower("line")).alias("text"))
    tokens = text.select("file", "line_no", F.explode(F.split("text", ASCII_WHITESPACE + "+")).alias("token"))
    return tokens.select(term_of(F.col("token")).alias("term"), "file", "line_no").where("term != ''")


def corpus_inverted_index_of(lines: DataFrame) -> DataFrame:
    """``term, file, n, line_nos``: occurrences of each term in each file, and all lines that hold it, ascending.

    Tasks gather the distinct lines of a term before the shuffle, so a common
    term costs one row for each file and task.
    """
    found = index_terms(lines).groupBy("term", "file").agg(F.count(F.lit(1)).alias("n"), F.collect_set("line_no").alias("line_nos"))
    return found.withColumn("line_nos", F.sort_array("line_nos"))


def write_inverted_index(lines: DataFrame, path: str) -> None:
    """Write the index in ranges of terms, so that a search reads only the files, and the parts of them, that may hold its terms."""
    ranged = corpus_inverted_index_of(lines).repartitionByRange("term", "file").sortWithinPartitions("term", "file")
    ranged.write.mode("overwrite").parquet(path)


def corpus_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search index of the corpus; returns the written table."""
    path = fresh_dir(spark, "inverted-index")
    write_inverted_index(read_table(spark, data_dir, TABLE), path)
    return spark.read.parquet(path)


def lines_with_all(index: DataFrame, *words: str) -> DataFrame:
    """``file, line_no`` of the lines that hold all of the ``words``, by a written index.

    Words are brought into the form of the index's terms; those without a
    letter or digit don't count. Only their postings are read.
    """
    asked = index.sparkSession.createDataFrame([("", 0, " ".join(words))], "file string, line_no bigint, line string")
    terms = [r["term"] for r in index_terms(asked).select("term").distinct().collect()]
    hits = index.where(F.col("term").isin(terms)).select("file", F.explode("line_nos").alias("line_no"))
    return hits.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(terms)).select("file", "line_no")
