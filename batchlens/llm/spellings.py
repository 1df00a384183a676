"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Each word gets an end mark and is rotated to every position, as in a permuterm
index. With the edited character last, all words that differ only there begin
with the same characters, and so does the word without that character: they lie
next to each other in the sorted rotations. Such a range holds at most one word
for each letter of the alphabet. It is scanned once for the number of
neighbours and the most frequent one, without listing pairs.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.batches import quoted
from batchlens.session import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
END = "\0"


def text_words(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, word`` for every run of Latin letters in the whole texts; only A-Z are put in lower case. A null text has none."""
    lower = F.translate(F.col(quoted(text)), string.ascii_uppercase, string.ascii_lowercase)
    return df.select(F.col(quoted(key)).alias("key"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """``word, n, range, whole, shortens, first`` for every rotation of the ``words`` (``word, n``).

    ``range`` is a rotation of the ``whole`` word or of what an edit leaves of
    it. ``shortens`` marks one edit for each shorter word, as any letter of a
    double one may be dropped. ``first`` marks one row of each word.
    """
    word, size = F.col("word"), F.length("word")

    def each(i, skipped: int):
        rotated = F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), i - skipped))
        new = (i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))
        return F.struct(rotated.alias("range"), F.lit(not skipped).alias("whole"), (F.lit(bool(skipped)) & new).alias("shortens"), (i == 0).alias("first"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: each(i, 0))
    edited = F.transform(F.sequence(F.lit(1), size), lambda i: each(i, 1))
    return words.select("word", "n", F.inline(F.concat(whole, edited)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near, near_n`` for distinct ``words`` (``word, n``).

    ``n_near`` counts the other words at a distance of one edit; ``near`` is the
    one with the largest ``n`` (the first in code-point order, if several).
    """
    scan = Window.partitionBy("range").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rotations(words).select(
        "*",
        F.count("*").over(scan).alias("members"),
        F.max("whole").over(scan).alias("has_whole"),
        F.count_if("shortens").over(scan).alias("longer"),
        *[F.nth_value(F.struct(-F.col("n"), "word"), i).over(scan).alias(f"top_{i}") for i in (1, 2)],
    )
    replaced = F.col("members") - 1 - F.col("has_whole").cast("int") + (F.col("has_whole") & F.col("shortens")).cast("int")
    seen = ranked.where("members > 1 or first").select(
        "word",
        "n",
        F.when(F.col("whole"), F.col("longer")).otherwise(replaced).alias("near"),
        F.when(F.col("top_1.word") == F.col("word"), F.col("top_2")).otherwise(F.col("top_1")).alias("best"),
    )
    found = seen.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.col1")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` by following its ``form``, in steps that double."""
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        found = moved.drop("moved")
        if not moved.where("moved").head(1):
            return found


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every distinct word that is long and frequent enough.

    ``words`` has a row for each occurrence; ``n`` counts them. The ``form`` of
    a word is its most frequent neighbour (``n_near`` of them are one edit away),
    if that is at least twice as frequent; its ``root`` is the last word reached
    from form to form, or the word itself. Null and empty words don't count;
    words must not contain U+0000, which marks their ends.
    """
    counted = words.select(F.col(quoted(word)).alias("word")).where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count("*").alias("n"))
    near = near_words(stored(counted.where(F.col("n") >= min_count), "word-counts"))
    better = F.col("near_n") >= 2 * F.col("n")
    formed = stored(near.select("word", "n", "n_near", F.when(better, F.col("near")).alias("form"), F.when(better, F.col("near_n")).alias("form_n")), "word-forms")
    rooted = formed.join(roots(formed.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
