"""Near-duplicate documents by DartMinHash over weighted word shingles.

A text is a set of five-word shingles, each weighted by its number of
occurrences. Hashed darts fall on the area of every shingle (one unit of
height for each occurrence) at random times; a dart belongs to one coordinate of
the signature, and the earliest dart of each coordinate is its value. Darts depend on
the shingle only, so two texts agree in a coordinate with a probability equal to
their weighted Jaccard similarity. Most shingles get no dart within the time
that a text needs, so a signature costs little more than one hash a shingle.
A text that repeats shingles has a second signature, with all weights 1, since
texts are also similar if they differ only in how often a passage occurs.

Texts that agree in a band of coordinates are compared exactly, and links of
at least the threshold join them into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns, lists_of, quoted
from batchlens.llm.candidates import links_in_large_bands, nodes_of_large_bands, open_bands, pairs_in_small_bands
from batchlens.llm.words import mixed, shingle_hashes, word_hashes
from batchlens.operators.components import connected_components
from batchlens.session import stored

BANDS = 20
ROWS = 5  # coordinates in a band
SIMILARITY = 0.8
PIVOTS = 2  # of each band


def dart_minhash(elements: np.ndarray, weights: np.ndarray, coordinates: int) -> np.ndarray:
    """Earliest dart of each coordinate for distinct ``elements`` with positive ``weights``.

    On each unit of an element's weight, darts arrive as a Poisson process: the
    gaps between their times are exponential and come from hashes of element,
    unit and dart number, as do each dart's height within the unit and its
    coordinate. Darts above the element's weight miss. The time limit is
    doubled until every coordinate has a dart.
    """
    units = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    start = mixed(elements[owner] + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1)
    room = weights[owner] - unit  # below 1 only in the last unit of an element
    limit = (np.log(coordinates) + 3) / weights.sum()
    step = np.uint64(0xC2B2AE3D27D4EB4F)
    while True:
        found_at, found = [], []
        live, time, dart = np.arange(len(start)), np.zeros(len(start)), 0
        at_once = int(limit * coordinates) + 1
        while len(live):
            numbers = np.arange(dart, dart + at_once, dtype=np.uint64) * step
            throws = start[live, None] + numbers
            gaps = np.log1p((mixed(throws, 2) >> np.uint64(11)).astype(np.float64) * -(2.0**-53))
            times = time[:, None] - np.cumsum(gaps, axis=1) / coordinates
            row, column = np.nonzero(times < limit)
            value = mixed(throws[row, column], 3)
            hit = (value >> np.uint64(40)).astype(np.float64) * 2.0**-24 < room[live[row]]
            found_at.append(times[row, column][hit])
            found.append(value[hit])
            going = times[:, -1] < limit
            live, time, dart = live[going], times[going, -1], dart + at_once
        times, darts = np.concatenate(found_at), np.concatenate(found)
        coordinate = (darts & np.uint64(0xFFFFFFFF)).astype(np.int64) % coordinates
        order = np.lexsort((times, coordinate))
        filled, first = np.unique(coordinate[order], return_index=True)
        if len(filled) == coordinates:
            return darts[order][first]
        limit *= 2


def shingle_weights(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the text, in order, and their numbers of occurrences."""
    return np.unique(shingle_hashes(word_hashes(text)), return_counts=True)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the signature, another one for each band number."""
    key = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the plain and the weighted Jaccard similarity of two shingle sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return max(len(i) / (len(a[0]) + len(b[0]) - len(i)), shared / (a[1].sum() + b[1].sum() - shared))


def signatures(df: DataFrame, text: str, keep: list[str], bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The ``keep`` columns with ``content``, an identity of the words of each whole text, and its ``bands``.

    Texts with equal words in equal order have the same ``content``. A text
    without words is identified by its characters and has no bands; a null or
    empty one has a null ``content``.
    """

    def compute(texts):
        contents, keys = [], []
        for t in texts.to_pylist():
            words = word_hashes(t)
            contents.append(xxhash.xxh3_64_intdigest(words.tobytes() or t.encode("utf-8", "replace")) - 2**63 if t else None)
            if len(words):
                elements, counts = np.unique(shingle_hashes(words), return_counts=True)
                weights = [np.ones(len(counts)), counts.astype(np.float64)][: 1 + int(counts.max() > 1)]
                keys.append(np.unique([band_keys(dart_minhash(elements, w, bands * rows), bands, rows) for w in weights]))
            else:
                keys.append(np.empty(0, np.uint64))
        flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        return [pa.array(contents, pa.int64()), lists_of(flat, [len(k) for k in keys], pa.int64())]

    return add_columns(df, keep, [text], "content bigint, bands array<bigint>", compute)


def pivot_pairs(members: DataFrame) -> DataFrame:
    """``a, b`` (a < b): every text (``node``) with each pivot of its ``band``.

    A pivot comes first in an order of its part of the band; order and parts
    differ from band to band. The number of pairs grows with the size of a
    group, not with the square of it.
    """
    salt = F.xxhash64("band")
    placed = members.withColumn("place", F.col("node").bitwiseXOR(salt))
    first = placed.groupBy("band", F.pmod("place", F.lit(PIVOTS)).alias("part")).agg(F.min("place").alias("pivot"))
    first = first.groupBy("band").agg(F.collect_list("pivot").alias("pivots"))  # at most one for each part
    pivot = F.col("pivot").bitwiseXOR(salt)
    paired = members.join(first, "band").select("band", "node", F.explode("pivots").alias("pivot")).select("node", pivot.alias("pivot"))
    return paired.where("node != pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node, elements, n`` of each text: its ``n`` different shingles, then one more hash for each repetition."""

    def compute(column):
        rows, distinct = [], []
        for t in column.to_pylist():
            elements, counts = shingle_weights(t)
            more = counts - 1
            repetition = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            repeated = np.repeat(elements, more) + repetition.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            rows.append(np.concatenate([elements, repeated]).view(np.int64))
            distinct.append(len(elements))
        return [pa.array(rows, pa.list_(pa.int64())), pa.array(distinct, pa.int32())]

    return add_columns(texts, ["node"], ["text"], "elements array<bigint>, n int", compute)


def similar_texts(found: DataFrame, docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` between similar texts, and the ``node, component`` that they form.

    Every text is first compared with a pivot or two of each of its bands. In
    bands that still hold several components, texts are then compared across
    them.
    """
    bands = found.select(F.explode("bands").alias("band"), F.col("content").alias("node"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band")
    members = stored(bands.join(shared, "band").distinct(), "band-members")
    compared = members.select(F.col("node").alias("content")).distinct()
    samples = found.join(compared, "content", "left_semi").groupBy("content").agg(F.min("text_hash").alias("text_hash"))
    texts = docs.select("text_hash", "text").join(samples, "text_hash").groupBy("content").agg(F.first("text").alias("text"))
    texts = stored(texts, "compared-texts")
    sides = [texts.select(F.col("content").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]

    def compare(left, right):
        known: dict[str, tuple] = {}

        def shingles(t):
            if t not in known:
                if len(known) > 500:
                    known.clear()
                known[t] = shingle_weights(t)
            return known[t]

        return [pa.array([similarity(shingles(x.as_py()), shingles(y.as_py())) for x, y in zip(left, right)], pa.float64())]

    def similar(pairs: DataFrame) -> DataFrame:
        rated = add_columns(pairs.join(sides[0], "a").join(sides[1], "b"), ["a", "b"], ["text_a", "text_b"], "similarity double", compare)
        return stored(rated.where(F.col("similarity") >= threshold).select("a", "b"), "links")

    links = similar(pivot_pairs(members))
    open_ = open_bands(members, connected_components(links))
    sets = stored(shingle_sets(texts.withColumnRenamed("content", "node").join(nodes_of_large_bands(open_), "node")), "shingle-sets")
    joining = similar(pairs_in_small_bands(open_)).union(links_in_large_bands(open_, sets, threshold)).distinct()
    links = links.union(stored(joining, "links"))
    return links, connected_components(links)


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``key, text_hash, group, links, keep`` for every row of ``df``.

    Rows whose five-word shingles are similar by at least ``threshold``,
    directly or through others, share a ``group``, named by its smallest key;
    ``keep`` marks that row (each of them, if a row is repeated whole).
    ``links`` counts the different texts that the row's text was compared with
    and found similar to; texts that are in one group already are not compared
    with each other, so it may be less than the number of all similar ones. A null or empty text is a group of its own. A text of fewer than five
    words is one shingle. A row with a null key is kept only in a group without
    any other. ``text_hash`` is ``xxhash64`` of the text and tells rows with
    equal keys apart.
    """
    docs = df.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = stored(signatures(docs, "text", ["key", "text_hash"]), "signatures")
    links, components = similar_texts(found, docs, threshold)
    degree = links.select("a").union(links.select("b")).toDF("node").groupBy("node").agg(F.count("*").alias("links"))
    nodes = components.join(degree, "node").withColumnRenamed("node", "content")
    member = found.drop("bands").join(nodes, "content", "left").withColumn("component", F.coalesce("component", "content"))
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    first = member.where("component is not null").groupBy("component").agg(F.min(place).alias("first"))
    return member.join(first, "component", "left").select(
        "key",
        "text_hash",
        F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("group"),
        F.coalesce("links", F.lit(0)).alias("links"),
        (F.col("component").isNull() | (place == F.col("first"))).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, and one of each row that is repeated whole."""
    kept = near_duplicate_groups(docs, key, text).where("keep").select("key", "text_hash").distinct().alias("kept")
    same = F.col(f"docs.{quoted(key)}").eqNullSafe(F.col("kept.key")) & (F.xxhash64(f"docs.{quoted(text)}") == F.col("kept.text_hash"))
    return docs.alias("docs").join(kept, same, "left_semi").dropDuplicates([key, text])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, its links, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("key").alias("doc_id"), "group", "links", "keep")
