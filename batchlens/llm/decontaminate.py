"""Find benchmark passages in documents, also where some words were replaced.

Spaced seeds are fixed masks over a run of words: a seed hashes the words at its
marked positions and ignores the others, so a replaced word at an ignored
position doesn't change the hash. Equal hashes of a document and a benchmark
item are a hit; around each hit the two word sequences are laid side by side and
the longest stretch in which they agree well enough is the overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns
from batchlens.llm.words import mixed, word_hashes
from batchlens.session import stored

# Marked (1) and ignored (0) word positions of each seed. Wherever the replaced words of an overlap lie, one of the seeds fits between them.
SEEDS = ("1101111", "1100010111", "11111001", "100101111")
SHORTEST_OVERLAP = 13  # words that agree
LEAST_AGREEMENT = 0.8  # share of the words of an overlap
BLOCK_WORDS = 5_000_000  # words of benchmark text that are searched for in one pass
OVERLAPS = "overlaps array<struct<item_id:bigint,matched:int,words:int,doc_start:int,item_start:int>>"


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """The seed's hash at every word position where it fits."""
    n = len(words) - len(seed) + 1
    value = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        for i, marked in enumerate(seed):
            if marked == "1":
                value = value * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(value, SEEDS.index(seed))


def best_stretch(equal: np.ndarray, least: float = LEAST_AGREEMENT) -> tuple[int, int, int]:
    """Start, end and number of agreeing words of the best stretch whose share of agreement is at least ``least``.

    Each agreeing word counts for the stretch and each other word against it,
    weighted so that a sum of zero is a share of ``least``; the stretch with the
    largest sum wins. If it is too short for an overlap, the one with the most
    agreeing words does, as long as it is not.
    """
    gain = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - least, -least))])
    lowest = np.minimum.accumulate(gain)
    end = int(np.argmax(gain - lowest))
    start = int(np.argmin(gain[: end + 1]))
    matched = int(equal[start:end].sum())
    at = np.flatnonzero(equal)
    if matched >= SHORTEST_OVERLAP or len(at) < SHORTEST_OVERLAP:
        return start, end, matched

    def narrowest(n: int) -> tuple[int, int, int] | None:
        widths = at[n - 1 :] - at[: len(at) - n + 1] + 1
        i = int(np.argmin(widths))
        return (int(at[i]), int(at[i] + widths[i]), n) if n / widths[i] >= least else None

    # A stretch with twice the words needed has a half that is an overlap too, so short ones tell whether there is any.
    if not any(narrowest(n) for n in range(SHORTEST_OVERLAP, min(len(at), 2 * SHORTEST_OVERLAP - 1) + 1)):
        return start, end, matched
    return next(filter(None, map(narrowest, range(len(at), 0, -1))))


class BenchmarkIndex:
    """Seed hashes of benchmark items, sorted, with the item and word position of each."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, word_hashes(t)) for i, t in items]
        found = [(s, n, seed_hashes(w, s)) for n, (_, w) in enumerate(self.items) for s in SEEDS]
        hashes = np.concatenate([h for *_, h in found]) if found else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([np.full(len(h), n) for _, n, h in found])[order] if found else np.empty(0, int)
        self.position = np.concatenate([np.arange(len(h)) for *_, h in found])[order] if found else np.empty(0, int)
        self.shift = np.uint64(64 - 20)
        self.likely = np.zeros(1 << 20, dtype=bool)  # by the first 20 bits: most words of a document end here
        self.likely[self.hashes >> self.shift] = True

    def overlaps(self, words: np.ndarray) -> list[dict]:
        """The best overlap with each item that shares a passage with the document."""
        places = set()
        for seed in SEEDS:
            hashes = seed_hashes(words, seed)
            at = np.flatnonzero(self.likely[hashes >> self.shift])
            low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[low < high], low[low < high], high[low < high]):
                places.update(zip(self.item[a:b].tolist(), (i - self.position[a:b]).tolist()))
        best: dict[int, dict] = {}
        for n, shift in sorted(places):
            item_id, item = self.items[n]
            start, end = max(0, shift), min(len(words), shift + len(item))
            a, b, matched = best_stretch(words[start:end] == item[start - shift : end - shift])
            if matched >= SHORTEST_OVERLAP and matched > best.get(n, {"matched": 0})["matched"]:
                best[n] = {"item_id": item_id, "matched": matched, "words": b - a, "doc_start": start + a, "item_start": start + a - shift}
        return list(best.values())


def find_overlaps(df: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``overlaps``: for each benchmark item that the whole text shares a passage with, the longest one.

    ``benchmark`` has ``item_id`` and ``text``. It is searched for in blocks of
    about ``BLOCK_WORDS`` words, one pass over the documents each, which is stored
    before the next, so memory does not grow with the benchmark. Items and documents of fewer than ``SHORTEST_OVERLAP`` words,
    null ones included, have no overlaps. Positions count words from 0.
    """
    words = benchmark.where("text is not null").select("item_id", "text", F.size(F.split("text", " ")).alias("n"))
    blocks = max(1, -(-(words.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("matched", "words", "doc_start", "item_start"))]))
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != "overlaps"]
    out = df
    for block in range(blocks):
        rows = words.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        index = df.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows]))
        earlier = ["overlaps"] if block else []

        def compute(texts, *found, index=index):
            new = [index.value.overlaps(word_hashes(t)) for t in texts.to_pylist()]
            if found:
                new = [a + b for a, b in zip(found[0].to_pylist(), new)]
            return [pa.array(new, type=kind)]

        last = block == blocks - 1
        out = add_columns(out, kept if last else [*dict.fromkeys([*kept, text])], [text, *earlier], OVERLAPS, compute)
        if not last:  # so that tasks hold one block at a time
            out = stored(out, "overlaps")
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that share a passage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.inline("overlaps"))
