"""URL allow and block lists as Bloom filter cascades.

A Bloom filter alone answers "listed" for some keys that are not. A cascade
removes these errors for every key that the corpus can ask about: its first
level holds the listed keys, the second those unlisted keys of the corpus that
the first lets through, the third the listed keys that the second lets through
by mistake, and so on until no error is left. The levels are a few bits per
listed key, so they travel to every task and no page is joined with the list.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns
from batchlens.session import checkpoint_root

BITS_PER_KEY = 10
PROBES = 5
LARGEST_LEVEL_BYTES = 256 * 1024 * 1024
LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Site rules: host (with its subdomains), start of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


@dataclass(frozen=True)
class BloomFilter:
    """Bits set for a set of keys; each level of a cascade scatters them anew."""

    words: np.ndarray
    level: int

    @staticmethod
    def positions(keys: list[str], level: int, n_bits: int) -> np.ndarray:
        """``PROBES`` bit positions for each key."""
        digests = [xxhash.xxh3_128_intdigest(k.encode("utf-8", "replace"), seed=level) for k in keys]
        low = np.array([d & 0xFFFFFFFF for d in digests], dtype=np.uint64)[:, None]
        high = np.array([d >> 64 & 0xFFFFFFFF | 1 for d in digests], dtype=np.uint64)[:, None]
        spread = (low + np.arange(PROBES, dtype=np.uint64) * high) & np.uint64(0xFFFFFFFF)
        return spread * np.uint64(n_bits) >> np.uint64(32) if n_bits < 1 << 32 else spread % np.uint64(n_bits)

    def holds(self, keys: list[str]) -> np.ndarray:
        """For each key whether it was added (sometimes true for one that was not)."""
        at = self.positions(keys, self.level, len(self.words) * 64)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


@dataclass
class Cascade:
    """Filters that alternate between listed keys and false positives."""

    levels: list[BloomFilter] = field(default_factory=list)

    def holds(self, keys: list[str]) -> np.ndarray:
        """Exact membership of keys that belong to the universe the cascade was built for."""
        answer = np.zeros(len(keys), dtype=bool)
        open_, text = np.arange(len(keys)), np.array(keys, dtype=object)
        for i, level in enumerate(self.levels):
            if not len(open_):
                break
            passed = level.holds(list(text[open_]))
            answer[open_[~passed]] = i % 2 == 1
            open_ = open_[passed]
        answer[open_] = len(self.levels) % 2 == 1
        return answer


def _filter_of(keys: DataFrame, level: int) -> BloomFilter | None:
    """A filter of the distinct ``key`` values, set bit by bit on the executors; None if there are none."""
    count = keys.distinct().count()
    n_words = max(1, -(-count * BITS_PER_KEY // 64))
    if n_words * 8 > LARGEST_LEVEL_BYTES:
        raise ValueError(f"{count} keys need a filter above {LARGEST_LEVEL_BYTES} bytes; split the list")

    def compute(column):
        at = BloomFilter.positions(column.to_pylist(), level, n_words * 64)
        return [pa.array(list(at.astype(np.int64)), type=pa.list_(pa.int64()))]

    bits = add_columns(keys, [], ["key"], "bits array<bigint>", compute).select(F.explode("bits").alias("bit"))
    word = F.expr("shiftright(bit, 6)").alias("word")
    filled = bits.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")).toArrow()
    words = np.zeros(n_words, dtype=np.uint64)
    words[filled["word"].to_numpy()] = filled["set"].to_numpy().view(np.uint64)
    return BloomFilter(words, level) if count else None


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that answers exactly for every ``key`` of ``universe``.

    Keys listed but absent from the universe are left out: nothing asks for
    them. Only filter bits reach the driver, at most ``LARGEST_LEVEL_BYTES`` a
    level. An empty list gives a cascade that holds nothing.
    """
    checkpoint_root(listed.sparkSession)
    listed = listed.select("key").distinct()
    cascade = Cascade()
    inside, outside = listed, universe.select("key")
    while (level := _filter_of(inside, len(cascade.levels))) is not None:
        cascade.levels.append(level)
        wrong = add_columns(outside, ["key"], ["key"], "passed boolean", lambda k, f=level: [pa.array(f.holds(k.to_pylist()))])
        wrong = wrong.where("passed").select("key").distinct()
        if len(cascade.levels) == 1:
            wrong = wrong.join(listed, "key", "left_anti")
        inside, outside = wrong.checkpoint(), inside
    return cascade


def url_parts(url: str | None) -> tuple[str, str]:
    """Host (lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER_CASE), slash + path


def candidate_rules(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """Every rule that would fit the URL, longest first: its host or a parent domain, then a start of its path.

    Only ``shapes`` that occur in the rules are tried: the number of host labels and the length of the path.
    """
    labels = host.rsplit(".", max((n for n, _ in shapes), default=0)) if host else []
    keys = [".".join(labels[-n:]) + path[:m] for n, m in shapes if n <= len(labels) and m <= len(path)]
    return sorted(dict.fromkeys(keys), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; block wins
    if a rule is listed as both). A URL on neither list is allowed, as are null
    URLs, whose host and path are empty.
    """
    shape = F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("length")
    shapes = [tuple(r) for r in rules.where("host != '' and path is not null").select(*shape).distinct().collect()]
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")

    def keys_of(urls):
        return [pa.array([candidate_rules(*url_parts(u), shapes) for u in urls.to_pylist()], type=pa.list_(pa.string()))]

    universe = add_columns(pages, [], [url], "keys array<string>", keys_of).select(F.explode("keys").alias("key"))
    cascades = {v: build_cascade(listed.where(F.col("verdict") == v), universe) for v in ("block", "allow")}

    def judge(urls):
        parts = [url_parts(u) for u in urls.to_pylist()]
        keys = [candidate_rules(host, path, shapes) for host, path in parts]
        flat = [k for row in keys for k in row]
        verdicts = np.where(cascades["block"].holds(flat), "block", np.where(cascades["allow"].holds(flat), "allow", ""))
        rules_found, answers, at = [], [], 0
        for row in keys:
            hit = next((i for i in range(len(row)) if verdicts[at + i]), None)
            rules_found.append(None if hit is None else row[hit])
            answers.append("allow" if hit is None else str(verdicts[at + hit]))
            at += len(row)
        hosts, paths = zip(*parts) if parts else ((), ())
        return [pa.array(c, pa.string()) for c in (hosts, paths, rules_found, answers)]

    return add_columns(pages, pages.columns if keep is None else keep, [url], "host string, path string, rule string, verdict string", judge)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, keep=["page_id"])
