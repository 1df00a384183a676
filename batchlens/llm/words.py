"""Words and word shingles as 64-bit hashes, computed batch by batch."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from batchlens.llm.batches import kept_table

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of each word, remembered while the table stays small."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


_HASHES = kept_table(_WordHashes())


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; case and punctuation don't count."""
    words = WORD.findall(text.lower()) if text else []
    return np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values, another one for each salt."""
    x = values + np.uint64((salt * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(min(size, len(words))):
        value = value * _MIX + words[i : i + n]
    return mixed(value)
