"""Byte-level BPE: whole texts to token ids and back.

Every word of a text starts as a list of single bytes. A priority queue holds
the merges that neighbouring symbols allow, the best rank (then the leftmost
pair) first. The symbols form a doubly linked list, so a merge only touches its
neighbours; queue entries whose symbols have changed meanwhile are skipped.
Decoding concatenates the byte strings of the vocabulary.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns, kept_table, lists_of

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 300_000  # in each of two caches of a Python process


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for byte in range(256):
        letters.append(chr(byte if byte in plain else spare))
        spare += byte not in plain
    return letters


class BytePairTokenizer:
    """Encoder and decoder for the vocabulary of a byte-level ``tokenizers`` file (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.byte_ids = [vocab[letter] for letter in letters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[x] for x in token) for token, i in vocab.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        names = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.special_split = regex.compile(f"({names})") if names else None
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.stretches: dict[str, tuple[int, ...]] = {}

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one word's bytes.

        A queue entry is one integer: the merge's rank, then the position of
        its left symbol. It is stale if the two symbols now standing there have
        another rank or none.
        """
        symbols = [self.byte_ids[b] for b in piece]
        n, ranks, made = len(symbols), self.ranks, self.made
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        symbols.append(-1)
        queue = [rank << 32 | i for i in range(n - 1) if (rank := ranks.get(symbols[i] << 20 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j > n or ranks.get(symbols[i] << 20 | symbols[j]) != entry >> 32:
                continue
            symbols[i] = new = made[entry >> 32]
            symbols[j] = -1
            after[i], after[j] = (k := after[j]), n + 1
            if k < n:
                before[k] = i
                if (rank := ranks.get(new << 20 | symbols[k])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] << 20 | new)) is not None:
                heapq.heappush(queue, rank << 32 | h)
        return tuple([s for s in symbols if s >= 0])

    def split_up(self, text: str) -> list[int]:
        """Token ids of a text, by the general split into words, numbers, signs and white space."""
        ids: list[int] = []
        known = self.pieces
        for piece in PIECES.findall(text):
            found = known.get(piece)
            if found is None:
                found = self.merged(piece.encode("utf-8", "replace"))
                if len(piece) <= 64:
                    known[piece] = found
            ids.extend(found)
        if len(known) > CACHED_PIECES:
            known.clear()
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; the names of special tokens become their ids.

        A split never falls inside a stretch between single spaces, and each
        such stretch takes the space before it along. So a text without double
        spaces is looked up stretch by stretch.
        """
        ids: list[int] = []
        known = self.stretches
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif "  " in part:
                ids += self.split_up(part)
            elif part:
                first, *others = part.split(" ")
                ids += self.split_up(first)
                for stretch in others:
                    found = known.get(stretch)
                    if found is None:
                        found = self.split_up(" " + stretch)
                        if len(stretch) <= 64:
                            known[stretch] = found = tuple(found)
                    ids += found
                if len(known) > CACHED_PIECES:
                    known.clear()
        return ids

    def decode(self, ids) -> str:
        """The text whose tokens have these ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, BytePairTokenizer] = kept_table({})


def _tokenizer(name: str) -> BytePairTokenizer:
    """The tokenizer of a file shipped with the job, kept by the Python process for its next tasks."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _LOADED[name] = BytePairTokenizer(file.read())
    return _LOADED[name]


def _ship(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _encoded(texts: pa.Array, tokenizer: BytePairTokenizer) -> pa.Array:
    rows = [np.array(tokenizer.encode(t), dtype=np.int32) if t else np.empty(0, np.int32) for t in texts.to_pylist()]
    return lists_of(np.concatenate(rows) if rows else np.empty(0, np.int32), [len(r) for r in rows], pa.int32())


def _decoded(tokens: pa.Array, tokenizer: BytePairTokenizer) -> pa.Array:
    ends, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False)
    known = tokens.is_valid().to_pylist()
    return pa.array([tokenizer.decode(flat[a:b].tolist()) if ok else None for a, b, ok in zip(ends, ends[1:], known)], pa.string())


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``token_ids array<int>``, the tokens of each whole text.

    A null or empty text has no tokens. ``tokenizer_path`` is a file that the
    driver can read; Spark hands it to the executors. An existing column
    ``token_ids`` is replaced.
    """
    name = _ship(df.sparkSession, tokenizer_path)

    def compute(texts):
        return [_encoded(texts, _tokenizer(name))]

    return add_columns(df, df.columns if keep is None else keep, [text], "token_ids array<int>", compute)


def decode_tokens(df: DataFrame, tokenizer_path: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``decoded_text``, the text that its ``token_ids`` stand for (null ids: null)."""
    name = _ship(df.sparkSession, tokenizer_path)

    def compute(tokens):
        return [_decoded(tokens, _tokenizer(name))]

    return add_columns(df, df.columns if keep is None else keep, ["token_ids"], "decoded_text string", compute)


def encode_and_decode(df: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``token_ids`` and the ``decoded_text`` they stand for, to compare it with the original.

    Both come from one step, so a task needs one tokenizer. A null or empty
    text has no tokens and decodes to an empty one.
    """
    name = _ship(df.sparkSession, tokenizer_path)

    def compute(texts):
        tokens = _encoded(texts, _tokenizer(name))
        return [tokens, _decoded(tokens, _tokenizer(name))]

    return add_columns(df, df.columns if keep is None else keep, [text], "token_ids array<int>, decoded_text string", compute)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = encode_and_decode(docs, path, keep=["doc_id"])
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
