"""Prefix trie of conversations: how much text is saved by storing shared openings once.

Distinct conversations are sorted turn by turn and cut into shards. A shard
writes its part of the trie as balanced parentheses, one pair for each node in
depth-first order. The excess of open over closed parentheses, with its minimum
for each block, shows where a node closes; so a subtree is a range of the
sequence, and its leaves and savings are differences of running totals. The
nodes on the edges of a shard, its spines, may go on in the next shard: their
shares are added up at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.batches import quoted
from batchlens.session import stored

EXCESS_BLOCK = 256  # parentheses
SHARD_NODES = 1 << 18  # a shard of more nodes is encoded in several parts
IDS_AT_ONCE = 1 << 12  # conversation ids that are joined before their digest is taken

NODE = {
    "node": pa.string(),
    "parent": pa.string(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "ends_sha256": pa.string(),
    "shared": pa.bool_(),
}
NODE_DDL = ", ".join(f"{name} {({pa.int64(): 'long', pa.string(): 'string', pa.bool_(): 'boolean'})[kind]}" for name, kind in NODE.items())


def conversation_paths(turns: DataFrame, ids: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """``conv_id, path``: the turns of each conversation in order, each as a digest and its number of bytes."""
    who, said = (F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said))
    turn = F.struct(F.col(quoted(order)).alias("order"), digest.alias("digest"), F.octet_length(said).cast("long").alias("bytes"))
    rows = turns.select(F.col(quoted(key)).cast("long").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(quoted(key)).cast("long").alias("conv_id")), allowMissingColumns=True)
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``path, first, n, ends``: each distinct path once, with its smallest conversation, their number and a digest of all their ids.

    Ids are sorted and joined in blocks, so those of a conversation with very
    many copies are spread over tasks; the digest then runs over whole blocks.
    """
    block = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")
    name = F.md5(F.array_join("path.digest", "")).alias("name")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy(name, block).agg(F.first("path").alias("path"), F.min("conv_id").alias("first"), F.count("*").alias("n"), ids.alias("ids"))
    kept = blocks.repartition("name").sortWithinPartitions("name", "block").select("name", "path", "first", "n", "ids")
    schema = kept.select("path", "first", "n", F.lit("").alias("ends")).schema

    def digest(batches):
        current, digest, total, head = None, None, 0, None

        def finished():
            path, first = head
            columns = [path, first, pa.array([total], pa.int64()), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            done = []
            for i, (each, n, joined) in enumerate(zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                if each != current:
                    if current is not None:
                        done.append(finished())
                    current, digest, total, head = each, hashlib.sha256(joined.encode()), n, (batch.column(1).slice(i, 1), batch.column(2).slice(i, 1))
                else:
                    digest.update(f",{joined}".encode())
                    total += n
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if current is not None:
            yield finished()

    return kept.mapInArrow(digest, schema)


def sharded(paths: DataFrame) -> DataFrame:
    """The ``paths`` in ranges, each a ``shard``, with a copy of the path before and of the one after it (``n`` is 0)."""
    ranged = stored(paths.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "conversation-paths")
    ends = ranged.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")  # one row for each shard
    around = ends.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("paths"))
    edges = around.select("shard", F.explode("paths").alias("path")).where("path is not null")
    return ranged.unionByName(edges.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)


def closing(excess: np.ndarray, opens: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Where the parentheses that open at ``opens`` close: the next place where the excess is back at ``depth``.

    Blocks whose smallest excess is larger are skipped whole.
    """
    padded = np.concatenate([excess, np.zeros(-len(excess) % EXCESS_BLOCK, excess.dtype)])
    smallest = padded.reshape(-1, EXCESS_BLOCK).min(axis=1)
    at = opens + 1
    going = np.flatnonzero(excess[at] > depth)
    while len(going):
        at[going] += 1
        skipping = going[at[going] % EXCESS_BLOCK == 0]
        while len(skipping := skipping[smallest[at[skipping] // EXCESS_BLOCK] > depth[skipping]]):
            at[skipping] += EXCESS_BLOCK
        going = going[excess[at[going]] > depth[going]]
    return at


class TriePart:
    """Consecutive paths of the sorted order as nodes in depth-first order."""

    def __init__(self, known: int):
        self.known = known  # nodes of the first path down to this depth began in an earlier part; -1: none
        self.ids, self.depth, self.parent, self.size = [], [], [], []
        self.ended, self.first, self.ends = [], [], []

    def add(self, spine: list, path: list[dict], first: int, n: int, ends: str) -> None:
        """Add the nodes of a path below those it has in common with the last one, which ``spine`` holds as number and hash."""
        for depth in range(len(spine), len(path) + 1):
            digest = spine[-1][1].copy() if depth else hashlib.md5()
            if depth:
                digest.update(path[depth - 1]["digest"].encode())
            self.parent.append(spine[-1][0] if depth else -1)
            spine.append((len(self.ids), digest))
            self.ids.append(digest.hexdigest())
            self.depth.append(depth)
            self.size.append(path[depth - 1]["bytes"] if depth else 0)
            self.ended.append(0)
            self.first.append(None)
            self.ends.append(None)
        self.ended[-1], self.first[-1], self.ends[-1] = n, first, ends

    def rows(self, shared: int, extended: bool) -> pa.RecordBatch:
        """All nodes with the totals of their subtrees in this part.

        The last path's nodes down to depth ``shared`` go on in the next part;
        if it is ``extended`` there, its end is no leaf.
        """
        depth, parent, size = (np.array(x, dtype=np.int64) for x in (self.depth, self.parent, self.size))
        number = np.arange(len(depth))
        opens = 2 * number - depth
        bits = np.full(2 * len(depth), -1, dtype=np.int64)
        bits[opens] = 1
        excess = np.cumsum(bits)
        closes = closing(excess, opens, depth)
        after = (closes + 1 + excess[closes]) // 2  # the number of opened nodes, so the first one beyond the subtree

        def total(values: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0], np.cumsum(values)])
            return running[after] - running[number]

        pairs = bits[opens + 1] == -1
        pairs[-1] = not extended
        new = number > self.known  # on the first path, a node's number is its depth
        n_convs = total(np.array(self.ended))
        first = self.first
        for i in range(len(first) - 1, 0, -1):
            above = first[parent[i]]
            first[parent[i]] = first[i] if above is None else min(above, first[i])
        on_last = np.zeros(len(depth), dtype=bool)
        i = len(depth) - 1
        while i >= 0:
            on_last[i] = depth[i] <= shared
            i = parent[i]
        children = np.bincount(parent[new & (parent >= 0)], minlength=len(depth))
        columns = {
            "node": self.ids,
            "parent": [self.ids[p] if p >= 0 else None for p in self.parent],
            "depth": depth,
            "conv_id": first,
            "parent_conv_id": [first[p] if p >= 0 else None for p in self.parent],
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": total(pairs),
            "saved": total(size * (n_convs - new)),
            "ends_sha256": self.ends,
            "shared": ~new | on_last,
        }
        return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in NODE.items()], names=list(NODE))


def common_turns(a: list[dict], b: list[dict]) -> int:
    """How many turns two paths have in common at their beginning."""
    n = 0
    while n < min(len(a), len(b)) and a[n]["digest"] == b[n]["digest"]:
        n += 1
    return n


def encode_shards(batches):
    """Trie nodes of sorted ``shard, path, first, n, ends``."""
    part, spine, last, last_shard = None, [], None, None
    for batch in batches:
        for shard, path, first, n, ends in zip(*[c.to_pylist() for c in batch.columns]):
            known = common_turns(last, path) if shard == last_shard else -1
            if part and (known < 0 or not n or len(part.ids) >= SHARD_NODES):
                yield part.rows(known, known == len(last))
                part = None
            if n:
                if part is None:
                    part, spine = TriePart(known), []
                del spine[known + 1 :]
                part.add(spine, path, first, n, ends)
            last, last_shard = path, shard
    if part:
        yield part.rows(-1, False)


def turn_trie(
    turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct opening of a conversation, the empty one included.

    An opening is a sequence of turns, equal in role and text; its members are
    the conversations that begin with it. Columns: ``conv_id`` (the smallest
    member), ``depth`` (turns), ``parent_conv_id`` (``conv_id`` of the opening
    without the last turn; null for the empty one), ``n_convs`` (members),
    ``n_children`` (openings one turn longer), ``n_leaves`` (openings in its
    subtree that nothing continues), ``saved`` (bytes of text that its subtree
    saves if each opening's last turn is stored once instead of once a member)
    and ``ends_sha256`` (SHA-256 of the ascending, comma-joined ids of the
    members that end there; none: of the empty string).

    Turns go by ``order``, nulls first, and by a digest of their content where
    it is equal. A null role or text counts as empty, a repeated row as another turn. Rows without
    a conversation take no part. ``ids`` may name conversations that have no
    turns. No conversations give no rows. One conversation is a row, with 40
    bytes for each turn.
    """
    paths = sharded(distinct_paths(conversation_paths(turns, ids, key, order, role, text)))
    placed = paths.repartition("shard").sortWithinPartitions("shard", "path").select("shard", "path", "first", "n", "ends")
    nodes = stored(placed.mapInArrow(encode_shards, NODE_DDL), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    spines = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    spines = stored(spines, "trie-spines")
    merged = nodes.where("not shared").unionByName(spines, allowMissingColumns=True)
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    none = F.sha2(F.lit(""), 256)
    return merged.join(above, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"),
        *["n_convs", "n_children", "n_leaves", "saved"],
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
