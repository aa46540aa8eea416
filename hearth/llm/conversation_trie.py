"""Prefix tree of conversations: which openings they share and how many words reusing them saves.

Conversations become rows of turn ids and are range-partitioned in the order of
those rows, so conversations with a common opening lie side by side.  Each task
sorts its shard as padded matrices of turn ids; where a column changes from one
row to the next, a node of the tree begins, and sums over the rows between two
changes describe it.  Every row carries what it shares with the row before it,
also across shards, so the sums of a node that runs over several shards add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

SHARD_TURNS = 400_000  # turns in one task, on average
BLOCK_TURNS = 16  # turns of every conversation compared at once
BROADCAST_NODES = 100_000  # nodes over several shards up to this number are sent to every task
PAD = np.iinfo(np.int64).min
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in MEASURES)
               + ", ends string, begins long, parent_begins long, shard long")


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``(conv_id, keys, words)`` with two hashes and a word count for each turn.

    Two 64-bit hashes of role and text name a turn, so that different turns do
    not meet even among a trillion.  One conversation's row has 20 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    one = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                   F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("keys"),
                         F.transform("t", lambda t: t["words"]).alias("words"))


def sort_shard(keys: np.ndarray, first: np.ndarray, turns: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the conversations by their turns, then id, and how many turns each shares with the one before.

    ``keys`` holds two numbers a turn and ``first`` each conversation's first turn.  Rows that agree on a whole
    block of turns are sorted again by the next block, so long conversations do not widen the matrix of all others.
    """
    order, shared = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    tied, group, done = order.copy(), np.zeros(len(conv), np.int64), 0
    while len(tied):
        rows = order[tied]
        at = 2 * (first[rows] + done)[:, None] + np.arange(2 * BLOCK_TURNS)
        inside = at < 2 * (first[rows] + turns[rows])[:, None]
        block = np.full(at.shape, PAD)
        block[inside] = np.maximum(keys[at[inside]], PAD + 1)
        ranks = np.lexsort((conv[rows], *block.T[::-1], group))
        rows, block, group = rows[ranks], block[ranks], group[ranks]
        order[tied] = rows
        alike = group[1:] == group[:-1]
        changed = np.logical_or.accumulate(block[1:] != block[:-1], axis=1)
        same = (~changed[:, 1::2]).sum(axis=1)
        shared[tied[1:][alike]] = done + same[alike]
        done += BLOCK_TURNS
        group = np.concatenate([[0], np.cumsum(~alike | (same < BLOCK_TURNS))])
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        open_groups = (np.maximum.reduceat(turns[rows], starts) > done) & (np.diff(starts, append=len(rows)) > 1)
        more = open_groups[group]
        tied, group = tied[more], group[more]
    length = turns[order]
    shared[1:] = np.minimum(shared[1:], np.minimum(length[1:], length[:-1]))
    return order, shared


class Borders:
    """What neighbouring shards share: three numbers for each shard that has rows."""

    def __init__(self, shards: DataFrame):
        """``shards(shard, conv_id, keys)`` in ranges of ``keys``."""
        def common(a: str, b: str) -> Column:
            same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
            differs = F.array_position(same, False)
            return F.floor(F.when(differs > 0, differs - 1).otherwise(F.size(same)) / 2).cast("long")

        edges = shards.groupBy("shard").agg(F.min("keys").alias("low"), F.max("keys").alias("high"))
        # One row per shard, not per conversation.
        edges = edges.withColumn("before", F.lag("high").over(W.orderBy("shard")))
        rows = edges.select("shard", F.coalesce(common("before", "low"), F.lit(-1)), common("low", "high"),
                            F.coalesce(F.size("before") / 2, F.lit(0)).cast("long")).orderBy("shard").collect()
        self.shards, self.entry, self.span, self.before = np.array(rows, np.int64).reshape(-1, 4).T

    def begins(self, k: int, depth: int) -> int:
        """The shard in which the first node of this depth in the ``k``-th shard begins."""
        if self.entry[k] < depth:
            return int(self.shards[k])
        return int(self.shards[np.flatnonzero(np.minimum(self.entry, self.span)[:k] < depth)[-1]])


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(table: pa.Table, borders: Borders) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard.  Those that other shards continue have ``begins`` set and list their ends as text."""
    shard = table["shard"][0].as_py()
    k = int(np.searchsorted(borders.shards, shard))
    leaves_to = borders.entry[k + 1] if k + 1 < len(borders.shards) else -1
    words = table["words"].combine_chunks()
    turns = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(turns) - turns
    conv = table["conv_id"].to_numpy()
    order, shared = sort_shard(table["keys"].combine_chunks().flatten().to_numpy(), first, turns, conv)
    total = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(), dtype=np.int64)])
    conv, turns, first = conv[order], turns[order], first[order]
    shared[0] = borders.entry[k]
    before = np.concatenate([[borders.before[k]], turns[:-1]])
    fresh, extends = turns > shared, (turns > shared) & (shared == before)
    live, above, above_open, nothing = np.arange(len(conv)), None, None, _digest(conv[:0])
    for depth in range(int(turns.max()) + 1):
        live = live[turns[live] >= depth]
        with_last = shared[live]
        begin = with_last < depth
        begin[0] = True
        starts = np.flatnonzero(begin)
        saved = np.where(with_last >= depth, total[first[live] + np.maximum(with_last, 0)] - total[first[live] + max(depth - 1, 0)], 0)
        ends = np.add.reduceat((turns[live] == depth).astype(np.int64), starts)
        begins = np.full(len(starts), -1)
        if leaves_to >= depth:
            begins[-1] = shard
        if borders.entry[k] >= depth:
            begins[0] = borders.begins(k, depth)
        texts = [nothing if b < 0 else "" for b in begins]
        for i in np.flatnonzero(ends):
            ids = conv[live[starts[i]:starts[i] + ends[i]]]
            texts[i] = _digest(ids) if begins[i] < 0 else ",".join(map(str, ids.tolist()))
        smallest = np.minimum.reduceat(conv[live], starts)
        if depth:
            parent = np.searchsorted(above[0], live[starts], "right") - 1
            parent_id, parent_begins = above[1][parent], above_open[parent]
        else:
            parent_id, parent_begins = np.zeros(1, np.int64), np.full(1, -1)
        yield pa.record_batch({
            "conv_id": smallest, "depth": np.full(len(starts), depth),
            "parent_conv_id": pa.array(parent_id, mask=(parent_begins >= 0) | (depth == 0)),
            "n_convs": np.diff(starts, append=len(live)),
            "n_children": np.add.reduceat(((with_last <= depth) & (turns[live] > depth)).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(fresh[live].astype(np.int64) - (extends[live] & (with_last >= depth)), starts),
            "saved_tokens": np.add.reduceat(saved, starts), "ends": texts,
            "begins": pa.array(begins, mask=begins < 0), "parent_begins": pa.array(parent_begins, mask=parent_begins < 0),
            "shard": np.full(len(starts), shard)})
        above, above_open = (live[starts], smallest), begins


def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of each node; they come sorted by node and shard, and only one piece is held at a time."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=schema)

    for batch in batches:
        schema = batch.schema
        for i in range(batch.num_rows):
            piece = batch.slice(i, 1).to_pylist()[0]
            text = piece["ends"].encode()
            if node and (node["begins"], node["depth"]) == (piece["begins"], piece["depth"]):
                node["conv_id"] = min(node["conv_id"], piece["conv_id"])
                for c in MEASURES:
                    node[c] += piece[c]
                digest.update(b"," + text if text and listed else text)
                listed = listed or bool(text)
                continue
            if node:
                yield result()
            node, digest, listed = piece, hashlib.sha256(text), bool(text)
    if node:
        yield result()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The tree of openings that conversations share, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ids, of conversations without turns.  The node at depth d stands for one
    sequence of d turns; its members are the conversations that start with it,
    and all of them start at the root.  Per node: ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (the parent's smallest member, null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children
    in its subtree, itself included), ``saved_tokens`` (words that need not be
    read again when each turn of the subtree is read once) and ``ends_sha256``
    (SHA-256 of the ascending ids of the members that end here, joined by commas).

    Turns follow their numbers, null first; equal numbers follow a fixed order
    of content.  A repeated row is a turn of its own, null roles and texts are
    empty, rows without a ``conv_id`` are left out, and no rows give no nodes.
    """
    checkpoint_root(turns.sparkSession)
    rows = turn_rows(turns, conversations).checkpoint()
    size = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(1 + size // shard_turns, "keys", "conv_id").withColumn(
        "shard", F.spark_partition_id().cast("long")).checkpoint()
    borders = Borders(shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from shard_nodes(pa.Table.from_batches(held), borders)

    nodes = shards.mapInArrow(build, NODE_SCHEMA).checkpoint()
    pieces = nodes.where("begins is not null").repartition("begins", "depth").sortWithinPartitions("begins", "depth", "shard")
    joined = pieces.mapInArrow(join_pieces, NODE_SCHEMA).checkpoint()
    parents = joined.select(F.col("begins").alias("parent_begins"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("known"))
    if (borders.entry + 1).sum() <= BROADCAST_NODES:  # the number of nodes that run over a border
        parents = F.broadcast(parents)
    return nodes.where("begins is null").union(joined).join(parents, ["parent_begins", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "known").alias("parent_conv_id"), *MEASURES, F.col("ends").alias("ends_sha256"))
