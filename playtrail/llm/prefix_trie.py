"""The trie of conversation prefixes, to see which beginnings conversations share.

Conversations that begin with the same turns need those turns only once in a
cache or a packed batch.  A node of the trie is a distinct beginning.

Each distinct conversation becomes one string of turn digests.  The strings are
sorted and dealt into shards, so that a shard is a run of neighbouring
conversations.  A shard writes its part of the trie as balanced parentheses:
``find_close`` delimits a node's subtree, the rank of ``()`` pairs counts its
leaves and differences of cumulative arrays give its sums.  Only the paths at
the two ends of a shard can continue in another one.  Every sum counts a shared
node where it first appears, so these spines merge by adding them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.storage import stored
from playtrail.operators.broadcast import broadcast_if_small

DIGEST_CHARS = 32
# Turns that one range of the sorted conversations holds, and that one shard takes at a time.
RANGE_TURNS = 1_000_000
SHARD_TURNS = 100_000

NODE_SCHEMA = ("key string, parent_key string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, sequence string")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class BalancedParentheses:
    """Parentheses as bits (1 opens) with the minimum excess of blocks, of blocks of blocks, and so on."""

    BLOCK = 32

    def __init__(self, bits: np.ndarray):
        level = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.levels = []
        while True:
            filled = np.full(-(-len(level) // self.BLOCK) * self.BLOCK, np.iinfo(np.int64).max)
            filled[:len(level)] = level
            self.levels.append(filled.reshape(-1, self.BLOCK))
            if len(self.levels[-1]) <= 1:
                break
            level = self.levels[-1].min(axis=1)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Position of the parenthesis that closes each of the given ones."""
        bound = self.levels[0].ravel()[opens]
        found, at, waiting = np.empty_like(opens), opens + 1, np.arange(len(opens))
        for height, level in enumerate(self.levels):
            block = at // self.BLOCK
            inside = block < len(level)  # past the last block there is only a higher level's end
            below = np.zeros((len(at), self.BLOCK), bool)
            below[inside] = level[block[inside]] < bound[waiting][inside, None]
            below &= np.arange(self.BLOCK) >= (at % self.BLOCK)[:, None]
            hit = below.any(axis=1)
            place = block[hit] * self.BLOCK + below[hit].argmax(axis=1)
            for lower in reversed(self.levels[:height]):
                place = place * self.BLOCK + (lower[place] < bound[waiting[hit]][:, None]).argmax(axis=1)
            found[waiting[hit]] = place
            at, waiting = block[~hit] + 1, waiting[~hit]
            if not len(waiting):
                break
        return found


def range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value of each half-open range; no range is empty."""
    out, height = np.empty(len(first), values.dtype), np.frexp((end - first).astype(float))[1] - 1
    for h in range(height.max() + 1):
        at = np.flatnonzero(height == h)
        out[at] = np.minimum(values[first[at]], values[end[at] - (1 << h)])
        if len(values) > 1 << h:
            values = np.minimum(values[:-(1 << h)], values[1 << h:])
    return out


def common_turns(a: str, b: str) -> int:
    """How many turns two strings of digests have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // DIGEST_CHARS
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST_CHARS:middle * DIGEST_CHARS] == b[low * DIGEST_CHARS:middle * DIGEST_CHARS]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_keys(turns: str, depth: int) -> list[str]:
    """A key of each beginning of a conversation, from no turn to ``depth`` turns."""
    state = hashlib.blake2b(digest_size=16)
    out = [state.hexdigest()]
    for d in range(depth):
        state.update(turns[d * DIGEST_CHARS:(d + 1) * DIGEST_CHARS].encode())
        out.append(state.hexdigest())
    return out


def shard_nodes(rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """The nodes of sorted distinct conversations ``(turns, sizes, n, first_id, sequence)``.

    ``before`` and ``after`` are the turns that the first and the last
    conversation have in common with their neighbours in other shards, -1
    without a neighbour.
    """
    depth, parent, size, ends, path = [], [], [], [], []
    for i, (turns, sizes, *_) in enumerate(rows):
        shared = common_turns(rows[i - 1][0], turns) if i else -1
        del path[shared + 1:]
        for d in range(shared + 1, len(turns) // DIGEST_CHARS + 1):
            parent.append(path[-1] if path else -1)
            path.append(len(depth))
            depth.append(d)
            size.append(sizes[d - 1] if d else 0)
        ends.append(path[-1])
    depth, parent, size, ends = (np.array(x, dtype=np.int64) for x in (depth, parent, size, ends))
    order = np.arange(len(depth))

    opens = 2 * order - depth
    bits = np.zeros(2 * len(depth), np.int8)
    bits[opens] = 1
    end = order + (BalancedParentheses(bits).find_close(opens) - opens + 1) // 2  # of each subtree, in node order

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[end] - total[order]

    fresh = order > before  # the first conversation's nodes come first, in order of depth
    leaves = bits[opens + 1] == 0
    if after == depth[path[-1]]:
        leaves[path[-1]] = False
    members, first_ids = np.zeros(len(depth), np.int64), np.full(len(depth), np.iinfo(np.int64).max)
    members[ends], first_ids[ends] = [r[2] for r in rows], [r[3] for r in rows]
    n_convs = below(members)
    conv_id = range_minimum(first_ids, order, end)
    sequence = np.full(len(depth), None, object)
    sequence[ends] = [r[4] for r in rows]

    keys = np.full(len(depth), None, object)
    keys[:before + 1] = _prefix_keys(rows[0][0], before)[:before + 1]
    keys[path[:after + 1]] = _prefix_keys(rows[-1][0], after)[:after + 1]
    inner = parent >= 0
    own_parent = inner & np.equal(keys[parent], None)
    return pa.RecordBatch.from_arrays([
        pa.array(keys, pa.string()), pa.array(np.where(inner, keys[parent], None), pa.string()),
        pa.array(conv_id), pa.array(depth), pa.array(conv_id[parent], mask=~own_parent), pa.array(n_convs),
        pa.array(np.bincount(parent[inner & fresh], minlength=len(depth))), pa.array(below(leaves)),
        pa.array(below((n_convs - fresh) * size)), pa.array(sequence, pa.string())],
        [f.split()[0] for f in NODE_SCHEMA.split(", ")])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first and last conversation of each range, the turns it has in common with the next one."""
    last = None  # the range before: its number, last conversation and turns in common with its own neighbour
    names = ["range", "before", "after"]
    for batch in batches:
        for number, low, high in zip(*(c.to_pylist() for c in batch.columns)):
            shared = common_turns(last[1], low) if last else -1
            if last:
                yield pa.RecordBatch.from_pylist([dict(zip(names, (last[0], last[2], shared)))])
            last = number, high, shared
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (last[0], last[2], -1)))])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of each range into shards and write each shard's nodes."""
    shard, turns, limits = [], 0, None
    for batch in batches:
        for number, before, after, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if shard and (number != limits[0] or turns > SHARD_TURNS):
                cut = common_turns(shard[-1][0], row[0]) if number == limits[0] else limits[2]
                yield shard_nodes(shard, limits[1], cut)
                limits, shard, turns = (number, cut if number == limits[0] else before, after), [], 0
            limits = limits or (number, before, after)
            shard.append(tuple(row))
            turns += len(row[1]) + 1
    if shard:
        yield shard_nodes(shard, limits[1], limits[2])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                size: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name
    further ids in ``conv_id``, such as those without turns.  ``size`` is what a
    turn costs, by default the UTF-8 bytes of its text.

    Returns ``nodes``, one row per distinct beginning, down from the root
    without turns:

    * ``conv_id`` (the smallest id that begins so) and ``depth`` identify it,
    * ``parent_conv_id`` is its parent's ``conv_id``, NULL for the root,
    * ``n_convs, n_children, n_leaves``: conversations that begin so, nodes one
      turn longer, and nodes below (or itself) that nothing continues,
    * ``saved_tokens``: what storing each node below, itself included, once
      instead of once per conversation saves,
    * ``sequence``: what the conversations that end here have in ``members``,

    and ``members`` with ``conv_id, sequence``.

    Turns are ordered by ``turn``, NULL first, and those with the same number by
    a digest of their content.  A NULL role or text counts as empty.  Repeated
    rows are turns of their own.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  Without conversations there is no node.
    A conversation's digests, 40 bytes a turn, must fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    cost = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("bigint")
    told = F.struct(F.col("turn").cast("bigint").alias("turn"),
                    F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    cost.alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), told.alias("told"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["told"].dataType)))
    ordered = F.sort_array(F.collect_list("told"))  # leaves out the NULLs of further ids
    whole = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("told")) \
        .select("conv_id", F.array_join(F.col("told.digest"), "").alias("turns"), F.col("told.size").alias("sizes")) \
        .withColumn("sequence", F.md5("turns"))
    whole = stored(whole, "conversation_turns")

    n_ranges = 1 + (whole.agg(F.sum(F.size("sizes") + F.lit(1))).first()[0] or 0) // RANGE_TURNS
    distinct = whole.groupBy("sequence").agg(F.any_value("turns").alias("turns"), F.any_value("sizes").alias("sizes"),
                                             F.count("*").alias("n"), F.min("conv_id").alias("first_id"))
    ranged = stored(distinct.repartitionByRange(n_ranges, "turns").withColumn("range", F.spark_partition_id()),
                    "conversation_ranges")
    edges = ranged.groupBy("range").agg(F.min("turns").alias("low"), F.max("turns").alias("high")) \
        .repartition(1).sortWithinPartitions("range").mapInArrow(_neighbours, "range bigint, before bigint, after bigint")
    sorted_rows = ranged.join(broadcast_if_small(edges), "range").repartition(n_ranges, "range") \
        .sortWithinPartitions("range", "turns") \
        .select("range", "before", "after", "turns", "sizes", "n", "first_id", "sequence")
    found = stored(sorted_rows.mapInArrow(_shards, NODE_SCHEMA), "trie_shards")

    spines = found.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
        F.max("sequence").alias("sequence"))
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("spine_conv_id"))
    nodes = found.where("key IS NULL").union(spines).join(broadcast_if_small(parents), "parent_key", "left") \
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "spine_conv_id").alias("parent_conv_id"), *_SUMS, "sequence")
    return nodes, whole.select("conv_id", "sequence")


def member_digests(members: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: SHA-256 of each sequence's conversation ids, in ascending order and joined by commas.

    The ids of one sequence pass through one task, because the hash needs them
    in order, but are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            sequences, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for sequence, conv_id in zip(sequences, ids):
                if sequence != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = sequence, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield _digest_rows(done)
        yield _digest_rows([(current, state.hexdigest())] if state else [])

    return members.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id") \
        .mapInArrow(run, "sequence string, ends_sha256 string")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)],
                                      ["sequence", "ends_sha256"])
