"""The tree of shared beginnings of conversations, for caching prompts.

Conversations are sorted turn by turn, so those with a common beginning are
neighbours. ``lcp`` is the number of turns that each shares with the one
before it. All conversations that begin with the same ``d`` turns form the
longest run around any of them in which no ``lcp`` is below ``d``; a sparse
table of range minima finds both ends of the run by binary search, for every
beginning on its own. Tasks search blocks of neighbours. A node that a block's
edge cuts comes out in parts, which are then added up: at most one for each
turn shared across an edge.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.spread import join_spread
from feedpulse.sources.sinks import durable

#: Turns that a task searches at once.
TURNS_AT_ONCE = 500_000

#: Characters of a turn's digest.
CODE = 32

NO_ID = np.iinfo(np.int64).max
NODES = "node string, parent string, place long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


class RangeMinimum:
    """A sparse table: the least of every run of 1, 2, 4 ... neighbouring values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            step = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for n, least in enumerate(self.levels):
            at = level == n
            found[at] = np.minimum(least[first[at]], least[last[at] - (1 << n) + 1])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of ``at`` neighbours share ``depth`` or more, for values that tell what each shares with the one before."""
        left, right = at.copy(), at.copy()
        for n in reversed(range(len(self.levels))):
            least, step = self.levels[n], 1 << n
            begin = left - step + 1
            left -= step * ((begin >= 0) & (least[np.maximum(begin, 0)] >= depth))
            begin = right + 1
            right += step * ((begin < len(least)) & (least[np.minimum(begin, len(least) - 1)] >= depth))
        return left, right


def shared(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix([a, b])) // CODE


def path(key: bytes, depth: int) -> list[str]:
    """Names of the nodes on a conversation's way down from the root to ``depth``."""
    digest, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(digest.hexdigest())
        digest.update(key[d * CODE : (d + 1) * CODE])
    return names


def search(ids: np.ndarray, keys: list[bytes], sizes: list[list[int]], before: int, after: int, place: int) -> pa.RecordBatch:
    """The nodes of a block of sorted conversations that shares ``before`` and ``after`` turns with its neighbours (-1: there are none)."""
    n = len(ids)
    lengths = np.array([len(k) // CODE for k in keys])
    begins = np.cumsum(lengths) - lengths
    codes = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, CODE // 8)
    bytes_before = np.concatenate(([0], np.cumsum(np.concatenate([*sizes, []])))).astype(np.int64)

    both = np.minimum(lengths[1:], lengths[:-1])
    rows = np.repeat(np.arange(1, n), both)
    turn = np.arange(len(rows)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((codes[begins[rows] + turn] != codes[begins[rows - 1] + turn]).any(axis=1))
    lcp = np.concatenate(([-1], both))
    np.minimum.at(lcp, rows[differ], turn[differ])
    table = RangeMinimum(np.append(lcp, -1))

    # A node belongs to its first conversation: the one whose turn at this depth is new.
    new = lengths - lcp
    row = np.repeat(np.arange(n), new)
    offset = np.cumsum(new) - new
    depth = np.arange(len(row)) - offset[row] + lcp[row] + 1
    _, last = table.extents(row, depth)
    above, _ = table.extents(row, depth - 1)
    parent = np.where(depth > 0, offset[above] + depth - 2 - lcp[above], -1)

    cut_left, cut_right = (row == 0) & (depth <= before), (last == n - 1) & (depth <= after)
    cut = cut_left | cut_right
    names = np.full(len(row), None, object)
    for side, key, most in ((cut_left, keys[0], before), (cut_right, keys[-1], after)):
        if most >= 0:
            names[side] = np.array(path(key, most), object)[depth[side]]

    own = bytes_before[begins + np.maximum(np.where(np.arange(n) == 0, before, lcp), 0)] - bytes_before[begins]
    repeated = np.concatenate(([0], np.cumsum(own)))
    above_bytes = bytes_before[begins[row] + np.maximum(depth - 1, 0)] - bytes_before[begins[row]]
    from_row = row + ~cut_left  # the very first conversation of a node repeats nothing
    saved = repeated[last + 1] - repeated[from_row] - (last + 1 - from_row) * above_bytes
    leaf = np.concatenate(([0], np.cumsum(np.append(lcp[1:], after) < lengths)))

    ends = np.full(len(row), None, object)
    fresh = np.flatnonzero(np.concatenate(([True], (lcp[1:] < lengths[1:]) | (lengths[:-1] < lengths[1:]))))
    stops = np.append(fresh[1:], n)
    for node in np.flatnonzero(depth == lengths[row]):
        first = row[node]
        copies = ids[first : stops[np.searchsorted(fresh, first)]]
        text = ",".join(map(str, copies[copies != NO_ID].tolist()))
        ends[node] = text if cut[node] else hashlib.sha256(text.encode()).hexdigest()

    least = RangeMinimum(ids).least(row, last)
    inner = parent >= 0
    columns = [
        pa.array(names, pa.string()),
        pa.array(np.where(inner, names[parent], None), pa.string()),
        pa.array(np.full(len(row), place)),
        pa.array(least, mask=least == NO_ID),
        pa.array(depth),
        pa.array(least[parent], mask=~inner | (least[parent] == NO_ID)),
        pa.array(last - row + 1),
        pa.array(np.bincount(parent[inner & ~cut], minlength=len(row))),
        pa.array(leaf[last + 1] - leaf[row]),
        pa.array(saved),
        pa.array(ends, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODES.split(", ")])


def digests(texts: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``ends``, joined in order of ``place`` with commas, without holding them together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if name != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends"])

    return texts.repartition("node").sortWithinPartitions("node", "place").select("node", "ends").mapInArrow(rows, "node string, ends string")


def prefix_tree(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of ``conversations`` (conv_id, turn, role, text).

    The node of a beginning of ``depth`` turns, equal in role and text, has as
    members all conversations that start with it; the root, of depth 0, has
    all. Returns for each node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes below it, or itself, without children), ``saved_tokens`` (UTF-8
    bytes of text that need no second reading if every beginning is cached
    once) and ``ends_sha256``, a digest of the ids of those that end there.

    Turns follow their number, those without one first; equal numbers follow a
    digest of the turn, and repeated rows stay. A null role or text is empty.
    Rows without ``conv_id`` form one conversation that counts as a member but
    has no id to show. ``turnless`` (conv_id) names conversations that may
    have no turns. Empty tables give no rows. A task holds 36 bytes for each turn of
    a conversation; the driver holds the first and last one of each partition.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), code.alias("code"), F.octet_length(text).alias("size"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if turnless is not None:
        turns = turns.union(turnless.select(F.col("conv_id").cast("long"), F.lit(None).cast(turns.schema["turn"].dataType)))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    keyed = whole.select("conv_id", F.array_join("turns.code", "").cast("binary").alias("key"), F.col("turns.size").alias("sizes"))
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = durable(ordered.withColumn("part", F.spark_partition_id()))

    edges = sorted(ordered.groupBy("part").agg(F.min("key"), F.max("key")).collect())
    between = [-1, *(shared(bytes(a[2]), bytes(b[1])) for a, b in zip(edges, edges[1:])), -1]
    outside = {part: (before, after) for (part, _, _), before, after in zip(edges, between, between[1:])}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, place, before = [], 0, 0, None
        for batch in batches:
            for row in zip(batch["conv_id"].to_pylist(), batch["key"].to_pylist(), batch["sizes"].to_pylist(), batch["part"].to_pylist()):
                if held >= TURNS_AT_ONCE:
                    after = shared(block[-1][1], row[1])
                    yield nodes(block, before, after, place)
                    block, held, place, before = [], 0, place + 1, after
                block.append(row)
                held += 1 + len(row[2])
        if block:
            yield nodes(block, before, None, place)

    def nodes(block: list[tuple], before: int | None, after: int | None, place: int) -> pa.RecordBatch:
        ids, keys, sizes, parts = zip(*block)
        first, last = outside[parts[0]]
        ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
        return search(ids, keys, sizes, first if before is None else before, last if after is None else after, parts[0] << 32 | place)

    found = durable(ordered.mapInArrow(rows, NODES))
    parts = found.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    cut = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums)
    children = cut.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    cut = cut.join(children, "node", "left").join(digests(parts.where("ends != ''")), "node", "left")
    cut = durable(cut.withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    parents = cut.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = found.where("node is null").drop("parent_conv_id").unionByName(cut, allowMissingColumns=True).where("parent is not null")
    tree = (
        found.where("node is null and parent is null").select(columns)
        .union(join_spread(below, parents, ["parent"], "conv_id").select(columns))
        .union(cut.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    )
    return tree.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")
