"""The trie of all conversation prefixes, for sharing work between conversations that start alike.

A conversation becomes its path: one fixed-length key for each turn.  Sorted
paths keep the members of every prefix together, and the numbers of turns that
neighbouring paths share tell how far a prefix reaches.  A sparse table answers
the least such number in any range, so each candidate prefix finds both ends of
its members by binary search, on its own.  All figures of a node are sums over
its members; a node that lies in several batches is therefore the sum of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.workspace import shared_root

#: A turn's key: the MD5 digest of its role and text, and the number of its code points.
TURN_BYTES = 20
#: Ids joined in one row: conversations that are equal can be very many.
PACKED_BITS = 10

ENDS_SCHEMA = "path binary, first long, n long, ends string"
NODE_SCHEMA = (
    "node binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, parent binary, parent_conv_id long"
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row ``conv_id, path`` for each conversation of a table ``conv_id, turn, role, text``.

    * Turns are ordered by number, null first; turns with equal numbers by their keys.  Repeated rows are repeated turns.
    * A null role or text counts as empty.  Rows without ``conv_id`` belong to no conversation and are left out.
    * Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    keyed = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", key.alias("key")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))["key"]
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def first_turns(path: Column, n: Column) -> Column:
    return F.substring(path, F.lit(1), n * TURN_BYTES)


def later_turns(path: Column, n: Column) -> Column:
    """The turns of a path after its first ``n``."""
    return F.substring(path, n * TURN_BYTES + 1, F.length(path))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every distinct prefix of the given conversations, from ``conv_id, path`` as of ``conversation_paths``.

    Returns one row for each node, the textless root included:

    * ``conv_id`` (the smallest member) and ``depth`` identify a node, ``parent_conv_id`` that of its parent;
    * ``n_convs``: members, the conversations that start with this prefix; ``n_children``;
    * ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_tokens``: code points that need no second pass if each turn of the subtree is read once for all its members;
    * ``ends_sha256``: digest of the ascending, comma-joined ids of the members that end here.

    A conversation without turns (null or empty path) is a member of the root.  No conversations give no nodes.
    A conversation must fit in memory as its path, of 20 bytes a turn.
    """
    shared_root(paths.sparkSession)
    rows = _distinct_paths(paths).checkpoint()
    shared = _shared_at_borders(rows)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch, before, after in _with_neighbours(batches, shared.get(part, -1), shared.get(-part - 1, -1)):
            yield _batch_nodes(batch, before, after)

    found = rows.mapInArrow(nodes, NODE_SCHEMA).checkpoint()
    figures = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spread = found.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *figures, F.max("ends").alias("ends"),
        F.first("parent").alias("parent"), F.first("parent_conv_id").alias("parent_conv_id"),
    )
    every = found.where(F.col("node").isNull()).unionByName(spread)
    parents = spread.select(F.col("node").alias("parent"), F.col("conv_id").alias("spread_parent"))
    below_spread = every.where(F.col("parent").isNotNull()).join(parents, "parent").withColumn("parent_conv_id", F.col("spread_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return every.where(F.col("parent").isNull()).select(*columns, ends).unionByName(below_spread.select(*columns, ends))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct path once, in order over all partitions, with the digest of its conversations' ids."""
    packed = paths.where(F.col("conv_id").isNotNull()).groupBy(
        F.coalesce("path", F.lit(b"")).alias("path"), F.shiftright(F.col("conv_id").cast("long"), PACKED_BITS).alias("pack")
    ).agg(
        F.min("conv_id").cast("long").alias("first"),
        F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends"),
    )
    ordered = packed.select("path", "first", "n", "ends").repartitionByRange("path").sortWithinPartitions("path", "first")
    return ordered.mapInArrow(_join_equal, ENDS_SCHEMA)


def _join_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn neighbouring rows with equal paths into one."""
    row, digest = None, None
    names = ["path", "first", "n", "ends"]
    for batch in batches:
        done = []
        for path, first, n, ids in zip(*(batch.column(name).to_pylist() for name in names)):
            if row and row[0] == path:
                row[2] += n
                digest.update(b",")
            else:
                if row:
                    done.append([*row, digest.hexdigest()])
                row, digest = [path, first, n], hashlib.sha256()
            digest.update(ids.encode())
        yield _paths_batch(done)
    if row:
        yield _paths_batch([[*row, digest.hexdigest()]])


def _paths_batch(rows: list) -> pa.RecordBatch:
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "first", "n", "ends"])


def _turn_keys(paths: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(paths), dtype=">u4").reshape(-1, TURN_BYTES // 4)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share at their start."""
    n = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    differ = (_turn_keys([a[:n]]) != _turn_keys([b[:n]])).any(axis=1)
    return int(differ.argmax()) if differ.any() else len(differ)


def _shared_at_borders(rows: DataFrame) -> dict[int, int]:
    """For each partition p, the turns its first path shares with the path before (key p), and its last with the path after (key -p - 1).

    Two numbers for each partition reach the driver, whatever the size of the table.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1)
                last = batch.slice(batch.num_rows - 1)
        if first:
            part = TaskContext.get().partitionId()
            paths = [first.column("path")[0].as_py(), last.column("path")[0].as_py()]
            yield pa.RecordBatch.from_pydict({"part": pa.array([part, part], pa.int32()), "last": [False, True], "path": pa.array(paths, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found = []
            for part, last, path in zip(*(batch.column(name).to_pylist() for name in ("part", "last", "path"))):
                if before and not last:
                    shared = shared_turns(before[1], path)
                    found += [(part, shared), (-before[0] - 1, shared)]
                before = part, path
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["border", "shared"])

    ordered = rows.mapInArrow(edges, "part int, last boolean, path binary").repartition(1).sortWithinPartitions("part", "last")
    return {r["border"]: r["shared"] for r in ordered.mapInArrow(compare, "border long, shared long").collect()}


def _with_neighbours(batches: Iterator[pa.RecordBatch], before: int, after: int) -> Iterator[tuple[pa.RecordBatch, int, int]]:
    """Each batch with the turns that its first and last path share with the paths around it; -1 where there is none."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            shared = shared_turns(held.column("path")[-1].as_py(), batch.column("path")[0].as_py())
            yield held, before, shared
            before = shared
        held = batch
    if held:
        yield held, before, after


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the least of each 2**k consecutive values."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extents(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that start with the same ``depth`` turns as ``row``.

    ``shared``: sparse table of the turns that each row shares with the row before.
    """
    left, right = row.copy(), row.copy()
    for k in reversed(range(len(shared))):
        least, step = shared[k], 1 << k
        start = left - step + 1
        left = np.where((start > 0) & (least[np.maximum(start, 0)] >= depth), left - step, left)
        start = right + 1
        inside = start < len(least)
        right = np.where(inside & (least[np.where(inside, start, 0)] >= depth), right + step, right)
    return left, right


def _range_sums(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sums = np.concatenate([[0], np.cumsum(values)])
    return lambda left, right: sums[right + 1] - sums[left]


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of up to ``depth`` turns."""
    digest, keys = hashlib.sha256(), []
    for k in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[k * TURN_BYTES : (k + 1) * TURN_BYTES])
    return keys


def _batch_nodes(batch: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The part of the trie that some consecutive distinct paths make up.

    Nodes that go on beyond the batch have their key in ``node``, and their
    children have it in ``parent``; the figures of such nodes cover this batch only.
    """
    paths = batch.column("path").to_pylist()
    turns = np.array([len(p) // TURN_BYTES for p in paths])
    keys = _turn_keys(paths)
    count, rows = len(paths), np.arange(len(paths))

    # turns that each path shares with the one before
    row = np.repeat(rows, turns)
    start = np.cumsum(turns) - turns
    place = np.arange(len(keys)) - start[row]
    other = np.flatnonzero((row > 0) & (place < turns[row - 1]))
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[other] = (keys[other] == keys[start[row[other] - 1] + place[other]]).all(axis=1)
    differ = np.flatnonzero(~same)
    shared = np.minimum(differ[np.searchsorted(differ, start)] - start, turns)
    shared[0] = before

    # candidates: every prefix of every path; that of d turns is d places after the path's root
    root = np.cumsum(turns + 1) - turns - 1
    row = np.repeat(rows, turns + 1)
    depth = np.arange(len(row)) - root[row]
    left, right = extents(sparse_table(shared), row, depth)

    size = np.zeros(len(row), dtype=np.int64)
    size[depth > 0] = keys[:, -1]
    read = np.cumsum(size)
    read -= read[root][row]
    total = read[root + turns]
    read_shared = read[root + np.maximum(shared, 0)]

    members = batch.column("n").to_numpy()
    n_convs = _range_sums(members)(left, right)
    leaf = np.append(shared[1:], after) < turns
    starts_here = depth > shared[left]
    above = read - size
    saved = _range_sums(members * total)(left, right) - n_convs * above - _range_sums(total - read_shared)(left, right)
    saved += np.where(starts_here, above - read_shared[left], 0)

    # every candidate is found by each of its members; the first one stands for it
    node = root[left] + depth
    stays = left == row
    child = np.flatnonzero(stays & starts_here & (depth > 0))
    n_children = np.bincount(node[child - 1], minlength=len(row))
    ids = sparse_table(batch.column("first").to_numpy())
    level = np.frexp(right - left + 1)[1] - 1
    least = np.empty(len(row), dtype=np.int64)
    for k in range(len(ids)):
        at = np.flatnonzero(level == k)
        least[at] = np.minimum(ids[k][left[at]], ids[k][right[at] + 1 - (1 << k)])

    # keys of the prefixes that reach beyond the batch
    first_keys, last_keys = _prefix_keys(paths[0], before), _prefix_keys(paths[-1], after)
    goes_on = (right == count - 1) & (depth <= after)
    key = np.where(goes_on, len(first_keys) + depth, np.where((left == 0) & (depth <= before), depth, -1))
    border_keys = pa.array(first_keys + last_keys, pa.binary())

    def at_border(places: np.ndarray) -> pa.Array:
        return border_keys.take(pa.array(places, pa.int64(), mask=places < 0))

    own = np.flatnonzero(stays)
    parent = np.where(depth[own] > 0, key[own - 1], -1)
    parent_id = pa.array(least[own - 1], pa.int64(), mask=(depth[own] == 0) | (parent >= 0))
    ends = batch.column("ends").take(pa.array(left[own], pa.int64(), mask=turns[left[own]] != depth[own]))
    columns = [at_border(key[own]), *(pa.array(c[own], pa.int64()) for c in (depth, least, n_convs, n_children, _range_sums(leaf)(left, right), saved))]
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([*columns, ends, at_border(parent), parent_id], names)
