"""Cut a corpus into shards of nearly equal size without separating equal texts.

Groups of equal texts are put in the order of their text hash.  The shards are
contiguous runs of groups, chosen so that the largest shard is as small as any
contiguous cut allows.  The driver never sees all groups: it works on totals of
hash ranges and asks for finer totals only where a cut may fall.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedtopic.workspace import shared_root

#: The hash space is first cut into 2**14 ranges, and a range near a cut into 2**6 finer ones.
FIRST_BITS, MORE_BITS = 14, 6
#: Parts of each shard in which rows are numbered; the parts' row counts are broadcast.
SLOT_PARTS = 512


class Ranges(NamedTuple):
    """Consecutive ranges of group hashes that hold any group."""

    start: np.ndarray  #: least hash of the range
    shift: np.ndarray  #: the range holds the hashes that are equal after this shift
    size: np.ndarray
    single: np.ndarray  #: whether the range is one group, which can't be cut


def fill(ranges: Ranges, ends: np.ndarray, capacity: int, shards: int) -> tuple[list[int], list[int]] | None:
    """Fill shard after shard up to ``capacity``.

    Returns the range in which each later shard begins, and those of them that
    would be cut inside though they hold several groups.  None: more shards are needed.
    """
    cuts, inside, at = [], [], 0
    while at + capacity < ends[-1]:
        k = int(np.searchsorted(ends, at + capacity, side="right"))
        begin = int(ends[k] - ranges.size[k])
        if not ranges.single[k] and begin < at + capacity:
            begin = at + capacity
            inside.append(k)
        if begin <= at or len(cuts) == shards - 1:
            return None
        cuts.append(k)
        at = begin
    return cuts, inside


def smallest_capacity(ranges: Ranges, shards: int) -> tuple[int, list[int], list[int]]:
    """Binary search for the least capacity with which ``fill`` needs no more than ``shards``."""
    ends = np.cumsum(ranges.size)
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(ranges, ends, middle, shards) else (middle + 1, high)
    return low, *fill(ranges, ends, low, shards)


def _totals(groups: DataFrame, shift: int) -> Ranges:
    found = (
        groups.groupBy(F.shiftright("group", shift).alias("range"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .orderBy("range")
        .toPandas()
    )
    start = found["range"].to_numpy(np.int64) << shift
    return Ranges(start, np.full(len(start), shift), found["size"].to_numpy(np.int64), found["n"].to_numpy() == 1)


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """The least group hash of each shard but the first.

    ``groups`` has one row for each group with its hash ``group`` and its
    ``size``.  Ranges that hold several groups are treated as if they could be
    cut anywhere, which never asks for too large a capacity; once no cut falls
    inside such a range, the capacity is the smallest possible.
    """
    ranges = _totals(groups, 64 - FIRST_BITS)
    if not len(ranges.start):
        return []
    while True:
        _, cuts, inside = smallest_capacity(ranges, shards)
        if not inside:
            return [int(ranges.start[k]) for k in cuts]
        # later cuts move by up to a group for each shard before them, so neighbours are refined too
        near = np.unique(np.add.outer(inside, np.arange(-shards, shards + 1)))
        near = near[(near >= 0) & (near < len(ranges.start))]
        near = near[~ranges.single[near]]
        shift = int(ranges.shift[inside].max())
        near = near[ranges.shift[near] == shift]
        wanted = groups.sparkSession.createDataFrame([(int(x),) for x in ranges.start[near] >> shift], "range long")
        chosen = groups.withColumn("range", F.shiftright("group", shift)).join(F.broadcast(wanted), "range", "left_semi")
        finer = _totals(chosen.drop("range"), max(0, shift - MORE_BITS))
        rest = np.delete(np.arange(len(ranges.start)), near)
        merged = [np.concatenate([old[rest], new]) for old, new in zip(ranges, finer, strict=True)]
        order = np.argsort(merged[0])
        ranges = Ranges(*(x[order] for x in merged))


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` contiguous shards of nearly equal size.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, 2, ... within the shard).

    * Equal texts are in one shard, however many they are; a null text counts as empty.
    * No contiguous cut of the ordered groups has a smaller largest shard.
    * With fewer groups than shards, the last shards are empty.
    * Repeated rows and null ids get slots of their own.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    shard = sum(((F.col("group") >= F.lit(x)).cast("int") for x in cut_points(groups, shards)), F.lit(0))
    rows = rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS))})
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id")) - 1
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(parts.select("shard", "part", before.alias("before"))), ["shard", "part"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )
