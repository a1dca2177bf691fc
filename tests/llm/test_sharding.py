import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from seedtopic.llm.sharding import balanced_shards


def least_capacity(sizes, shards):
    """The smallest possible largest shard, by trying capacities one after another."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


def check(rows, frame, shards):
    found = balanced_shards(frame, shards).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted(
        (i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in homes.values())
    assert set(slots) <= set(range(shards))
    hashes = frame.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 8).alias("size")
    )
    groups = [r["size"] for r in hashes.orderBy("h").collect()]
    assert max(sizes.values()) == least_capacity(groups, shards)


def test_smallest_largest_shard(table, odd_rows):
    rows = [r for r in odd_rows if r[0] != 205]
    check(rows, table(rows), 7)


def test_many_small_groups_and_a_large_one(table):
    rows = [(k, "x" * (k % 97) if k % 4 else "one text in a quarter of the rows") for k in range(5000)]
    rows += [(k, f"{k} " * (k % 13)) for k in range(5000, 30000)]
    check(rows, table(rows), 24)


def test_fewer_groups_than_shards(table):
    check([(1, "a"), (2, "b")], table([(1, "a"), (2, "b")]), 24)


def test_no_rows(table):
    assert balanced_shards(table([])).count() == 0
