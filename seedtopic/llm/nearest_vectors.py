"""Exact nearest neighbours of many query vectors by a block matrix join.

Queries come in blocks and candidates in lanes; each task streams one lane past
one block, so neither side has to fit in memory.  A tile of distances is first
estimated from 8-bit copies of the vectors with one matrix product.  The error of
each copy is known, so most pairs are ruled out; the others are measured on the
original vectors.  Each query keeps its nearest candidates in a heap, and the
heaps of all lanes are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.workspace import shared_root

#: Queries that a task holds, and candidates that pass by one task.
BLOCK_QUERIES, LANE_CANDIDATES = 1 << 14, 1 << 20
#: Queries of a tile, and pairs that are measured at once.
TILE_QUERIES, MEASURED_PAIRS = 512, 1 << 14
#: Products of 8-bit numbers over so many components are exact in 32-bit floats.
EXACT_COMPONENTS = 1024
#: Rounding errors of an estimate, as a part of the vectors' lengths.
ROUNDING = 1e-7

FOUND_SCHEMA = "query_id long, rank int, vec_id long, score double"


def is_usable(vector: Column) -> Column:
    """Whether a vector has finite components, and one at least that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Copies:
    """8-bit copies of some vectors: x is ``scale`` times the copy, but for a vector of length ``error``."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        whole = np.rint(vectors / self.scale[:, None])
        self.error = np.linalg.norm(vectors - whole * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(whole, axis=1) * self.scale
        self.whole = whole.astype(np.int8)


def distance_bounds(a: Copies, b: Copies) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible distance of each vector of ``a`` from each one of ``b``."""
    product = np.zeros((len(a.whole), len(b.whole)))
    for k in range(0, a.whole.shape[1], EXACT_COMPONENTS):
        part = slice(k, k + EXACT_COMPONENTS)
        product += a.whole[:, part].astype(np.float32) @ b.whole[:, part].astype(np.float32).T
    product *= -2 * a.scale[:, None] * b.scale
    product += a.length[:, None] ** 2 + b.length**2
    estimate = np.sqrt(np.maximum(product, 0, out=product), out=product)
    slack = (a.error + ROUNDING * a.length)[:, None] + b.error + ROUNDING * b.length
    return estimate - slack, estimate + slack


def push(heap: list[tuple[float, int]], score: float, vec_id: int, k: int) -> None:
    """Keep the ``k`` nearest of all different ids pushed so far; ties go to smaller ids."""
    item = (-score, -vec_id)
    if len(heap) == k and item <= heap[0]:
        return
    same = [old for old in heap if old[1] == -vec_id]
    if same:
        if same[0] < item:
            heap[heap.index(same[0])] = item
            heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, item)
    else:
        heapq.heapreplace(heap, item)


class Queries:
    """Query vectors of one length, and the nearest candidates of each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.limit = np.full(len(ids), np.inf)
        self.tiles = [(s, Copies(vectors[s])) for s in (slice(i, i + TILE_QUERIES) for i in range(0, len(ids), TILE_QUERIES))]

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        ids, vectors = _few_of_equal(ids, vectors, self.k + 1)
        candidates = Copies(vectors)
        for tile, copies in self.tiles:
            least, most = distance_bounds(copies, candidates)
            own = self.ids[tile, None] == ids
            most[own] = np.inf
            limit = self.limit[tile]
            if np.isinf(limit).any() and len(ids) > self.k:
                limit = np.minimum(limit, np.partition(most, self.k - 1, axis=1)[:, self.k - 1])
            # an overflow gives no bound, and such pairs are measured
            query, candidate = np.nonzero(~(least > limit[:, None]) & ~own)
            self._measure(query + tile.start, candidate, ids, vectors)

    def _measure(self, query: np.ndarray, candidate: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for i in range(0, len(query), MEASURED_PAIRS):
            q, c = query[i : i + MEASURED_PAIRS], candidate[i : i + MEASURED_PAIRS]
            scores = np.sqrt(((self.vectors[q] - vectors[c]) ** 2).sum(axis=1))
            near = scores <= self.limit[q]
            for one, score, vec_id in zip(q[near].tolist(), scores[near].tolist(), ids[c[near]].tolist()):
                push(self.heaps[one], score, vec_id, self.k)
            for one in np.unique(q[near]).tolist():
                if len(self.heaps[one]) == self.k:
                    self.limit[one] = -self.heaps[one][0][0]


def _few_of_equal(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out vectors that repeat an equal one with a smaller id ``most`` times or more; equal rows count once."""
    content = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
    _, group = np.unique(content, return_inverse=True)
    order = np.lexsort((ids, group))
    group, by_id = group[order], ids[order]
    new = np.append(True, (group[1:] != group[:-1]) | (by_id[1:] != by_id[:-1]))
    order, group = order[new], group[new]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    stays = order[place < most]
    return ids[stays], vectors[stays]


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors as numpy arrays, one pair for each number of components."""
    numbers = ids.to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, numbers[rows], values[starts[rows, None] + np.arange(length)]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, nearest first, ties to the
    smaller id; fewer than ``k`` rows if there are fewer candidates.

    * Ids are integers.  A row is no candidate for a query with its own id.
    * Rows that repeat an id count as one candidate, as near as the nearest of them, and as one query alike.
    * Vectors that are null or zero, or hold a null or non-finite component, take no part, nor do rows without id.
    * Only vectors with equally many components are compared.  Other columns are ignored.
    """
    shared_root(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")))

    candidates, asked = usable(vectors), usable(queries)
    blocks = asked.count() // BLOCK_QUERIES + 1
    lanes = max(candidates.count() // LANE_CANDIDATES + 1, 2 * vectors.sparkSession.sparkContext.defaultParallelism // blocks)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    left = asked.select("id", "vector", F.lit(True).alias("asks"), dealt(blocks).alias("block"), numbers(lanes).alias("lane"))
    right = candidates.select("id", "vector", F.lit(False).alias("asks"), numbers(blocks).alias("block"), dealt(lanes).alias("lane"))
    tasks = left.unionByName(right).withColumn("task", F.col("block") * lanes + F.col("lane")).drop("block", "lane")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking: list[tuple[int, np.ndarray, np.ndarray]] = []
        block: dict[int, Queries] | None = None
        for batch in batches:
            n_asking = batch.column("asks").true_count
            ids, values = batch.column("id"), batch.column("vector")
            if n_asking:
                asking += _by_length(ids.slice(0, n_asking), values.slice(0, n_asking))
            if n_asking < batch.num_rows:
                if block is None:
                    block = _query_block(asking, k)
                for length, numbers, rows in _by_length(ids.slice(n_asking), values.slice(n_asking)):
                    if length in block:
                        block[length].compare(numbers, rows)
        for part in (block or {}).values():
            yield _found_rows(zip(part.ids.tolist(), part.heaps))

    found = tasks.repartitionById(blocks * lanes, "task").sortWithinPartitions(F.col("asks").desc()).mapInArrow(search, FOUND_SCHEMA)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap = None, []
        for batch in batches:
            done = []
            for query_id, _, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                if query_id != query:
                    done.append((query, heap))
                    query, heap = query_id, []
                push(heap, score, vec_id, k)
            yield _found_rows(done)
        yield _found_rows([(query, heap)])

    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, FOUND_SCHEMA)


def _query_block(asking: list[tuple[int, np.ndarray, np.ndarray]], k: int) -> dict[int, Queries]:
    parts: dict[int, list] = {}
    for length, ids, rows in asking:
        parts.setdefault(length, []).append((ids, rows))
    return {n: Queries(*(np.concatenate(c) for c in zip(*some)), k) for n, some in parts.items()}


def _found_rows(heaps: Iterable[tuple[int | None, list]]) -> pa.RecordBatch:
    """The contents of some heaps, nearest first."""
    rows = [(query, place + 1, -vec_id, -score) for query, heap in heaps for place, (score, vec_id) in enumerate(sorted(heap, reverse=True))]
    types = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))
