"""Find passages of benchmark items in documents, and remove them or their documents.

Every item is cut into windows of consecutive words.  The windows' hashes are
broadcast; tasks hash each window of words of their documents, look it up, and
compare the words themselves before they count a hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedtopic.llm.words import BASE, CHUNK_BYTES, Words, mix, split_words, text_bytes, text_chunks
from seedtopic.workspace import shared_root

#: Benchmark text that is broadcast at once, with about six times its size in hashes and places of words.
#: A larger benchmark is looked up in several passes; each is written before the next one starts.
BLOCK_BYTES = 16 << 20


class Windows(NamedTuple):
    """All windows of some items, as places in the text of the items."""

    names: list[str | None]  #: id of each item
    data: bytes  #: words of all items
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    words: np.ndarray  #: hash of each word
    item: np.ndarray  #: item of each word
    hashes: dict[int, np.ndarray]  #: sorted window hashes, by number of words
    first: dict[int, np.ndarray]  #: first word of each of these windows

    def items_with(self, words: Words, k: int, n: int, window: np.uint64) -> np.ndarray:
        """The items that hold the ``n`` words from word ``k`` on."""
        first = self.first[n][slice(*(np.searchsorted(self.hashes[n], window, side) for side in ("left", "right")))]
        first = first[np.all([self.words[first + j] == words.hashes[k + j] for j in range(n)], axis=0)]
        if not len(first) or any(
            self.data[self.start[first[0] + j] : self.end[first[0] + j]] != words.data[words.start[k + j] : words.end[k + j]] for j in range(n)
        ):
            return first[:0]
        return np.unique(self.item[first])


def chain_hashes(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hash of that many words from each word on."""
    total = np.zeros(len(hashes), dtype=np.uint64)
    for n in range(1, max(lengths, default=0) + 1):
        if n > len(hashes):
            return
        total = total[: len(hashes) - n + 1] * np.uint64(BASE) + hashes[n - 1 :]
        if n in lengths:
            yield n, mix(total)


def item_windows(items: list[tuple[str | None, str | None]], size: int) -> Windows:
    """Windows of ``size`` words; an item of fewer words, but not none, is one window."""
    parts, texts, held, n_bytes = [], [], 0, 0
    for number, (_, text) in enumerate(items, 1):
        texts.append((text or "").encode())
        held += len(texts[-1])
        if held >= CHUNK_BYTES or number == len(items):
            words = split_words(texts)
            parts.append((words.data, words.start + n_bytes, words.end + n_bytes, words.hashes, np.diff(words.first)))
            n_bytes += len(words.data)
            texts, held = [], 0
    if not parts:
        return Windows([], b"", *(np.zeros(0, np.int32),) * 4, {}, {})
    data, *columns = zip(*parts, strict=True)
    start, end, hashes, count = map(np.concatenate, columns)
    item = np.repeat(np.arange(len(items), dtype=np.int32), count)
    before = np.cumsum(count) - count
    window_hashes, first = {}, {}
    lengths = np.unique(np.minimum(count, size))
    for n, found in chain_hashes(hashes, lengths[lengths > 0].tolist()):
        at = before[count == n] if n < size else np.flatnonzero(item[: len(found)] == item[n - 1 :])
        order = np.argsort(found[at], kind="stable")
        window_hashes[n], first[n] = found[at][order], at[order].astype(np.int32)
    return Windows([name for name, _ in items], b"".join(data), start.astype(np.int32), end.astype(np.int32), hashes, item, window_hashes, first)


def _mark(windows: Windows, texts: list[bytes | None], known: list[list[int] | None], items: list[list[str] | None]):
    """Per text: number of words, runs of hit words (first, end, first, end, ...), ids of items found."""
    words = split_words(texts)
    owner = words.text_of_word()
    hit = np.zeros(len(words.start) + 1, dtype=np.int64)  # +1 where a run starts, -1 where it ends
    named = [set(x or ()) for x in items]
    places: list[list[np.ndarray]] = [[] for _ in texts]  # numbers of the items found
    for text, runs in enumerate(known):
        for first, end in zip((runs or [])[::2], (runs or [])[1::2], strict=True):
            hit[words.first[text] + first] += 1
            hit[words.first[text] + end] -= 1
    for n, hashes in chain_hashes(words.hashes, list(windows.hashes)):
        wanted = windows.hashes[n]
        coarse = np.zeros(1 << 20, dtype=bool)  # most windows are ruled out by 20 bits of their hash
        coarse[wanted >> np.uint64(44)] = True
        maybe = np.flatnonzero(coarse[hashes >> np.uint64(44)])
        maybe = maybe[wanted[np.minimum(np.searchsorted(wanted, hashes[maybe]), len(wanted) - 1)] == hashes[maybe]]
        for k in maybe[owner[maybe] == owner[maybe + n - 1]]:
            found = windows.items_with(words, k, n, hashes[k])
            if len(found):
                hit[k] += 1
                hit[k + n] -= 1
                places[owner[k]].append(found)
    for text, found in enumerate(places):
        if found:
            named[text].update(windows.names[i] for i in np.unique(np.concatenate(found)) if windows.names[i] is not None)
    inside = np.cumsum(hit[:-1]) > 0
    marked = np.zeros(len(texts), dtype=bool)
    marked[owner[inside]] = True
    runs = [None] * len(texts)
    for text in np.flatnonzero(marked):
        runs[text] = np.flatnonzero(np.diff(inside[words.of(text)], prepend=False, append=False)).tolist()
    return words, runs, [sorted(x) for x in named]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 13, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Mark the words of each document that lie in any occurrence of a window of any item.

    Returns one row for each input row: the row itself as struct ``doc``,
    ``n_words``, ``hit_runs`` (first hit word and the word after the last one,
    for each run of hit words), ``n_hit``, ``items`` (sorted ids of the items
    found) and ``clean_text`` (the text without its hit passages).

    * Null and empty texts have no words, in documents as in items.
    * Items that repeat count once; the passages of an item without an id count, but it isn't listed.
    * An empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    shared_root(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).head()[0] or 1) // BLOCK_BYTES)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))
    marked = row.select("*", F.lit(0).cast("long").alias("n_words"), F.expr("cast(null as array<int>) as hit_runs"), F.expr("cast(null as array<string>) as items"), F.col("text").alias("clean_text"))

    def looked_up(shared):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches, "text"):
                texts = text_bytes(batch.column("text"))
                words, runs, named = _mark(shared.value, texts, batch.column("hit_runs").to_pylist(), batch.column("items").to_pylist())
                clean = [_without(words, k, t, runs[k]) if runs[k] else t for k, t in enumerate(texts)]
                new = [pa.array(np.diff(words.first)), pa.array(runs, pa.list_(pa.int32())), pa.array(named, pa.list_(pa.string())), pa.array(clean, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), *new], batch.schema.names)

        return look_up

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct()
        windows = item_windows([tuple(x) for x in part.collect()], size)
        shared = spark.sparkContext.broadcast(windows)
        marked = marked.mapInArrow(looked_up(shared), marked.schema)
        if block < blocks - 1:
            marked = marked.checkpoint()
            shared.unpersist()
    n_hit = F.expr("aggregate(coalesce(hit_runs, array()), 0L, (a, x) -> x - a)")  # ends minus starts: the runs alternate
    return marked.select("doc", "n_words", "hit_runs", n_hit.alias("n_hit"), "items", "clean_text")


def _without(words, text: int, content: bytes, runs: list[int]) -> bytes:
    """The text without the bytes from the first to the last word of each run."""
    own, base, at, kept = words.of(text), words.offset[text], 0, []
    start, end = words.start[own] - base, words.end[own] - base
    for first, after in zip(runs[::2], runs[1::2], strict=True):
        kept.append(content[at : start[first]])
        at = end[after - 1]
    return b"".join([*kept, content[at:]])


#: A document is contaminated if at least this share of its words lies in benchmark passages.
CONTAMINATED_SHARE = 1 / 20


def is_contaminated():
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / CONTAMINATED_SHARE) >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """Remove contaminated ``documents``, or the benchmark ``passages`` from the text of every document.

    The columns stay as they are.
    """
    found = find_benchmark_passages(docs, benchmark, text_col=text_col, **options)
    if remove == "documents":
        return found.where(~is_contaminated()).select("doc.*")
    if remove == "passages":
        return found.select(F.col("doc").withField(f"`{text_col}`", F.col("clean_text")).alias("doc")).select("doc.*")
    raise ValueError(f"remove must be 'documents' or 'passages', not {remove!r}")
