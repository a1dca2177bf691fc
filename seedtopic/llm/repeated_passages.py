"""Passages that documents share, found by sorting a sparse set of suffixes.

Two documents share a passage of 50 words if they hold an equal run of 50 words.
A suffix of a text is its words from some place on.  Only suffixes that start at a
minimiser are kept: at the least hash of eight words within a short stretch.  Equal
runs have equal minimisers, so both documents keep a suffix within the first words
of the run, and these two suffixes start with the same 34 words, the core.

Suffixes with the core of another document are sorted by the words that follow.
Those that share some number of further words are then neighbours; among them, each
is compared with its neighbour by the words before the core.  A match is extended
left and right as far as the words agree.  All splits of the missing 16 words into
words before and after the core are tried, so no shared run is lost.

A core that very many suffixes hold is dealt to several tasks.  What finds no partner
in its own task is looked up among the distinct runs of the other ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedtopic.llm.words import BASE, Words, mix, runs, split_words, text_bytes, text_chunks
from seedtopic.workspace import shared_root

GRAM_WORDS = 8
#: Suffixes of one core that a task compares; a more frequent core is dealt to several tasks.
GROUP_ROWS = 1 << 14
#: Suffixes compared at once, besides the rest of a core.
BATCH_ROWS = 1 << 15
#: Cores with more than one in so many of the repeated suffixes are broadcast: fewer than this number.
FREQUENT_CORES = 1 << 12


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        x = pick(x[:-step], x[step:])
        reach += step
    return x


def minimisers(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a minimiser starts, and the hash of the eight words there.

    Any ``least`` consecutive words of a text hold one that depends on these words alone.
    """
    grams, stretch = runs(words.hashes, GRAM_WORDS), least - GRAM_WORDS + 1
    if len(grams) < stretch:
        return np.zeros(0, np.int64), grams[:0]
    owner = words.text_of_word()
    inside = owner[: len(grams)] == owner[GRAM_WORDS - 1 :]
    grams = np.where(inside, grams, np.uint64(2**64 - 1))
    least_of = _sliding(grams, stretch, np.minimum)
    padded = np.concatenate([np.zeros(stretch - 1, np.uint64), least_of, np.zeros(stretch - 1, np.uint64)])
    at = np.flatnonzero((_sliding(padded, stretch, np.maximum) == grams) & inside & (np.diff(words.first)[owner[: len(grams)]] >= least))
    return at, grams[at]


def _reach(least: int) -> int:
    """Words of a run that can lie before its first suffix; the other words are the core."""
    return (least - 1) // 3


def _hash_words(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place ``at`` on."""
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[at + k]
    return mix(out)


def _suffix_starts(rows: DataFrame, least: int) -> DataFrame:
    """Document, place and core of every suffix that is kept."""
    reach = _reach(least)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(text_bytes(batch.column("text")))
            at, _ = minimisers(words, reach + GRAM_WORDS)
            owner = words.text_of_word()[at]
            whole = at + least - reach <= words.first[owner + 1]
            at, owner = at[whole], owner[whole]
            place, of = pa.array((at - words.first[owner]).astype(np.int32)), pa.array(owner)
            core = pa.array(_hash_words(words.hashes, at, least - reach).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(of) for c in ("doc", "own")), place, core], ["doc", "own", "at", "core"])

    return rows.select("doc", "own", "text").mapInArrow(find, "doc long, own long, at int, core long")


def _with_partners(starts: DataFrame) -> DataFrame:
    """The suffixes whose core another document has too, and the number of ``parts`` it is dealt to."""
    cores = starts.groupBy("core").agg(F.min("own").alias("one"), F.max("own").alias("two"), F.count("*").alias("n"))
    cores = cores.where("one <> two").select("core", "n").checkpoint()
    least = (cores.agg(F.sum("n")).head()[0] or 0) / FREQUENT_CORES
    frequent = cores.where(F.col("n") > least).select("core", F.col("n").alias("n_frequent"))
    # suffixes with a frequent core are known already and go to any task of the second join
    key = F.when(F.col("n_frequent").isNull(), F.col("core")).otherwise(F.xxhash64("doc", "at"))
    found = starts.join(F.broadcast(frequent), "core", "left").select("doc", "at", "n_frequent", key.alias("core")).join(cores, "core", "left")
    n = F.coalesce("n_frequent", "n")
    return found.where(n.isNotNull()).select("doc", "at", F.ceil(n / GROUP_ROWS).cast("int").alias("parts"))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffixes(rows: DataFrame, starts: DataFrame, least: int) -> DataFrame:
    """The suffixes at some ``starts``, with the hashes of the words after and before the core.

    ``part`` is 0 for a core that one task compares, else the part (from 1) it is dealt to.
    """
    reach = _reach(least)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(text_bytes(batch.column("text")))
            lists = batch.column("starts")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            place, parts = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            at, of = place + words.first[owner], pa.array(owner)
            short = np.maximum(words.hashes.astype(np.uint32), 1)  # 0 stands for no word
            after = at[:, None] + (least - reach) + np.arange(reach)
            before = at[:, None] - 1 - np.arange(reach)
            context = np.hstack(
                [
                    np.where(after < words.first[owner + 1][:, None], short[np.minimum(after, len(short) - 1)], 0),
                    np.where(before >= words.first[owner][:, None], short[np.maximum(before, 0)], 0),
                ]
            ).astype(np.uint32)
            own = batch.column("own").take(of)
            deal = mix(own.to_numpy().view(np.uint64) + mix(place.astype(np.uint64))) % np.maximum(parts, 1).astype(np.uint64)
            part = np.where(parts > 1, deal.astype(np.int32) + 1, 0).astype(np.int32)
            core = _hash_words(words.hashes, at, least - reach).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(of), own, pa.array(place), pa.array(core), pa.array(part), _binary(context)], ["id", "own", "at", "core", "part", "context"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    wanted = starts.groupBy("doc").agg(F.collect_set(F.struct("at", "parts")).alias("starts"))
    found = rows.join(wanted.hint("shuffle_hash"), "doc").select("id", "own", "text", "starts")
    return found.mapInArrow(read, f"id {kind}, own long, at int, core long, part int, context binary")


def _chained(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 0, 1, 2, ... words of each row."""
    out = [np.zeros(len(words), np.uint64)]
    for k in range(words.shape[1]):
        out.append(mix(out[-1] * np.uint64(BASE) + words[:, k]))
    return out


def _compare(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Extend each of some sorted suffixes as far as suffixes of other documents agree.

    Returns ``start`` and ``end`` of the words that ``other`` holds too.  Of a core that
    several tasks share, it also returns runs for the other tasks: those without a partner
    here with their ``start``, and two documents of each other run without it.
    """
    reach = _reach(least)
    own, at, core, part = (rows.column(c).to_numpy() for c in ("own", "at", "core", "part"))
    context = np.frombuffer(b"".join(rows.column("context").to_pylist()), np.uint32).reshape(-1, 2 * reach)
    after, before = context[:, :reach], context[:, reach:]
    # how many words after the core each suffix shares with the one above it; -1 if the core differs
    equal = np.hstack([after[1:] == after[:-1], np.zeros((len(at) - 1, 1), bool)])
    shared = np.concatenate([[-1], np.where((core[1:] == core[:-1]) & (part[1:] == part[:-1]), np.argmin(equal, axis=1), -1)])
    left = _chained(before)
    right = _chained(after) if part.any() else None
    low, high, partner = np.full(len(at), reach + 1), np.full(len(at), -1), np.zeros(len(at), np.int64)
    runs_left: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n in range(reach + 1):  # words before the core; the others follow it
        whole = np.ones(len(at), bool)
        if n:
            whole &= before[:, n - 1] != 0
        if n < reach:
            whole &= after[:, reach - n - 1] != 0
        key = mix(left[n] + np.cumsum(shared < reach - n).astype(np.uint64) * np.uint64(BASE))
        row = np.flatnonzero(whole)
        row = row[np.lexsort((own[row], key[row]))]
        if not len(row):
            continue
        new = np.flatnonzero(np.concatenate([[True], key[row[1:]] != key[row[:-1]]]))
        size = np.diff(np.append(new, len(row)))
        first, last = np.repeat(row[new], size), np.repeat(row[new + size - 1], size)
        match = own[first] != own[last]
        hit = row[match]
        low[hit], high[hit] = np.minimum(low[hit], n), n
        partner[hit] = np.where(own[hit] != own[last[match]], last[match], first[match])
        if right is not None:
            ends = match & ((row == first) | (row == last))
            told = (ends | ~match) & (part[row] > 0)
            name = mix(core[row[told]].view(np.uint64) + mix(left[n][row[told]] + mix(right[reach - n][row[told]] + np.uint64(n))))
            runs_left.append((row[told], np.where(match[told], -1, at[row[told]] - n), name.view(np.int64)))
    hit = np.flatnonzero(high >= 0)
    row, start, name = (np.concatenate(x) for x in zip(*runs_left, strict=True)) if runs_left else (np.zeros(0, np.int64),) * 3
    ids = rows.column("id").combine_chunks()
    no = np.full(len(hit), True), np.full(len(row), False)
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(np.concatenate([hit, row]))),
            pa.array(own[np.concatenate([hit, row])]),
            pa.array(np.concatenate([at[hit] - high[hit], start]).astype(np.int32)),
            pa.array(np.concatenate([at[hit] - low[hit] + least, start + least]).astype(np.int32)),
            ids.take(pa.array(np.concatenate([partner[hit], row]))),
            pa.array(np.concatenate([np.zeros(len(hit), np.int64), name]), mask=np.concatenate(no)),
        ],
        ["id", "own", "start", "end", "other", "run"],
    )


def _matches(suffixes: DataFrame, least: int) -> DataFrame:
    """Sort the suffixes and compare neighbours; whole cores are compared at once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BATCH_ROWS:
                continue
            rows = pa.Table.from_batches(held)
            core, part = rows.column("core").to_numpy(), rows.column("part").to_numpy()
            border = np.flatnonzero((core[1:] != core[:-1]) | (part[1:] != part[:-1]))
            if len(border):
                yield _compare(rows.slice(0, border[-1] + 1), least)
                held = rows.slice(border[-1] + 1).to_batches()
        if sum(b.num_rows for b in held):
            yield _compare(pa.Table.from_batches(held), least)

    kind = suffixes.schema["id"].dataType.simpleString()
    ordered = suffixes.repartition("core", "part").sortWithinPartitions("core", "part", "context")
    return ordered.mapInArrow(compare, f"id {kind}, own long, start int, end int, other {kind}, run long")


def _matches_of_other_tasks(runs_left: DataFrame) -> DataFrame:
    """Find partners for the runs that had none in their own task.

    Each task names at most two documents of a run, or all places of the only one.
    """
    same = Window.partitionBy("run")
    named = F.struct("own", "id")
    found = runs_left.withColumns({"low": F.min(named).over(same), "high": F.max(named).over(same)}).where("start >= 0 and low.own <> high.own")
    return found.select("id", "start", "end", F.when(F.col("own") != F.col("high.own"), F.col("high.id")).otherwise(F.col("low.id")).alias("other"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """Find the passages of ``least`` words or more (12 at least) that a document shares with others.

    Returns a row for each passage: ``id_col``, ``first_word`` and ``end_word``
    (its place among the words of the text), ``n_words`` and ``other_id``, one of
    the documents that share some of it.  Passages that overlap or touch are joined.

    * Documents without such a passage, null and empty texts are not in the result.
    * Rows with the same id count as one document, and so do rows without an id.
    """
    if least < 12:
        raise ValueError("passages must have 12 words or more")
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("own"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    rows = rows.where("text is not null")
    starts = _suffix_starts(rows, least)
    found = _matches(_suffixes(rows, _with_partners(starts), least), least).checkpoint()
    matches = found.where("run is null").select("id", "start", "end", "other").unionByName(_matches_of_other_tasks(found.where("run is not null")))
    own = Window.partitionBy("id").orderBy("start", "end")
    new = F.col("start") > F.coalesce(F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    joined = matches.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    passages = joined.groupBy("id", "passage").agg(F.min("start").alias("first_word"), F.max("end").alias("end_word"), F.max("other").alias("other_id"))
    return passages.select(F.col("id").alias(id_col), "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_id")
