"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class after the words before it, times
that of the word within its class.  The class is chosen by a softmax over hashed
features: the word before, the pair of words before, and the second and third
word before on their own.  Its weights are trained by gradient steps in all
tasks at once, which start from common weights in each round and are averaged
after it.  Within a class a word is as likely as it followed the word before it in
the training corpus.  Each pair that was seen gives up a part of its count, which
is shared out by how frequent the words of the class are on their own.

Counts cover the whole training corpus.  The most frequent words are broadcast;
the others are looked up by a join, and count as one word of their class among the
words that follow another.  Counts of pairs stay spread over all tasks: each task
holds some of them, and gets the places of all texts that need these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedtopic.llm.words import CHUNK_BYTES, mix, split_words, text_bytes, text_chunks
from seedtopic.workspace import shared_root

NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Words whose counts are broadcast (2 MB); each other word makes up less than 1 / FREQUENT of the corpus.
FREQUENT = 1 << 17
#: The most frequent words are classes of their own; the others are put in classes by their last two bytes.
OWN_CLASS, ENDING_CLASSES = 16, 16
CLASSES = OWN_CLASS + ENDING_CLASSES
#: Rows of context weights: this many at least, and twice the square root of the number of distinct words.
LEAST_ROWS, MOST_ROWS = 1 << 11, 1 << 16
ROUNDS, STEP_TOKENS, RATE = 3, 8192, 0.5
END = np.uint64(0xE4D)  #: stands for the end of a text
#: What each pair of words that was seen gives up of its count.
DISCOUNT = 0.75
#: A pair is named by 48 bits: 30 for the word before and the class, 18 for the word.
PAIR_BITS, WORD_BITS = 48, 18
#: Parts of the table of pairs: this many at least, and one for each so many tokens.
LEAST_PARTS, PART_TOKENS = 32, 1 << 23


class Tokens(NamedTuple):
    hashes: np.ndarray  #: tokens of all texts, each with its end
    ending: np.ndarray  #: class of each token by its last bytes
    first: np.ndarray  #: first token of each text, and the number of all tokens


def read_tokens(texts: list[bytes | None]) -> Tokens:
    words = split_words(texts, NOT_BLANK)
    data = np.frombuffer(words.data, np.uint8)
    last = data[words.end - 1].astype(np.uint64)
    last = last * np.uint64(256) + np.where(words.end - words.start > 1, data[words.end - 2], 0)
    ending = (mix(last) % np.uint64(ENDING_CLASSES)).astype(np.int16) + OWN_CLASS
    after = words.first[1:]
    return Tokens(np.insert(words.hashes, after, END), np.insert(ending, after, OWN_CLASS), words.first + np.arange(len(words.first)))


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, and totals of all words by class."""

    hashes: np.ndarray  #: sorted
    counts: np.ndarray
    own_class: np.ndarray  #: class of its own, or -1
    log_size: np.ndarray  #: log10 of the smoothed number of tokens of each class
    log_rare: np.ndarray  #: the same for the words of each class that are not among the most frequent
    share: np.ndarray  #: of each frequent word in its class, then of all rare words of each class together
    rows: int  #: of context weights

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its place among the frequent words (-1: it isn't)."""
        place = np.minimum(np.searchsorted(self.hashes, tokens.hashes), max(0, len(self.hashes) - 1))
        place = np.where(self.hashes[place] == tokens.hashes, place, -1) if len(self.hashes) else np.full(len(place), -1)
        own = np.where(place >= 0, self.own_class[place] if len(self.hashes) else -1, -1)
        return np.where(own >= 0, own, tokens.ending), place

    def features(self, tokens: Tokens, place: np.ndarray) -> np.ndarray:
        """Weight rows of each token's context; rare words are told apart by their endings only."""
        known = np.where(place >= 0, tokens.hashes, tokens.ending.astype(np.uint64))
        offset = np.arange(len(known)) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
        before = [np.where(offset >= k, np.roll(known, k), END) for k in (1, 2, 3)]
        one, two, three = (mix(b + np.uint64(k)) for k, b in enumerate(before))
        return (np.stack([one, mix(one + two), two, three]) % np.uint64(self.rows)).astype(np.uint16)

    def pairs(self, tokens: Tokens, classes: np.ndarray, place: np.ndarray, parts: int) -> np.ndarray:
        """Name of each token with the word before it, and above its ``PAIR_BITS`` the part that counts such pairs."""
        before = np.roll(tokens.hashes, 1)
        before[tokens.first[:-1]] = END
        group = mix(before + classes.astype(np.uint64))
        word = np.where(place >= 0, place, len(self.hashes) + classes).astype(np.uint64)
        return (group % np.uint64(parts) << PAIR_BITS) | (group >> (64 - PAIR_BITS + WORD_BITS) << WORD_BITS) | word


def pack_pairs(pairs: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The names of pairs, without their parts, as one binary value from each of ``starts`` to the next."""
    data = np.ascontiguousarray(pairs.view(np.uint8).reshape(-1, 8)[:, : PAIR_BITS // 8])
    ends = (np.append(starts, len(pairs)) * (PAIR_BITS // 8)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpack_pairs(packed: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(packed.drop_null().to_pylist()), np.uint8).reshape(-1, PAIR_BITS // 8)
    pairs = np.zeros((len(data), 8), np.uint8)
    pairs[:, : PAIR_BITS // 8] = data
    return pairs.view(np.uint64).ravel()


class PairCounts(NamedTuple):
    """How often words followed others; a group is all words of one class after one word."""

    pairs: np.ndarray  #: sorted, so that groups stand together
    n: np.ndarray
    group_n: np.ndarray  #: tokens in the group of each pair
    group_words: np.ndarray  #: distinct words in the group of each pair

    @staticmethod
    def of(pairs: np.ndarray) -> PairCounts:
        pairs, n = np.unique(pairs, return_counts=True)
        starts = np.flatnonzero(np.diff(pairs >> WORD_BITS, prepend=np.uint64(1 << 63)))
        words = np.diff(starts, append=len(pairs))
        return PairCounts(pairs, n, np.repeat(np.add.reduceat(n, starts) if len(n) else n, words), np.repeat(words, words))

    def chance(self, pairs: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Probability of each word in its class after the word before it."""
        alone = share[pairs & np.uint64((1 << WORD_BITS) - 1)]
        if not len(self.pairs):
            return alone
        place = np.searchsorted(self.pairs, pairs)
        after = np.minimum(place, len(self.pairs) - 1)
        seen = self.pairs[after] == pairs
        # a group that exists has a pair on one side of the place at least
        near = np.where(self.pairs[after] >> WORD_BITS == pairs >> WORD_BITS, after, np.maximum(place - 1, 0))
        n = np.where(seen, self.n[after] - DISCOUNT, 0)
        found = (n + DISCOUNT * self.group_words[near] * alone) / self.group_n[near]
        return np.where(self.pairs[near] >> WORD_BITS == pairs >> WORD_BITS, found, alone)


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of each class for each token."""
    chance = weights[features[0]]
    for row in features[1:]:
        chance += weights[row]
    np.exp(chance, out=chance)  # the weights stay small enough for this
    chance /= chance.sum(axis=1, keepdims=True)
    return chance


def _train_step(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One step of gradient descent, with steps that shrink for weights that have moved much."""
    error = -_softmax(weights, features)
    error[np.arange(len(classes)), classes] += 1
    gradient = np.zeros_like(weights)
    for row in features:
        order = np.argsort(row, kind="stable")
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        gradient[row[order[starts]]] += np.add.reduceat(error[order], starts, axis=0)
    squares += gradient**2
    weights += RATE * gradient / np.sqrt(squares + 1)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (its hash), ``ending`` and ``n`` for every token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            tokens = read_tokens(text_bytes(batch.column("text")))
            found, at, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"token": found.view(np.int64), "ending": tokens.ending[at].astype(np.int32), "n": n})

    return texts.select("text").mapInArrow(count, "token long, ending int, n long").groupBy("token").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, as many as fit into ``FREQUENT`` with all words of a similar count."""
    level = F.floor(F.log(F.col("n")) * 32)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).toPandas()
    fitting = sizes["level"][sizes["n"].cumsum() <= FREQUENT]
    return counts.where(level >= int(fitting.min())) if len(fitting) else counts.limit(0)


def make_vocabulary(counts: DataFrame) -> Vocabulary:
    top = most_frequent(counts).toPandas().sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
    own = np.where(np.arange(len(top)) < OWN_CLASS, np.arange(len(top)), -1)
    totals = counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n"), F.count("*").alias("words")).toPandas()
    size = np.ones(CLASSES)  # one for a word that was never seen
    size[totals["ending"]] += totals["n"]
    np.subtract.at(size, top["ending"][own >= 0], top["n"][own >= 0] + 1)
    size[own[own >= 0]] = top["n"][own >= 0] + 1
    hashes, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    classes, rare = np.where(own >= 0, own, top["ending"].to_numpy(np.int64)), size.copy()
    np.subtract.at(rare, classes[own < 0], n[own < 0] + 1)
    order = np.argsort(hashes)
    share = np.concatenate([((n + 1) / size[classes])[order], rare / size])
    rows = min(MOST_ROWS, max(LEAST_ROWS, int(2 * totals["words"].sum() ** 0.5)))
    return Vocabulary(hashes[order], n[order], own[order], np.log10(size), np.log10(rare), share, rows)


def train_weights(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Learn the class weights from all texts, a third of them in each round."""
    context = texts.sparkSession.sparkContext
    weights = np.zeros((vocabulary.rows, CLASSES), np.float32)
    words = context.broadcast(vocabulary)
    for turn in range(ROUNDS):
        start = context.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, squares = start.value.copy(), np.zeros_like(start.value)
            for batch in text_chunks(batches, "text"):
                tokens = read_tokens(text_bytes(batch.column("text")))
                classes, place = words.value.look_up(tokens)
                features = words.value.features(tokens, place)
                for at in range(0, len(classes), STEP_TOKENS):
                    _train_step(own, squares, features[:, at : at + STEP_TOKENS], classes[at : at + STEP_TOKENS])
            moved = np.flatnonzero(squares)
            yield pa.RecordBatch.from_pydict({"cell": moved.astype(np.int32), "value": own.ravel()[moved]})

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        mean = part.mapInArrow(train, "cell int, value float").groupBy("cell").agg(F.avg("value").alias("value")).toPandas()
        weights = weights.copy()
        weights.ravel()[mean["cell"]] = mean["value"]
    return weights


def seen_pairs(texts: DataFrame, vocabulary: Broadcast[Vocabulary], parts: int) -> DataFrame:
    """``part, pairs``: every token of all texts with the word before it; the most frequent words need no such pairs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            tokens = read_tokens(text_bytes(batch.column("text")))
            classes, place = vocabulary.value.look_up(tokens)
            pairs = np.sort(vocabulary.value.pairs(tokens, classes, place, parts)[classes >= OWN_CLASS])
            part, starts = np.unique(pairs >> PAIR_BITS, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pack_pairs(pairs, starts)], ["part", "pairs"])

    return texts.select("text").mapInArrow(find, "part int, pairs binary")


def add_pair_chances(asked: DataFrame, seen: DataFrame, vocabulary: Broadcast[Vocabulary], parts: int) -> DataFrame:
    """Look up the pairs of ``asked`` among those of ``seen``, each part in one task.

    ``asked`` has ``part, chunk, pairs, row, size, docs``: for some texts (a chunk) one
    row with the texts' own columns, ``docs``, and for each part one with ``pairs``, of
    which ``size`` stand in each ``row`` of the chunk.  Returns the columns of ``docs``,
    with the log10 probabilities of their pairs added to ``chance``.
    """
    texts = asked.schema["docs"].dataType

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = [np.zeros(0, np.uint64)], None
        for batch in text_chunks(batches, "pairs", size=4 * CHUNK_BYTES):
            is_seen = pc.is_null(batch.column("chunk"))
            known.append(unpack_pairs(batch.column("pairs").filter(is_seen)))
            batch = batch.filter(pc.invert(is_seen))
            if not batch.num_rows:
                continue
            if counts is None:  # pairs that were seen come first
                counts = PairCounts.of(np.concatenate(known))
            size, rows = batch.column("size").flatten().to_numpy(), batch.column("row")
            chance = np.log10(counts.chance(unpack_pairs(batch.column("pairs")), vocabulary.value.share))
            sums = np.add.reduceat(chance, np.cumsum(size) - size) if len(size) else chance
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).astype(np.int32)
            sums = pa.ListArray.from_arrays(ends, pa.array(sums.astype(np.float32)))
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), rows, sums, batch.column("docs")], ["chunk", "row", "sum", "docs"])

    def add(chunk: pa.Table) -> pa.Table:
        docs = chunk["docs"].combine_chunks().flatten()
        row, sums = (chunk[name].combine_chunks().flatten().to_numpy() for name in ("row", "sum"))
        columns = dict(zip(docs.type.names, docs.flatten()))
        columns["chance"] = pa.array(columns["chance"].to_numpy() + np.bincount(row, sums, len(docs)))
        return pa.table(columns)

    both = seen.unionByName(asked, allowMissingColumns=True).repartitionById(parts, "part").sortWithinPartitions("chunk")
    found = both.mapInArrow(look_up, f"chunk long, row array<int>, sum array<float>, docs {texts.simpleString()}")
    return found.groupBy("chunk").applyInArrow(add, texts.elementType)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``.

    Returns for each row of ``docs``: ``id_col``, ``n_tokens`` (words and one end),
    ``n_known`` (of them in the training corpus), ``train_tokens``, ``base_score``
    (log10 probability by smoothed counts alone) and ``score`` (by the model).

    * A-Z count as a-z; words are split at blanks.  A null or empty text is an end only.
    * A word that was never seen counts as the one unseen word of its class.
    * Without training texts every token has the same base score, 0.
    """
    shared_root(docs.sparkSession)
    training = training.select(F.col(text_col).alias("text"))
    counts = count_tokens(training).checkpoint()
    vocabulary = make_vocabulary(counts)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).head()
    context = docs.sparkSession.sparkContext
    words, weights = context.broadcast(vocabulary), context.broadcast(train_weights(training, vocabulary))
    parts = max(LEAST_PARTS, -(-total["n"] // PART_TOKENS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chunk = words.value, TaskContext.get().partitionId() << 32
        for batch in text_chunks(batches, "text"):
            tokens = read_tokens(text_bytes(batch.column("text")))
            classes, place = vocabulary.look_up(tokens)
            features = vocabulary.features(tokens, place)
            chance = np.empty(len(classes))
            for at in range(0, len(classes), 8192):
                part = slice(at, at + 8192)
                chance[part] = _softmax(weights.value, features[:, part])[np.arange(len(classes[part])), classes[part]]
            chance = np.log10(chance) - np.where(place < 0, vocabulary.log_rare[classes], 0)
            counted = np.where(place >= 0, np.log10(vocabulary.counts[place] + 1.0) if len(vocabulary.counts) else 0.0, 0.0)
            rare = np.flatnonzero(place < 0)
            sums = [np.add.reduceat(x, tokens.first[:-1]) for x in (chance, counted, (place >= 0).astype(np.int64))]
            ends = np.searchsorted(rare, tokens.first).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.hashes[rare].view(np.int64)))
            docs = pa.StructArray.from_arrays([batch.column("id"), pa.array(np.diff(tokens.first)), *map(pa.array, sums), rare], names)
            docs = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)

            inside = np.flatnonzero(classes >= OWN_CLASS)
            pairs = vocabulary.pairs(tokens, classes, place, parts)[inside]
            order = np.argsort((pairs >> PAIR_BITS).astype(np.uint16), kind="stable")
            pairs, row = pairs[order], np.repeat(np.arange(batch.num_rows), np.diff(tokens.first))[inside[order]]
            part, starts = np.unique(pairs >> PAIR_BITS, return_index=True)
            runs = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(pairs >> PAIR_BITS, prepend=np.uint64(0)).astype(np.int64))
            ends = np.searchsorted(runs, np.append(starts, len(pairs))).astype(np.int32)
            row, size = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (row[runs], np.diff(runs, append=len(pairs))))
            same = pa.array(np.full(len(part), chunk))
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), same, pack_pairs(pairs, starts), row, size, pa.nulls(len(part), docs.type)], columns)
            own_part = pa.array([chunk % parts], pa.int32())
            yield pa.RecordBatch.from_arrays([own_part, pa.array([chunk]), *(pa.nulls(1, t) for t in (pa.binary(), row.type, size.type)), docs], columns)
            chunk += 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names, columns = ["id", "n_tokens", "chance", "counted", "known", "rare"], ["part", "chunk", "pairs", "row", "size", "docs"]
    texts = f"array<struct<id: {kind}, n_tokens: long, chance: double, counted: double, known: long, rare: array<long>>>"
    asked = rows.mapInArrow(score, f"part int, chunk long, pairs binary, row array<int>, size array<int>, docs {texts}")
    scored = add_pair_chances(asked, seen_pairs(training, words, parts), words, parts)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"), F.count("*").alias("rare_known"))
    rare_counted = F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("counted") + rare_counted - F.col("n_tokens") * F.log10(F.lit(float(total["n"] + total["words"] + 1)))).alias("base_score"),
        (F.col("chance") + rare_counted).alias("score"),
    )
