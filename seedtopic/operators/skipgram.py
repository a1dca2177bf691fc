"""Skip-gram word vectors trained in many tasks, with results that repeat.

MLlib's Word2Vec lets tasks of one executor write to the same vectors, so several
training partitions give other vectors in every run.  Here the text is dealt into
slices by content.  In each round every task trains its own copy of the vectors on
one slice, in a fixed order, and the changes are averaged by how often a task saw
a word.  Negative sampling predicts the words around each word; steps shrink
with what a vector has learned so far (Adagrad), so large and small texts need no other settings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedtopic.operators.corpus import explode_elements

#: Words and neighbours that change the vectors together.
PAIRS = 256
#: Words drawn for each group of pairs, and how much they count in all, as in 5 drawn words for each pair.
DRAWN, DRAWN_WEIGHT = 64, 5
#: Margins beyond this, either way, change no more than this one.
LEAST_MARGIN = np.float32(-8)
#: Words whose neighbours are listed at once.
LISTED_WORDS = 4096

#: Tasks that train at the same time: one for each so many tokens, and so many at least.
TASK_TOKENS, LEAST_TASKS = 250_000, 2
#: A task also has at least so many tokens for each word of the vocabulary, since it may send a change of every word.
TOKENS_PER_WORD = 20
#: Vectors whose changes are sent and averaged together.
BLOCK = 1024

ENCODED_SCHEMA = "words array<int>"
CHANGES_SCHEMA = "block int, word array<int>, n array<double>, change array<float>, learned array<float>"
CHANGES_COLUMNS = ["block", "word", "n", "change", "learned"]


def vocabulary(tokens: DataFrame, col: str, min_count: int) -> DataFrame:
    """``word, n`` of every token that occurs at least ``min_count`` times."""
    words = explode_elements(tokens, col, "word")
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Vectors:
    """Vectors of the words (first half of the rows) and of the words as neighbours (second half)."""

    def __init__(self, values: np.ndarray, learned: np.ndarray):
        self.values, self.learned = values, learned

    @staticmethod
    def new(n_words: int, dim: int, seed: int) -> Vectors:
        values = np.zeros((2 * n_words, dim), dtype=np.float32)
        values[:n_words] = (np.random.default_rng(seed).random((n_words, dim)) - 0.5) / dim
        return Vectors(values, np.zeros(2 * n_words, dtype=np.float32))

    def copy(self) -> Vectors:
        return Vectors(self.values.copy(), self.learned.copy())

    def change(self, rows: np.ndarray, values: np.ndarray, gradients: np.ndarray, step: float) -> None:
        """Move distinct ``rows``, which have these ``values``, along their gradients."""
        learned = self.learned[rows] + np.einsum("ij,ij->i", gradients, gradients) / np.float32(gradients.shape[1])
        self.learned[rows] = learned
        gradients *= (step / np.sqrt(learned + 1e-8))[:, None]
        gradients += values
        self.values[rows] = gradients


def neighbour_pairs(words: np.ndarray, sentence: np.ndarray, reach: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``some`` places with every word of its sentence at most ``reach`` away."""
    places, others = [], []
    for distance in range(1, int(reach.max()) + 1):
        for other in (some - distance, some + distance):
            inside = (other >= 0) & (other < len(words)) & (reach[some] >= distance)
            place, other = some[inside], other[inside]
            same = sentence[place] == sentence[other]
            places.append(place[same])
            others.append(other[same])
    place, other = np.concatenate(places), np.concatenate(others)
    order = np.argsort(place, kind="stable")
    return words[place[order]], words[other[order]]


def train_on(vectors: Vectors, sentences: list[np.ndarray], often: np.ndarray, window: int, step: float, draw: np.random.Generator) -> None:
    """Change ``vectors`` so that each word predicts its neighbours better than words drawn by ``often``.

    Pairs that change the vectors together share most of their words.  So each such group
    becomes one small matrix, which tells how often each word meets each neighbour.
    """
    n_words = len(often)
    words = np.concatenate(sentences)
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    reach = draw.integers(1, window + 1, len(words))
    for start in range(0, len(words), LISTED_WORDS):
        word, near = neighbour_pairs(words, sentence, reach, np.arange(start, min(start + LISTED_WORDS, len(words))))
        n_pairs, n_groups = len(word), -(-len(word) // PAIRS)
        drawn = np.searchsorted(often, draw.random(n_groups * DRAWN))
        group, drawing = np.arange(n_pairs) // PAIRS, np.arange(n_groups).repeat(DRAWN)
        keys = np.concatenate([2 * group * n_words + word, (2 * group + 1) * n_words + near, (2 * drawing + 1) * n_words + drawn])
        rows, place = np.unique(keys, return_inverse=True)
        # each group has its words first, then its neighbours and drawn words
        edges = np.searchsorted(rows, np.arange(2 * n_groups + 1) * n_words)
        rows %= 2 * n_words
        width = np.diff(edges)[1::2]
        cell = (place[:n_pairs] - edges[2 * group]) * width[group] + place[n_pairs : 2 * n_pairs] - edges[2 * group + 1]
        drawn_at = place[2 * n_pairs :] - edges[2 * drawing + 1]
        edges = edges.tolist()
        for k in range(n_groups):
            first, middle, last = edges[2 * k : 2 * k + 3]
            n, shape = middle - first, (middle - first, last - middle)
            met = np.bincount(cell[k * PAIRS : (k + 1) * PAIRS], minlength=shape[0] * shape[1]).reshape(shape).astype(np.float32)
            against = np.bincount(drawn_at[k * DRAWN : (k + 1) * DRAWN], minlength=shape[1]) * (DRAWN_WEIGHT / DRAWN)
            values = vectors.values.take(rows[first:last], axis=0)
            # becomes 1 / the probability that two words are neighbours
            inverse = values[:n] @ values[n:].T
            np.clip(inverse, LEAST_MARGIN, -LEAST_MARGIN, out=inverse)
            np.exp(-inverse, out=inverse)
            inverse += 1
            error = met.sum(axis=1)[:, None] * against.astype(np.float32)
            error += met
            error /= inverse
            np.subtract(met, error, out=error)
            gradients = np.empty_like(values)
            np.matmul(error, values[n:], out=gradients[:n])
            np.matmul(error.T, values[:n], out=gradients[n:])
            vectors.change(rows[first:last], values, gradients, step)


def changes_in_blocks(before: Vectors, after: Vectors, seen: np.ndarray) -> pa.RecordBatch:
    """What a task changed, one row for each block of vectors; ``seen``: how often it saw each word."""
    changed = np.flatnonzero(after.learned != before.learned)
    blocks, starts = np.unique(changed // BLOCK, return_index=True)
    ends = np.append(starts, len(changed)).astype(np.int32)
    width = after.values.shape[1]
    lists = [changed.astype(np.int32), np.tile(seen, 2)[changed] + 1.0, (after.values[changed] - before.values[changed]).ravel(), after.learned[changed] - before.learned[changed]]
    columns = [pa.ListArray.from_arrays(ends * (width if k == 2 else 1), values) for k, values in enumerate(lists)]
    return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), *columns], CHANGES_COLUMNS)


def average_changes(changes: pa.Table) -> pa.Table:
    """The changes of one block by all tasks as one row: averages by how often a task saw the word, and sums of ``learned``."""
    word, n, change, learned = (np.concatenate([c.flatten().to_numpy() for c in changes[name].chunks]) for name in CHANGES_COLUMNS[1:])
    words, place = np.unique(word, return_inverse=True)
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(len(words)))
    total = np.add.reduceat(n[order], starts)
    sums = np.add.reduceat((change.reshape(len(word), -1) * n[:, None])[order], starts, axis=0)
    values = [words, total, (sums / total[:, None]).ravel().astype(np.float32), np.add.reduceat(learned[order], starts)]
    return pa.table([changes["block"][:1].combine_chunks(), *(pa.array([v]) for v in values)], CHANGES_COLUMNS)


def dealt_sentences(tokens: DataFrame, col: str, words: list[str], slices: int) -> DataFrame:
    """Sentences as word numbers, dealt into ``slices`` by content: ``words, slice, times``.

    Unknown words are left out.  Equal sentences are counted, not sent one by one,
    and their repeats are spread over all slices.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(pa.array(words, pa.string()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0)
            numbers = pc.index_in(found.flatten(), value_set=shared.value)
            known = pc.is_valid(numbers).to_numpy(zero_copy_only=False)
            sums = np.concatenate([[0], np.cumsum(known)])
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(found), 0).to_numpy())])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(sums[ends].astype(np.int32), numbers.drop_null())], ["words"])

    encoded = tokens.select(col).mapInArrow(encode, ENCODED_SCHEMA).where(F.size("words") > 1)
    counted = encoded.groupBy("words").agg(F.count("*").alias("n"))
    first, copies = F.pmod(F.xxhash64("words"), F.lit(slices)), F.least(F.col("n"), F.lit(slices)).cast("int")
    counted = counted.select("words", "n", first.alias("first"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("k"))
    times = F.floor(F.col("n") / slices) + (F.col("k") < F.col("n") % slices).cast("int")
    return counted.select("words", F.pmod(F.col("first") + F.col("k"), F.lit(slices)).cast("int").alias("slice"), times.cast("int").alias("times"))


def training_tasks(n_tokens: int, n_words: int) -> int:
    """How many tasks train at the same time; all their changes together grow no faster than the text."""
    return max(LEAST_TASKS, -(-n_tokens // max(TASK_TOKENS, TOKENS_PER_WORD * n_words)))


def train_word_vectors(
    tokens: DataFrame, col: str, dim: int = 50, min_count: int = 5, window: int = 5, partitions: int | None = None, rounds: int = 4, step: float = 0.4, seed: int = 42
) -> DataFrame:
    """Learn a vector for every frequent word: ``word, vector array<float>``.

    Reads the text once: each of ``rounds`` rounds trains on another part of it in
    ``partitions`` tasks, whose number follows the size of the text if it isn't given.  A task
    needs some 50,000 tokens in a round to learn anything.  The same text and settings give the same vectors, apart
    from rounding, in whatever order the rows come.  As in MLlib, the vectors of the
    vocabulary are held by the driver and by each task; ``min_count`` bounds them.
    """
    spark = tokens.sparkSession
    known = vocabulary(tokens, col, min_count).orderBy(F.col("n").desc(), "word").toArrow()
    words = known["word"].to_pylist()
    vectors = Vectors.new(len(words), dim, seed)
    partitions = partitions or training_tasks(sum(known["n"].to_pylist()), len(words))
    often = np.cumsum(known["n"].to_numpy() ** 0.75)
    often /= often[-1] if len(words) else 1
    sentences = dealt_sentences(tokens, col, words, partitions * rounds).checkpoint()
    for number in range(rounds if words else 0):
        shared = spark.sparkContext.broadcast((vectors, often))
        part = sentences.where(F.floor(F.col("slice") / partitions) == number)
        part = part.repartitionById(partitions, F.col("slice") % partitions).sortWithinPartitions(F.xxhash64("words"), "words")

        def train(batches: Iterator[pa.RecordBatch], number: int = number, shared=shared) -> Iterator[pa.RecordBatch]:
            before, often = shared.value
            after, seen, draw = before.copy(), np.zeros(len(often)), None
            for batch in batches:
                rows = [np.array(s, dtype=np.int64) for s, n in zip(batch.column("words").to_pylist(), batch.column("times").to_pylist()) for _ in range(n)]
                if rows:
                    draw = draw or np.random.default_rng([seed, batch.column("slice")[0].as_py()])
                    seen += np.bincount(np.concatenate(rows), minlength=len(seen))
                    train_on(after, rows, often, window, step * (1 - number / rounds), draw)
            yield changes_in_blocks(before, after, seen)

        merged = part.mapInArrow(train, CHANGES_SCHEMA).groupBy("block").applyInArrow(average_changes, CHANGES_SCHEMA).toArrow()
        vectors = vectors.copy()
        for block in merged.to_batches():
            rows = block["word"].flatten().to_numpy()
            vectors.values[rows] += block["change"].flatten().to_numpy().reshape(-1, dim)
            vectors.learned[rows] += block["learned"].flatten().to_numpy()
        shared.destroy()
    values = vectors.values[: len(words)]
    # what all words have in common tells none of them apart
    values = values - values.mean(axis=0) if words else values
    lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * dim, pa.array(values.ravel(), pa.float32()))
    table = pa.table({"word": pa.array(words, pa.string()), "vector": lists})
    return spark.createDataFrame(table, "word string, vector array<float>")
