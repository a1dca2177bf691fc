"""Text quality from supervised embeddings of words and character n-grams.

Every word and every run of a few bytes of a text is hashed to a row of an
embedding table.  A text is the mean of its rows, followed by a softmax over the
labels.  Both are learned together by stochastic gradient descent over labelled
texts.  Case and punctuation are kept, because they tell prose from junk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.llm.words import mix, powers, text_bytes, text_chunks

BUCKETS = 1 << 16
GRAM_BYTES = (3, 4)
#: Labelled texts that are learned from: those with the smallest hash of their id.
TRAINING_TEXTS = 6000
DIMENSIONS, EPOCHS, RATE = 8, 6, 0.5
_BASE = 0x9E3779B97F4A7C15


class Features(NamedTuple):
    bucket: np.ndarray  #: embedding row of each feature of each text, text after text
    count: np.ndarray  #: number of features of each text


def text_features(texts: list[bytes | None]) -> Features:
    """Hashed words (split at blanks) and n-grams of bytes; each text is set between two blanks."""
    joined = b"".join(b"\n%b\n" % (t or b"") for t in texts)
    data = np.frombuffer(joined, dtype=np.uint8).astype(np.uint64)
    ends = np.cumsum([len(t or b"") + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0))
    solid = (data > 32).astype(np.int8)
    edges = np.flatnonzero(np.diff(solid, prepend=0))
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)))])
    found = [mix((sums[end] - sums[start]) * powers(pow(_BASE, -1, 1 << 64), len(data))[start])]
    owners = [owner[start]]
    for n in GRAM_BYTES:
        gram = np.full(len(data) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            gram = gram * np.uint64(_BASE) + data[k : k + len(gram)]
        inside = owner[: len(gram)] == owner[n - 1 :]
        found.append(gram[inside] ^ (gram[inside] >> np.uint64(32)))
        owners.append(owner[: len(gram)][inside])
    whose = np.concatenate(owners)
    order = np.argsort(whose, kind="stable")
    bucket = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)
    return Features(bucket[order], np.bincount(whose, minlength=len(texts)))


class QualityModel(NamedTuple):
    """What scoring needs of the embeddings and the softmax over two labels.

    The score of a text depends on the mean of (embedding row x weights), so
    each row is reduced to that one number.
    """

    row_score: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        features = text_features(texts)
        starts = np.concatenate([[0], np.cumsum(features.count)[:-1]])
        filled = features.count > 0
        total = np.zeros(len(texts))
        total[filled] = np.add.reduceat(self.row_score[features.bucket], starts[filled]) if filled.any() else 0
        return 1 / (1 + np.exp(-(total / np.maximum(features.count, 1) + self.bias)))


def training_features(labelled: DataFrame) -> DataFrame:
    """``label`` and the distinct features of each text with their share of all its features, in thousandths."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            features = text_features(text_bytes(batch.column("text")))
            rows = [np.unique(x, return_counts=True) for x in np.split(features.bucket, np.cumsum(features.count)[:-1])]
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch.column("label"),
                    "bucket": pa.array([b.astype(np.uint16).tobytes() for b, _ in rows], pa.binary()),
                    "share": pa.array([(1000 * n / max(1, n.sum())).astype(np.float16).tobytes() for _, n in rows], pa.binary()),
                }
            )

    return labelled.mapInArrow(read, "label int, bucket binary, share binary")


def train_quality_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from labelled texts (label 0 or 1), from ``most`` of them at most.

    The texts are turned into features where they lie; the driver gets at most
    ``BUCKETS`` numbers for each and runs the gradient descent.  Rows without a
    label are left out.  Without any label all texts score 0.5.
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("at"))
    chosen = rows.where("label in (0, 1)")
    last = [r["at"] for r in chosen.select("at").orderBy("at").limit(most).tail(1)]
    chosen = chosen.where(F.col("at") <= last[0]) if last else chosen
    examples = [(r["label"], np.frombuffer(r["bucket"], np.uint16), np.frombuffer(r["share"], np.float16)) for r in training_features(chosen.orderBy("at").select("label", "text")).collect()]
    random = np.random.default_rng(1)
    rows_of = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = max(1, EPOCHS * len(examples))
    for epoch in range(EPOCHS):
        for k, at in enumerate(random.permutation(len(examples))):
            label, bucket, share = examples[at]
            share = share.astype(np.float32) / 1000
            rate = RATE * (1 - (epoch * len(examples) + k) / steps)
            mean = share @ rows_of[bucket]
            logits = weights @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            rows_of[bucket] -= rate * len(bucket) ** 0.5 * share[:, None] * (error @ weights)
            weights -= rate * np.outer(error, mean)
            bias -= rate * error
    difference = weights[1] - weights[0]
    return QualityModel(rows_of @ difference, float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Score every row: the row as struct ``doc``, and ``score`` from 0 to 1 (higher: label 1 is likelier).

    Only the text is used.  Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            scores = shared.value.score(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores)], ["doc", "score"])

    return whole.mapInArrow(score, f"doc {whole.schema['doc'].dataType.simpleString()}, score double")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
