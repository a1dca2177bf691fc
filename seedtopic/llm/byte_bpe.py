"""Byte-level BPE encoding and decoding with the tokenizers library.

The vocabulary is a file of ranks: one line for each token with its bytes in
Base64 and its rank, which is also its id.  The library works on characters, so
each byte is written as one printable character; decoding turns tokens back into
bytes, which also restores characters whose bytes were split between tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic.llm.words import text_chunks

#: Splits a text into pieces; no token reaches over the end of a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file: a path with a scheme is read by Spark, any other from the caller's disk."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head()["content"])
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes, pattern: str):
    """The library's tokenizer for a rank file.

    Any two neighbours whose bytes together are a token may merge, the lowest
    rank first, so every way to cut a token in two becomes a merge rule.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    ranks = parse_ranks(content)
    named = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (named[token[:cut]], named[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in named and token[cut:] in named
    ]
    tokenizer = Tokenizer(models.BPE({named[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, text_col: str = "text", offsets: bool = False
) -> DataFrame:
    """Encode the text of every row.

    Returns the row as struct ``doc`` and ``ids``; with ``offsets`` also
    ``starts``, the character at which each token starts (a character that is
    split between tokens is the start of each of them).

    * A null or empty text has no tokens.  Texts of any length are encoded whole.
    * No token is special: text that looks like a control token is ordinary text.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))

    def lists(values: list[list[int]]) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)])
        flat = np.fromiter(chain.from_iterable(values), np.int32, count=ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value, pattern)
        run = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
        for batch in text_chunks(batches, "text"):
            found = run([t or "" for t in batch.column("text").to_pylist()], add_special_tokens=False)
            columns = [batch.column("doc"), lists([x.ids for x in found])]
            if offsets:
                columns.append(lists([[start for start, _ in x.offsets] for x in found]))
            yield pa.RecordBatch.from_arrays(columns, ["doc", "ids", "starts"][: len(columns)])

    schema = f"doc {whole.schema['doc'].dataType.simpleString()}, ids array<int>" + ", starts array<int>" * offsets
    return whole.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Replace ``ids_col`` by ``decoded``: the bytes that its tokens stand for.

    The bytes are a valid text if the ids are those of a whole text.  No ids, or null, give no bytes.
    """
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    others = [c for c in encoded.columns if c != ids_col]
    schema = encoded.select(*others).schema.add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in parse_ranks(ranks.value).items()}
        tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        for batch in batches:
            ids = batch.column(ids_col)
            taken = tokens.take(ids.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int32) if len(taken) else np.zeros(1, np.int32)
            ends = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, "decoded"])

    return encoded.mapInArrow(decode, schema)
