"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z.  Every byte of a character beyond ASCII is 0x80 or more, so runs of
bytes are runs of characters and no text has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; numpy needs up to 150 bytes for each of them.
CHUNK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0") : ord("9") + 1] = True
IN_WORD[ord("a") : ord("z") + 1] = True
IN_WORD[0x80:] = True

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    data: bytes  #: the lower-cased texts, a line break after each
    start: np.ndarray  #: first byte of each word in data
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: first word of each text, and the number of all words at the end
    hashes: np.ndarray  #: 64-bit hash of each word
    offset: np.ndarray  #: first byte of each text in data

    def of(self, text: int) -> slice:
        return slice(self.first[text], self.first[text + 1])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _hash_each(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word, wherever it stands; long texts are read in pieces to save memory."""
    out, done = np.empty(len(start), dtype=np.uint64), 0
    while done < len(start):
        base = start[done]
        stop = max(done + 1, int(np.searchsorted(end, base + 2 * CHUNK_BYTES, side="right")))
        size, first, after = end[stop - 1] - base, start[done:stop] - base, end[done:stop] - base
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * powers(BASE, size), out=sums[1:])
        out[done:stop] = (sums[after] - sums[first]) * powers(BASE_INVERSE, size)[first]
        done = stop
    return mix(out)


def split_words(texts: list[bytes | None], in_word: np.ndarray = IN_WORD) -> Words:
    """Find and hash the words of some texts; a null has none.  ``in_word`` tells for each byte if words hold it."""
    joined = b"\n".join(t or b"" for t in texts) + b"\n"
    data = LOWER[np.frombuffer(joined, dtype=np.uint8)]
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    offset = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    return Words(data.tobytes(), start, end, np.searchsorted(start, offset), _hash_each(data, start, end), offset[:-1])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[k : k + count]
    return mix(out)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, row_cost: int = 0, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of text, and one row at least.

    ``row_cost``: bytes that each row counts for besides its text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False) + row_cost, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()
