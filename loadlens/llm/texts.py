"""Word and n-gram hashes of whole texts, computed on Arrow buffers inside tasks.

A batch's texts lie in one byte buffer. Its words are found and hashed by a few array passes, so
no Python object is made per word. Long batches are cut between texts, which bounds the memory a
task needs to about a hundred bytes per byte of the longest text or ``SLICE_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Byte classes. Bytes over 0x7F belong to characters outside ASCII, which are all parts of words.
NOT_BLANK = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[_LOWER]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words:
    """The words of several texts: ``hashes`` (A-Z lower-cased), byte ``starts`` and ``ends``.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``, end exclusive.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = is_word[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        powers, inverse = _powers(max(SLICE_BYTES.bit_length(), int(len(data) + 1).bit_length()))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; the caller leaves out runs over text borders."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * _STEP + hashes[k : k + size]
    return mix(out + np.uint64(n))


def text_array(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset strings, nulls as empty texts."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut ``texts`` (from text_array) into runs of at most ``most`` bytes, or one longer text.

    Yields first row, last row (exclusive), the bytes, and the texts' offsets in them.
    """
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``SLICE_BYTES`` of ``text``, or one longer text.

    Spark and its Python workers each hold a whole batch, and keep the memory that the largest one took.
    """
    for batch in batches:
        if not batch.num_rows:
            yield batch
        for row, end, _, _ in text_slices(text_array(batch.column("text"))):
            yield batch.slice(row, end - row)


def word_slices(column: pa.Array, is_word: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """First row, last row (exclusive) and words of each slice of a text column."""
    for row, end, data, offsets in text_slices(text_array(column)):
        yield row, end, Words(data, offsets, is_word)
