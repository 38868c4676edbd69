"""Words, shingles and their 64-bit hashes for whole batches of texts, computed with numpy.

A batch is one flat byte array with the offset of each text, as Arrow stores a
string column, so no Python object is made per word.  A word is a run of bytes
other than ASCII white space; every function works on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20
#: Texts handled at once.
CHUNK_TEXTS = 1 << 16
#: Words in a shingle.
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


class Texts(NamedTuple):
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a batch: word j is ``data[starts[j]:ends[j]]``; text i has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of a string or binary column without a copy; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[at[0]: at[-1]], at - at[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Arrow batches cut so that each holds about ``size`` bytes of text at most, or one longer text."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + CHUNK_TEXTS, len(texts))
            at = texts.offsets[first: last + 1]
            yield batch.slice(first, last - first), Texts(texts.data[at[0]: at[-1]], at - at[0])
            first = last


def lower_ascii(texts: Texts) -> Texts:
    """The texts with A-Z in lower case."""
    return Texts(_LOWER[texts.data], texts.offsets)


def split_words(texts: Texts, blank: np.ndarray = _SPACE) -> Words:
    """All words of all texts, in order: runs of bytes that ``blank`` does not mark."""
    ink = ~blank[texts.data]
    begins = np.concatenate((ink, [False]))
    begins[1:-1] &= ~ink[:-1]
    ends = np.concatenate(([False], ink))
    ends[1:-1] &= ~ink[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(ink))]
    begins[edges] = ink[edges]
    ends[edges] = ink[edges - 1]
    starts = np.flatnonzero(begins[:-1])
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, texts.offsets))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes wherever they lie."""
    size = 1 << max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_BASE, size)[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BACK, size)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` successive codes."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += codes[k: k + n] * _PLACE[k]
    return mix(out)


def shingles(word_codes: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles in order, and their offsets by text.

    A text with fewer words than ``width`` has one shingle, its whole sequence; one without words has none.
    """
    words = np.diff(offsets)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    at = np.concatenate(([0], np.cumsum(counts)))
    if not at[-1]:
        return np.zeros(0, np.uint64), at
    inside = np.arange(at[-1]) - np.repeat(at[:-1], counts) + np.repeat(offsets[:-1], counts)
    full = window_hashes(np.concatenate((word_codes, np.zeros(width, np.uint64))), width)
    out = full[inside]
    for i in np.flatnonzero((words > 0) & (words < width)):
        own = word_codes[offsets[i]: offsets[i + 1]]
        out[at[i]] = mix((own * _PLACE[: len(own)]).sum(keepdims=True) + _PLACE[len(own)])[0]
    return out, at


def distinct_by_text(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct codes in rising order, and their offsets.

    Codes are reduced to their upper 48 bits: the text's number takes the other
    16 bits of the sort key.  Two of a million codes meet with a chance of 0.2%.
    """
    n = len(offsets) - 1
    keys = codes >> np.uint64(16)
    keys |= np.repeat(np.arange(n, dtype=np.uint64), np.diff(offsets)) << np.uint64(48)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    at = np.searchsorted(keys, np.arange(n, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), np.append(at, len(keys))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; unsigned sums wrap around."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return total[offsets[1:]] - total[offsets[:-1]]
