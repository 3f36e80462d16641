"""Word and shingle hashes of whole Arrow text columns with numpy.

Words are the longest runs of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return, with ``A-Z`` lower-cased.  The
UTF-8 bytes of a column are hashed in place: no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SLICE_BYTES = 1 << 19
CHUNK = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER += np.uint64(0x51ED27)
BETWEEN_BLANKS = np.ones(256, dtype=bool)
BETWEEN_BLANKS[[32, *range(9, 14)]] = False
# Digits, letters and all characters beyond ASCII; punctuation ends a word.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int) -> np.ndarray:
    table = np.full(CHUNK + 1, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


POWERS, INVERSE_POWERS = _powers(_BASE), _powers(_BASE_INVERSE)


@dataclass
class Words:
    """Words of several texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_runs(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Cut a text column into runs ``(start, length)`` of about ``max_bytes``, at least one row each."""
    if not len(texts):
        return []
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return [(start, end - start) for start, end in zip(starts, starts[1:], strict=False)]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of bounded text, so that memory does not follow the batch size."""
    for start, length in text_runs(batch.column(column)):
        yield batch.slice(start, length)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = BETWEEN_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes of texts that start at ``offsets``.

    ``in_word`` tells for each byte whether it belongs to a word.
    """
    n = len(raw)
    inside = in_word[raw]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside
    ends[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes of every span, ``A-Z`` lower-cased, to 64 bits, a chunk of bytes at a time.

    Spans must not overlap and must stand in order.
    """
    at_start, at_end, inverse = (np.empty(len(start), np.uint64) for _ in range(3))
    sums = np.zeros(CHUNK + 1, np.uint64)
    total = 0
    for first in range(0, len(raw), CHUNK):
        part = raw[first : first + CHUNK]
        np.cumsum(_LOWER[part] * POWERS[: len(part)], out=sums[1 : len(part) + 1])
        power, back = (np.uint64(pow(base, first, 1 << 64)) for base in (_BASE, _BASE_INVERSE))
        here = sums * power + np.uint64(total)
        a, b = np.searchsorted(start, [first, first + len(part)])
        at_start[a:b] = here[start[a:b] - first]
        inverse[a:b] = INVERSE_POWERS[start[a:b] - first] * back
        a, b = np.searchsorted(end, [first + 1, first + len(part) + 1])
        at_end[a:b] = here[end[a:b] - first]
        total = int(here[len(part)])
    return mix((at_end - at_start) * inverse + (end - start).astype(np.uint64))


def word_hashes(texts: pa.Array, in_word: np.ndarray = BETWEEN_BLANKS) -> Words:
    """Hash every word of every text to 64 bits."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    start, end = word_spans(raw, offsets, in_word)
    return Words(span_hashes(raw, start, end), np.searchsorted(start, offsets))


def shingle_hashes(words: Words, size: int = 5) -> Words:
    """Hash every run of ``size`` words; a shorter text with words gives one shingle of them all."""
    n_words = np.diff(words.first)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], n)
    last = np.repeat(words.first[1:], n)
    total = np.repeat(np.minimum(n_words, size), n).astype(np.uint64)
    for k in range(size):
        at = start + k
        word = np.where(at < last, words.hashes[np.minimum(at, len(words.hashes) - 1)], np.uint64(0)) if len(at) else total
        total = mix(total * np.uint64(_BASE) + word)
    return Words(total, first)


def hash_sets(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Size and bytes of each text's set of shingles, as sorted 64-bit hashes."""
    shingles = shingle_hashes(word_hashes(texts))
    text = shingles.text_of
    order = np.lexsort((shingles.hashes, text))
    hashes, text = shingles.hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, offsets = hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32) * 8), pa.py_buffer(np.ascontiguousarray(hashes, "<u8"))]
    return np.diff(offsets), pa.Array.from_buffers(pa.binary(), len(texts), buffers)


@F.arrow_udf(LongType())
def common_hashes(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many values two sets share, each given as the bytes of distinct 64-bit hashes."""
    out = [np.empty(0, np.int64)]
    for start, length in text_runs(left, 4 * SLICE_BYTES):
        both = []
        for side in (left.slice(start, length), right.slice(start, length)):
            offsets = np.frombuffer(side.buffers()[1], np.int32)[side.offset : side.offset + length + 1]
            hashes = np.frombuffer(side.buffers()[2], "<u8", count=(offsets[-1] - offsets[0]) // 8, offset=offsets[0])
            row = np.repeat(np.arange(length), np.diff(offsets) // 8)
            both.append((mix(hashes + row.astype(np.uint64) * np.uint64(_BASE)), row))
        (a, row), (b, _) = both
        out.append(np.bincount(row[np.isin(a, b)], minlength=length))
    return pa.array(np.concatenate(out))
