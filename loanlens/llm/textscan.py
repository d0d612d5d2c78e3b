"""Vectorised scanning of text columns: words, word hashes and rolling n-gram hashes.

The functions work on one Arrow string array at a time, inside a Spark task.
All texts of the array lie in one UTF-8 byte buffer, so a scan is a handful of
numpy passes instead of a loop over words.  Words are maximal runs of
characters other than ``[\\x20\\x09-\\x0D]``; a null text has none.

Hashes are 64-bit polynomials in odd bases over random byte values, finished
with a multiply-xor mix.  They are the same in every task, session and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at once; bounds the working memory of a task.
SCAN_BYTES = 1_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03
_MASK = (1 << 64) - 1


def split_batch(batch: pa.RecordBatch, column: str, max_bytes: int = SCAN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts together hold about ``max_bytes``; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's start (one more entry than texts); nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, at least ``n`` of each."""
    size = 1 << max(12, int(n).bit_length())
    return _powers(base, size), _powers(pow(base, -1, _MASK + 1), size)


@lru_cache(maxsize=2)
def _byte_values(fold_ascii: bool) -> np.ndarray:
    values = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_ascii:
        values[65:91] = values[97:123]
    return values


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, by prefix sums."""
    power, inverse = _tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a batch of texts: byte spans, and each text's first word (one more entry than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_ascii: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_ascii`` treats A-Z as a-z."""
        return _spans(_byte_values(fold_ascii)[self.data], self.starts, self.ends, _BYTE_BASE)


def find_words(texts: pa.Array) -> Words:
    data, offsets = byte_buffer(texts)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_and(data != 32, (data - np.uint8(9)) > 4, out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def rolling_hashes(word_hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words within one text, and the index of each window's first word."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    at = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return _spans(word_hashes, at, at + width, _WORD_BASE), at


def owner_of(first: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that holds it, given each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
