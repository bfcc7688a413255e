"""Words and word windows of whole Arrow batches, as NumPy arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. Words and
runs of consecutive words get 64-bit hashes from running polynomial sums, so a
batch of documents is handled by a fixed number of array passes instead of a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(1000 + seed).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


#: Bytes of text handled at once; working arrays take about 60 times as much.
SLICE = 1 << 20


def _new_powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_kept_powers = lru_cache(maxsize=4)(_new_powers)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to size - 1, modulo 2**64; those for usual slices are kept."""
    return _kept_powers(base, SLICE + 2)[:size] if size <= SLICE + 2 else _new_powers(base, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _range_sums(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of ``values[start:end]`` for each range."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(pow(base, -1, 2**64), len(values) + 1)[starts])


@dataclass
class Words:
    """The words of some documents: byte ranges in ``data``, and where each document's words begin."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, seed: int = 0, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        return self.hash_ranges(self.starts, self.ends, seed, fold_case)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each range."""
        return _range_sums(_byte_values(seed, fold_case)[self.data], _BASES[seed], starts, ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``size`` words inside one document, and its document."""
        per_doc = np.maximum(self.counts() - size + 1, 0)
        doc = np.repeat(np.arange(len(per_doc)), per_doc)
        before = np.cumsum(per_doc) - per_doc
        return self.first[:-1][doc] + np.arange(len(doc)) - before[doc], doc


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each start."""
    return _range_sums(word_hashes, _BASES[seed], starts, starts + size)


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    data, offsets = raw[offsets[0] : offsets[-1]], offsets - offsets[0]
    gap = SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = edge.copy(), edge
    before[1:] |= gap
    after[:-1] |= gap
    inside = ~gap
    starts = np.flatnonzero(inside & before[:-1])
    ends = np.flatnonzero(inside & after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``max_bytes``, so that working arrays stay small; long texts stay whole."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingles(words: Words, size: int = 5, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each document as sorted hashes, and where each document's begin.

    A document of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    starts, doc = words.windows(size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    sizes = np.concatenate([np.full(len(starts), size), counts[short]])
    starts, doc = np.concatenate([starts, words.first[short]]), np.concatenate([doc, short])
    values = window_hashes(words.hashes(fold_case=fold_case), starts, sizes)
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))
