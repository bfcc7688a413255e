"""Quality rules: word and line repetition, and bands of compressibility.

Natural text compresses by a factor that depends on its length. Text far below
that band repeats itself, text far above it is noise such as encoded data. Whole
documents and their fixed chunks are compressed with zstandard and held against
limits for their length. Data written in few symbols, such as hex dumps, takes no
more room than prose; it is told by its digits, and by compressing no further
than the frequencies of its bytes alone allow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.words import SPACE, Words, split_words, text_slices, window_hashes

#: Bytes of text from which a band holds, and the least and largest compressed share of the text in it.
#: Of clean prose, 999 stretches in 1000 stay below 0.88, 0.77, 0.68, 0.63, 0.57, 0.54 and 0.44 at these lengths; line-wrapped base64 stays above 0.75.
BANDS = (
    (0, 0.0, 9.0), (256, 0.30, 0.90), (512, 0.30, 0.83), (1024, 0.25, 0.77), (2048, 0.25, 0.72), (4096, 0.22, 0.70), (8192, 0.22, 0.68), (32768, 0.15, 0.65),
)
#: Bytes of text from which a limit holds, and the compressed size, as a share of the entropy of single bytes, from which text with digits is encoded data.
ENCODED = ((0, 9.0), (1024, 1.04), (2048, 1.0), (4096, 0.98))
#: The share of digits that encoded data exceeds.
DIGITS = 0.1
CHUNK = 4096
#: The share of a document's chunks that may lie outside the band before the document goes.
BAD_CHUNKS = 0.25

SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1


def _sum_by_doc(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _again(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (doc, value) rows are equal to an earlier row, and which occur more than once."""
    order = np.lexsort((value, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, several = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    later[order[1:]] = same
    several[order[1:]] |= same
    several[order[:-1]] |= same
    return later, several


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, counted by document."""
    data, offsets = words.data, words.text_offsets
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    later, _ = _again(doc, words.hash_ranges(starts, ends))
    return np.bincount(doc[later], minlength=len(offsets) - 1)


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words under a window of ``size`` words that occurs more than once in their document, counted by document."""
    starts, doc = words.windows(size)
    _, several = _again(doc, window_hashes(words.hashes(), starts, size))
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, starts[several], 1)
    np.add.at(change, starts[several] + size, -1)
    return _sum_by_doc(np.cumsum(change)[:-1] > 0, words.first)


def _encoded(piece: memoryview, share: float) -> bool:
    """Whether a text that compresses to ``share`` has many digits and no more order than its single bytes have."""
    limit = next(limit for least, limit in reversed(ENCODED) if len(piece) >= least)
    counts = np.bincount(np.frombuffer(piece, dtype=np.uint8), minlength=256)
    if counts[48:58].sum() <= DIGITS * len(piece):
        return False
    part = counts[counts > 0] / len(piece)
    return share >= limit * -(part * np.log2(part)).sum() / 8


def _measure(batches: Iterator[pa.RecordBatch], bands: Sequence[tuple[int, float, float]], chunk: int) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    least = np.array([b[0] for b in bands])

    def outside(piece: memoryview) -> tuple[float, bool]:
        share = len(packer.compress(piece)) / max(len(piece), 1)
        _, low, high = bands[int(np.searchsorted(least, len(piece), side="right")) - 1]
        return share, not low <= share <= high or _encoded(piece, share)

    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            data, offsets = words.data, words.text_offsets
            points = ((data & 0xC0) != 0x80) & ~SPACE[data]
            view, shares, kept = memoryview(data), [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                share, bad = outside(view[start:end])
                # The last chunk ends with the text, so it may overlap the one before.
                chunks = [*range(start, end - chunk, chunk), end - chunk] if end - start > chunk else ()
                bad = bad or sum(outside(view[at : at + chunk])[1] for at in chunks) > BAD_CHUNKS * len(chunks)
                shares.append(share)
                kept.append(not bad)
            counts = [words.counts(), _sum_by_doc(points, offsets), _sum_by_doc(SYMBOLS[data], offsets), _repeated_lines(words), _repeated_words(words)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(shares), pa.array(kept), *part.columns[2:]],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "compressed_share", "in_band", *part.schema.names[2:]],
            )


def quality_rules(docs: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS, chunk: int = CHUNK, whole: bool = False) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, compressed_share``.

    One row for every row of ``docs`` (``doc_id, text``). A document fails the
    base rules if it has fewer than 50 words, or if more than half of them lie in
    three-word runs that the document has more than once. It is kept if it passes
    them and, as a whole and by chunk, its compressed share is inside the band for
    its length and it is not encoded data. A null text has no words and fails. Repeated rows are judged each
    for itself. Other columns are ignored; with ``whole`` the struct ``row`` has
    all columns of ``docs``.
    """
    kind = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, compressed_share double, in_band boolean"
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row)
    kind = StructType([*StructType.fromDDL(kind), *texts.schema[2:]])
    measured = texts.mapInArrow(partial(_measure, bands=tuple(bands), chunk=chunk), kind)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "compressed_share", *measured.columns[8:],
    )
