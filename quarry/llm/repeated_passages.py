"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. Comparing all windows of a corpus
would shuffle one row for each word, so a count-min prefilter comes first:

1. Equal texts are folded into one, kept by the smallest id.
2. Each window is represented by its anchor, the smallest of the shorter word
   runs inside it. Neighbouring windows mostly share it, and equal windows always
   do, so a document has few of them. A count-min sketch counts the texts that
   have each anchor: every partition adds them up in the counters of ``DEPTH``
   rows, and merging adds the counters of the partitions. The smallest counter of
   an anchor is its estimate. It can only be too large, so no repeated window is
   lost.
3. Only windows whose anchor is estimated to be in several texts are grouped
   exactly, by 128-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, split_words, text_slices, window_hashes
from quarry.session import stored

RUN = 16
#: Rows of the sketch, and the counters in each row for every anchor of the corpus.
DEPTH = 2
ROOM = 16


def _anchors(word_hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each window the smallest hash among its runs of words."""
    run = min(RUN, size)
    total = len(word_hashes) - run + 1
    lowest, width, want = window_hashes(word_hashes, np.arange(max(total, 0)), run), 1, size - run + 1
    while width * 2 <= want:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), width * 2
    if width < want:
        lowest = np.minimum(lowest[: len(lowest) - (want - width)], lowest[want - width :])
    return lowest[starts].view(np.int64)


def _first_in_doc(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Positions of the first of equal rows (doc, keys)."""
    order = np.lexsort((*keys, doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in (doc, *keys)], axis=0)
    return order[new]


def _find_anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each text that has a window."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            starts, doc = words.windows(size)
            if not len(starts):
                continue
            anchors = _anchors(words.hashes(), starts, size)
            change = np.ones(len(anchors), dtype=bool)
            change[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            anchors, doc = anchors[change], doc[change]
            first = _first_in_doc(doc, anchors)
            texts, begin = np.unique(doc[first], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(first)).astype(np.int32)), pa.array(anchors[first]))
            yield pa.RecordBatch.from_arrays([*(part.column(k).take(pa.array(texts)) for k in ("k1", "k2")), lists], ["k1", "k2", "anchors"])


def build_sketch(anchors: DataFrame, width: int) -> DataFrame:
    """Count-min counters ``row, cell, n`` of the ``anchor`` rows; a counter that is missing is 0."""
    cells = F.array(*(F.struct(F.lit(row).alias("row"), _cell(row, width).alias("cell")) for row in range(DEPTH)))
    return anchors.select(F.inline(cells)).groupBy("row", "cell").agg(F.count("*").alias("n"))


def _cell(row: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), "anchor"), F.lit(width))


def estimated_repeats(anchors: DataFrame, sketch: DataFrame, width: int) -> DataFrame:
    """The rows of ``anchors`` whose smallest counter is above one, with it as ``estimate``."""
    counters = sketch.where("n > 1")
    for row in range(DEPTH):
        own = counters.where(F.col("row") == row).select("cell", F.col("n").alias(f"n{row}"))
        anchors = anchors.withColumn("cell", _cell(row, width)).join(own, "cell").drop("cell")
    counts = [f"n{row}" for row in range(DEPTH)]
    return anchors.withColumn("estimate", F.least(*counts)).drop(*counts)


def _render(words: Words, raw: bytes, doc: int, keep: np.ndarray | None, digest: bool) -> str:
    """The kept words of one text: as the SHA-256 of the words with single spaces, or as text with its own white space."""
    first, last = words.first[doc], words.first[doc + 1]
    if digest:
        text = raw[words.text_offsets[doc] : words.text_offsets[doc + 1]].split()
        return hashlib.sha256(b" ".join(text if keep is None else [w for w, k in zip(text, keep) if k])).hexdigest()
    if keep is None:
        return raw[words.text_offsets[doc] : words.text_offsets[doc + 1]].decode()
    stops = np.append(words.starts[first + 1 : last], words.text_offsets[doc + 1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    return b"".join(raw[words.starts[first + a] : stops[b - 1]] for a, b in edges.reshape(-1, 2)).decode()


def _estimate(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    """Finish texts without a repeated anchor; keep the text of the others for the exact pass."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            raw, open_ = words.data.tobytes(), part.column("anchors").is_valid().to_numpy(zero_copy_only=False)
            done = [None if o else _render(words, raw, i, None, digest) for i, o in enumerate(open_)]
            text = pa.array([t if o else None for t, o in zip(part.column("text").to_pylist(), open_)], pa.string())
            columns = [part.column(c) for c in ("k1", "k2", "doc", "anchors")]
            yield pa.RecordBatch.from_arrays(
                [*columns, text, pa.array(words.counts().astype(np.int64)), pa.array(done, pa.string())],
                ["k1", "k2", "doc", "anchors", "text", "n_words", "kept"],
            )


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each text whose anchor is estimated as repeated."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            starts, doc = words.windows(size)
            if not len(starts):
                continue
            plain, other = words.hashes(0), words.hashes(1)
            anchors = _anchors(plain, starts, size)
            column = part.column("anchors")
            owner = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
            mark = np.uint64(0x9E3779B97F4A7C15)
            want = column.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * mark
            hit = np.isin(anchors.view(np.uint64) + doc.astype(np.uint64) * mark, want)
            starts, doc = starts[hit], doc[hit]
            w1, w2 = window_hashes(plain, starts, size, 0), window_hashes(other, starts, size, 1)
            first = _first_in_doc(doc, w1, w2)
            at = (starts - words.first[:-1][doc])[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(w1[first].view(np.int64)), pa.array(w2[first].view(np.int64)), pa.array(part.column("doc").to_numpy()[doc[first]]), pa.array(at)],
                ["w1", "w2", "doc", "at"],
            )


def _cut(batches: Iterator[pa.RecordBatch], size: int, digest: bool) -> Iterator[pa.RecordBatch]:
    """Drop the words under each window that equals one of those listed in ``at`` by its first place."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            raw, hashes, counts = words.data.tobytes(), (words.hashes(0), words.hashes(1)), words.counts()
            removed, kept = [], []
            for i, at in enumerate(part.column("at")):
                if not at.is_valid:
                    removed.append(0)
                    kept.append(_render(words, raw, i, None, digest))
                    continue
                starts = words.first[i] + np.arange(counts[i] - size + 1)
                gone = np.ones(len(starts), dtype=bool)
                for seed, h in enumerate(hashes):
                    own = window_hashes(h[words.first[i] : words.first[i + 1]], starts - words.first[i], size, seed)
                    gone &= np.isin(own, own[at.values.to_numpy()])
                change = np.zeros(counts[i] + 1, dtype=np.int64)
                change[: len(gone)] += gone
                change[size : size + len(gone)] -= gone
                keep = np.cumsum(change)[:-1] == 0
                removed.append(int((~keep).sum()))
                kept.append(_render(words, raw, i, keep, digest))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("k1", "k2", "doc", "n_words")), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["k1", "k2", "doc", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, size: int = 50, digest: bool = False, whole: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``, one row for every row of ``docs`` (``doc_id, text``).

    Each word under a window of ``size`` words that also starts in a document
    with a smaller id is removed. Windows are judged on the input, not on what
    is left. ``kept`` is the remaining text with its own white space, or with
    ``digest`` the SHA-256 of the remaining words joined by single spaces, for
    which no second copy of the corpus is written.

    A null text has no words and an empty ``kept``. A row whose id is null keeps
    all its words and removes none elsewhere. Rows that repeat an id are one
    document to each other: neither removes words of the other. Other columns
    are ignored; with ``whole`` the struct ``row`` has all columns of ``docs``
    but the text.
    """
    row = [F.struct(*(c for c in docs.columns if c != "text")).alias("row")] if whole else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *row)
    # Texts of rows without an id are kept apart, so that no other row's id decides about them.
    unnamed = F.col("doc_id").isNull()
    docs = docs.withColumns({"k1": F.xxhash64("text", unnamed), "k2": F.xxhash64(F.lit(1), "text", unnamed)})

    found = docs.where("doc_id is not null").select("k1", "k2", "text").mapInArrow(partial(_find_anchors, size=size), "k1 long, k2 long, anchors array<long>")
    found = stored(found.groupBy("k1", "k2").agg(F.any_value("anchors").alias("anchors")), "anchors")
    width = ROOM * (found.agg(F.sum(F.size("anchors"))).first()[0] or 1)
    anchors = found.select("k1", "k2", F.explode("anchors").alias("anchor"))
    repeats = estimated_repeats(anchors, stored(build_sketch(anchors, width), "sketch"), width)
    repeats = repeats.groupBy("k1", "k2").agg(F.collect_list("anchor").alias("anchors"))

    texts = docs.groupBy("k1", "k2").agg(F.min("doc_id").alias("doc"), F.any_value("text").alias("text"))
    kind = "k1 long, k2 long, doc long, anchors array<long>, text string, n_words long, kept string"
    judged = stored(texts.join(repeats, ["k1", "k2"], "left").mapInArrow(partial(_estimate, digest=digest), kind), "passages")

    unsure = judged.where("anchors is not null")
    windows = unsure.where("doc is not null").select("doc", "text", "anchors").mapInArrow(partial(_windows, size=size), "w1 long, w2 long, doc long, at int")
    repeated = windows.groupBy(F.col("w1").alias("r1"), F.col("w2").alias("r2")).agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    repeated = stored(repeated, "repeated")
    later = windows.join(repeated, (F.col("w1") == F.col("r1")) & (F.col("w2") == F.col("r2")) & (F.col("doc") > F.col("low")))
    places = later.groupBy(F.col("doc").alias("d")).agg(F.collect_list("at").alias("at"))
    cut = unsure.join(places, F.col("doc") == F.col("d"), "left").select("k1", "k2", "doc", "n_words", "text", "at")
    cut = cut.mapInArrow(partial(_cut, size=size, digest=digest), "k1 long, k2 long, doc long, n_words long, n_removed long, kept string")

    sure = judged.where("anchors is null").select("k1", "k2", "doc", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept")
    result = sure.union(cut)
    copy = (F.col("doc_id") > F.col("doc")) & (F.col("n_words") >= size)
    nothing = F.sha2(F.lit(""), 256) if digest else F.lit("")
    return docs.select("doc_id", "k1", "k2", *(["row"] if whole else [])).join(result, ["k1", "k2"]).select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, nothing).otherwise(F.col("kept")).alias("kept"),
        *(["row"] if whole else []),
    )
