"""Text quality by the votes of the nearest labelled documents.

Each text becomes a vector of how its characters, words and repetitions are
made up, reduced to a few latent dimensions. The vectors of a bounded sample of
labelled texts go to every task; there the cosines of all documents with all of
them are computed in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words, text_slices, window_hashes

SHAPES, WORDS = 1024, 1024
REPEATS = 3
DIMENSIONS = 48
SAMPLE = 6000
NEIGHBOURS = 25
SHARPNESS = 20.0
NEUTRAL = 0.5

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 65, 97, 48, 97


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text, of length 1: square roots of the shares of character shapes, words and repetitions; 0 without words."""
    words, n = split_words(texts), len(texts)
    shape = _SHAPE[words.data]
    code = ((shape[:-2] * np.uint32(65537) + shape[1:-1] * np.uint32(257) + shape[2:]) * np.uint32(2654435761) >> np.uint32(22)) if len(shape) > 2 else shape[:0]
    inner = np.clip(np.diff(words.text_offsets) - 2, 0, None)
    doc = np.repeat(np.arange(n), inner)
    places = words.text_offsets[:-1][doc] + np.arange(len(doc)) - (np.cumsum(inner) - inner)[doc]
    shapes = np.bincount(doc * SHAPES + code[places], minlength=n * SHAPES).reshape(n, SHAPES)

    hashes, owner = words.hashes(fold_case=True), words.doc_of_word()
    kinds = np.bincount(owner * WORDS + (hashes >> np.uint64(54)).astype(np.int64), minlength=n * WORDS).reshape(n, WORDS)
    repeats = np.zeros((n, 2 * REPEATS))
    for size in range(1, REPEATS + 1):
        starts, of = words.windows(size)
        values = window_hashes(hashes, starts, size)
        if size == 1:
            same = np.flatnonzero((values[1:] == values[:-1]) & (of[1:] == of[:-1]))
            again = np.bincount(of[same], minlength=n)
        else:
            order = np.lexsort((values, of))
            same = (values[order][1:] == values[order][:-1]) & (of[order][1:] == of[order][:-1])
            again = np.bincount(of[order[1:]][same], minlength=n)
        repeats[:, size - 1] = again
        repeats[:, REPEATS + size - 1] = np.bincount(of, minlength=n) - again
    blocks = [np.sqrt(b / np.maximum(b.sum(axis=1, keepdims=True), 1)) for b in (shapes, kinds, repeats)]
    joined = np.hstack([blocks[0], 0.5 * blocks[1], blocks[2]]).astype(np.float32)
    joined[words.counts() == 0] = 0
    return joined / np.maximum(np.linalg.norm(joined, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """The labelled vectors and the way from features to them; ``prior`` is the score of a text without words."""

    center: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, features: np.ndarray) -> np.ndarray:
        latent = (features - self.center) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                rows = text_features(some.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays([some.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])


def learn_quality(labelled: DataFrame, sample: int = SAMPLE, dimensions: int = DIMENSIONS) -> QualityModel:
    """Learn from ``labelled`` (``doc_id, text, label`` of 0 or 1).

    At most ``sample`` rows are used, the first in the order of a hash of their
    id, so that the model has the same size for every corpus. Rows with a null
    label or text are left out. Without any row nothing can be told apart, and
    the model gives every text the score ``NEUTRAL``.
    """
    rows = labelled.where("label is not null and text is not null").select(F.xxhash64("doc_id").alias("h"), F.col("label").cast("int").alias("label"), "doc_id", "text")
    chosen = rows.select("h", "doc_id", "label").orderBy("h", "doc_id", "label").limit(sample)
    last = chosen.agg(F.max("h")).first()[0]
    if last is None:
        nothing = np.zeros(0, dtype=np.float32)
        return QualityModel(nothing, nothing, nothing, nothing, NEUTRAL)
    table = rows.where(F.col("h") <= last).select("label", "text").mapInArrow(_features, "label int, features binary").toArrow()
    features = np.frombuffer(b"".join(table["features"].to_pylist()), dtype=np.float16).reshape(len(table), -1).astype(np.float32)
    labels = table["label"].to_numpy().astype(np.float32)
    center = features.mean(axis=0)
    spread = (features - center).T @ (features - center)
    _, axes = np.linalg.eigh(spread)
    model = QualityModel(center, axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros(0), labels, float(labels.mean()))
    return QualityModel(model.center, model.axes, model.project(features), labels, model.prior)


def _vote(batches: Iterator[pa.RecordBatch], model, neighbours: int) -> Iterator[pa.RecordBatch]:
    model = model.value
    k = min(neighbours, len(model.labels))
    for batch in batches:
        for part in text_slices(batch, "text"):
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                features = text_features(some.column("text"))
                near = model.project(features) @ model.vectors.T
                top = np.argpartition(near, -k, axis=1)[:, -k:]
                similar = np.take_along_axis(near, top, axis=1)
                weight = np.exp(SHARPNESS * (similar - similar.max(axis=1, keepdims=True)))
                score = (weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1)
                score = np.where(features.any(axis=1), score, model.prior)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(np.clip(score, 0, 1).astype(np.float64))], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: label 1 likelier), one row for every row of ``docs`` (``doc_id, text``).

    A text that is null or has no words gets the share of label 1 in the learned
    sample, and every text ``NEUTRAL`` if the model has learned from none. Repeated rows are scored each for itself, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not len(model.labels):
        return texts.select("doc_id", F.lit(model.prior).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(partial(_vote, model=shared, neighbours=neighbours), "doc_id long, score double")
