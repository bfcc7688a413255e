"""Exact search for the vectors with the largest inner products, by vector approximations.

Every vector gets an approximation of one byte per component: the cell of its
own even grid that holds the component. Blocks of queries scan blocks of
approximations, which bound each inner product from both sides; pairs that
cannot reach a query's result are dropped there. The exact vectors of the
others are then read in the order of their bounds: first as many as are wanted,
after that only those whose bound still reaches the last of these.

Equal vectors have equal scores, so each is asked for once, and of its copies
only those with the smallest ids are candidates. A vector that makes up a third
of the table therefore costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

SCALE = 256
QUERIES, CANDIDATES = 512, 8192
#: Vectors whose squared length reaches this have inner products that may not fit into 64 bits.
LONGEST = 2.0**62


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: the distinct rows with each component x as floor(scale * x); unusable rows are left out."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x)) & (F.size("scaled") > 0) & (length < LONGEST)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled")).where(F.col("vec_id").isNotNull() & usable)
    return rows.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("vector")).distinct()


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of at most ``rows`` vectors of one length, with their components as a matrix."""
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths):
            same = batch.filter(pa.array(widths == width))
            for start in range(0, same.num_rows, rows):
                part = same.slice(start, rows)
                yield part, part.column("vector").flatten().to_numpy().reshape(-1, width)


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, vectors in _matrices(batches, QUERIES):
        yield pa.RecordBatch.from_pylist([{"queries": part.column("query").to_numpy().tobytes(), "asked": vectors.tobytes()}])


def _approximations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as cells 0 to 255 of a grid that starts at the smallest component and has the least whole step."""
    for part, vectors in _matrices(batches, CANDIDATES):
        low = vectors.min(axis=1)
        step = (vectors.max(axis=1) - low) // 256 + 1
        cells = ((vectors - low[:, None]) // step[:, None]).astype(np.uint8)
        ids = [part.column(c).to_numpy() for c in ("row", "vec_id")]
        yield pa.RecordBatch.from_pylist([{"grid": np.stack([*ids, low, step]).tobytes(), "cells": cells.tobytes()}])


def score_bounds(asked: np.ndarray, cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner product of every query with every approximated vector."""
    asked = asked.astype(np.float64)
    size = np.abs(asked).sum(axis=1)[:, None]
    half = (step - 1) / 2
    middle = (asked @ cells.T.astype(np.float64)) * step + asked.sum(axis=1)[:, None] * (low + half)
    most = size * (np.abs(low) + 256.0 * step)
    room = size * half + np.where(most < 2.0**51, 0, most * 2.0**-50 * asked.shape[1])
    return middle - room, middle + room


def _scan(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The pairs of each query that at least ``k`` better ones among those seen do not rule out."""
    best: dict[bytes, np.ndarray] = {}
    for batch in batches:
        for block, asked, grid, cells in zip(*(batch.column(c) for c in ("queries", "asked", "grid", "cells"))):
            block, queries = block.as_py(), np.frombuffer(block.as_py(), dtype=np.int64)
            rows, ids, low, step = np.frombuffer(grid.as_py(), dtype=np.int64).reshape(4, -1)
            asked = np.frombuffer(asked.as_py(), dtype=np.int64).reshape(len(queries), -1)
            cells = np.frombuffer(cells.as_py(), dtype=np.uint8).reshape(len(rows), -1)
            if asked.shape[1] != cells.shape[1]:
                continue
            lower, upper = score_bounds(asked, cells, low, step)
            known = best.get(block, np.full((len(queries), k), -np.inf))
            top = np.hstack([known, -np.partition(-lower, min(k, len(rows)) - 1, axis=1)[:, :k]])
            best[block] = known = -np.partition(-top, k - 1, axis=1)[:, :k]
            query, at = np.nonzero(upper >= known.min(axis=1)[:, None])
            # Of candidates that surely tie, those behind the first k by id are out.
            low_end, high_end = lower[query, at], upper[query, at]
            order = np.lexsort((ids[at], -low_end, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            last = order[place == k - 1]
            kth, kth_id = np.full(len(queries), -np.inf), np.full(len(queries), np.iinfo(np.int64).max)
            kth[query[last]], kth_id[query[last]] = low_end[last], ids[at[last]]
            open_ = (high_end > kth[query]) | ((high_end == kth[query]) & (ids[at] <= kth_id[query]))
            query, at = query[open_], at[open_]
            yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(rows[at]), pa.array(ids[at]), pa.array(high_end[open_])], ["query", "row", "vec_id", "bound"])


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``queries`` the ``k`` rows of ``vectors`` with the largest scores.

    Both tables have ``vec_id, embedding``. A score is the inner product of the
    vectors with each component x as floor(scale * x); equal scores rank by
    ``vec_id``. A row is no candidate for itself, and only vectors of the
    query's length are candidates. Rows equal in both columns count once. Left
    out are rows without an id, and vectors that are null or empty, hold a null or
    non-finite component, or have a scaled length of 2**31 or more. Other
    columns are ignored.
    """
    wanted = k + 1  # one of them may be the query itself
    first = Window.partitionBy("vector").orderBy("vec_id")
    candidates = whole_vectors(vectors, scale).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= wanted)
    candidates = stored(candidates.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector"), "candidates")
    queries = stored(whole_vectors(queries, scale).withColumnRenamed("vec_id", "query_id"), "queries")
    asked = stored(queries.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "asked")

    blocks = stored(asked.mapInArrow(_query_blocks, "queries binary, asked binary"), "query-blocks")
    cells = stored(candidates.mapInArrow(_approximations, "grid binary, cells binary"), "approximations")
    bounds = blocks.crossJoin(cells).mapInArrow(partial(_scan, k=wanted), "query long, row long, vec_id long, bound double")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "vec_id", "row")
    bounds = stored(bounds.withColumn("place", F.row_number().over(order)), "bounds")

    def read(pairs: DataFrame) -> DataFrame:
        products = F.zip_with("vector", "other", lambda x, y: x * y)
        exact = pairs.join(candidates.select("row", "vector"), "row").join(asked.withColumnRenamed("vector", "other"), "query")
        return exact.select("query", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda a, x: a + x).alias("score"), (F.col("vector") == F.col("other")).alias("same"))

    sure = stored(read(bounds.where(F.col("place") <= wanted)), "first-scores")
    least = sure.groupBy("query").agg(F.min("score").alias("least"))
    rest = read(bounds.where(F.col("place") > wanted).join(least, "query").where(F.col("bound") >= F.col("least")).select("query", "row", "vec_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = sure.unionByName(rest).withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= wanted)

    own = F.col("same") & (F.col("vec_id") == F.col("query_id"))
    answers = queries.join(asked, "vector").select("query_id", "query").join(found, "query").where(~own)
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
