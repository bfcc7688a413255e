"""Near-duplicate vectors by sorted passes over random projections.

In each pass the signs of random projections are joined to one 64-bit key, the
vectors are sorted by it, and each is compared with its next neighbours. Close
vectors share most signs, so in some pass they stand close together. Where
vectors are many or dense, others stand between them: rounds of passes with ever
wider neighbourhoods follow until nearly all of a sample of vectors would have met
a partner that just reaches the cosine. Pairs that reach the cosine link groups over all passes; afterwards the members of each
group are compared with each other in blocks, which finds the links that a
bounded neighbourhood left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components, in_blocks, local_components, whole_groups
from quarry.session import stored

PASSES = 16
NEIGHBOURS = 32
BLOCK = 1000
#: Sampled vectors, and the share of them that must have met their partner before the passes end.
PROBES = 500
RECALL = 0.99


def _unit(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(rows: np.ndarray, passes: int, turn: int) -> np.ndarray:
    """The sort key of every row in every pass of a round; directions depend on the round and the rows' length only."""
    bits = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
    directions = np.random.default_rng([17, rows.shape[1], turn]).standard_normal((rows.shape[1], 64 * passes))
    signs = (rows @ directions > 0).reshape(-1, passes, 64)
    return (signs * bits).sum(axis=2, dtype=np.uint64).view(np.int64)


def _partners(rows: np.ndarray, cosine: float) -> np.ndarray:
    """For each row a made vector at exactly that cosine, in the direction of another row so that it lies among the data."""
    other = np.roll(rows, 1, axis=0) + 1e-6 * np.random.default_rng(5).standard_normal(rows.shape)
    away = other - (other * rows).sum(axis=1, keepdims=True) * rows
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    return cosine * rows + np.sqrt(max(0.0, 1 - cosine**2)) * away


def _between(batches: Iterator[pa.RecordBatch], spans: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How many keys of each pass lie from the lower to the upper key of each probe."""
    totals = {width: np.zeros(low.shape, dtype=np.int64) for width, (_, low, _) in spans.items()}
    for batch in batches:
        turns, widths, keys = (batch.column(c).to_numpy() for c in ("turn", "width", "key"))
        for width, (_, low, high) in spans.items():
            for turn in range(low.shape[1]):
                some = np.sort(keys[(widths == width) & (turns == turn)])
                totals[width][:, turn] += np.searchsorted(some, high[:, turn], side="right") - np.searchsorted(some, low[:, turn])
    for width, (probe, low, _) in spans.items():
        turn = np.tile(np.arange(low.shape[1]), len(low))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(probe, low.shape[1])), pa.array(turn), pa.array(totals[width].ravel())], ["probe", "turn", "n"])


def _met(turns: DataFrame, probes: dict[int, tuple[np.ndarray, np.ndarray]], cosine: float, passes: int, window: int, turn: int) -> set[int]:
    """The probes that stand within the window of their partner in some pass of the round."""
    spans = {}
    for width, (probe, rows) in probes.items():
        a, b = _keys(rows, passes, turn), _keys(_partners(rows, cosine), passes, turn)
        spans[width] = probe, np.minimum(a, b), np.maximum(a, b)
    counts = turns.select("turn", "width", "key").mapInArrow(partial(_between, spans=spans), "probe long, turn long, n long")
    nearest = counts.groupBy("probe", "turn").agg(F.sum("n").alias("n")).groupBy("probe").agg(F.min("n").alias("n"))
    return {r.probe for r in nearest.where(F.col("n") <= window).collect()}


def _project(batches: Iterator[pa.RecordBatch], passes: int, turn: int) -> Iterator[pa.RecordBatch]:
    """The sort key of every vector in every pass."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            keys = _keys(_unit(part.column("vector"), width), passes, turn)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * passes), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("vec", "copies", "width", "vector")), keys], ["vec", "copies", "width", "vector", "keys"])


def _neighbours(batches: Iterator[pa.RecordBatch], cosine: float, window: int) -> Iterator[pa.RecordBatch]:
    """Compare each vector with the next ``window`` of its pass; report each linked one with the smallest id that it leads to."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        held = table.slice(max(0, len(table) - window))
        ids, order, widths = (table[c].to_numpy() for c in ("vec", "turn", "width"))
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            rows = _unit(table["vector"].take(pa.array(at)), width)
            left, right = [], []
            for step in range(1, min(window, len(at) - 1) + 1):
                close = np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= cosine
                found = np.flatnonzero(close & (order[at[:-step]] == order[at[step:]]))
                left.append(found)
                right.append(found + step)
            if not left:
                continue
            label = local_components(len(at), np.concatenate(left), np.concatenate(right))
            lowest = np.full(len(at), np.iinfo(np.int64).max)
            np.minimum.at(lowest, label, ids[at])
            moved = ids[at] != lowest[label]
            yield pa.RecordBatch.from_arrays([pa.array(ids[at][moved]), pa.array(lowest[label][moved])], ["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of each vector inside one part of its group, in rows as members and copies."""
    for group in whole_groups(batches, ["component", "low", "high"]):
        width = group["width"][0].as_py()
        ids, copies, block = (group[c].to_numpy() for c in ("vec", "copies", "block"))
        rows = _unit(group["vector"], width)
        near = rows @ rows.T >= cosine
        np.fill_diagonal(near, False)
        if group["low"][0].as_py() != group["high"][0].as_py():
            near &= block[:, None] != block[None, :]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], ["vec", "links"])


def _links(classes: DataFrame, cosine: float, passes: int, window: int) -> DataFrame:
    """Links ``a, b`` from rounds of passes, each with twice the window, until enough of the probes have met their partner."""
    sample = classes.select("vec", "width", "vector").orderBy(F.xxhash64("vec")).limit(PROBES).toArrow()
    widths, probes = sample["width"].to_numpy(), {}
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        probes[int(width)] = at, _unit(sample["vector"].take(pa.array(at)), int(width))
    total, met, rounds = classes.count(), set(), []
    kind, order = "vec long, copies long, width int, vector array<double>, keys array<long>", ["turn", "width", "key", "vec"]
    while True:
        turn = len(rounds)
        turns = classes.select("vec", "copies", "width", "vector").mapInArrow(partial(_project, passes=passes, turn=turn), kind)
        turns = stored(turns.select("vec", "width", "vector", F.posexplode("keys").alias("turn", "key")), "projections")
        ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
        rounds.append(ordered.mapInArrow(partial(_neighbours, cosine=cosine, window=window), "a long, b long"))
        if window >= total:
            break
        met |= _met(turns, probes, cosine, passes, window, turn)
        if len(met) >= RECALL * len(widths):
            break
        window *= 2
    return reduce(DataFrame.unionByName, rounds)


def near_vectors(vectors: DataFrame, cosine: float = 0.95, passes: int = PASSES, window: int = NEIGHBOURS) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors of the same length are linked when their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the rows linked
    directly, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks it. Equal vectors are compared once and counted as often as
    they occur. A vector that is null, empty or zero, or that holds a null or
    non-finite number, links with nothing; neither does a row whose id is null.
    Rows that repeat an id count as rows of their own. Other columns are ignored.
    ``passes`` and ``window`` are those of the first round.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    rows = rows.withColumns({"k1": F.when(F.col("sound"), F.xxhash64("vector")), "k2": F.when(F.col("sound"), F.xxhash64(F.lit(1), "vector"))})

    classes = rows.where("sound").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    classes = stored(classes.withColumn("width", F.size("vector")), "vectors")
    groups = connected_components(_links(classes, cosine, passes, window)).withColumnRenamed("id", "vec")

    members = classes.join(groups, "vec").select("vec", "component", "copies", "width", "vector")
    parts = in_blocks(members, "component", "vec", BLOCK).repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    counts = parts.mapInArrow(partial(_count_links, cosine=cosine), "vec long, links long").groupBy("vec").agg(F.sum("links").alias("links"))
    found = classes.select("k1", "k2", "vec", "copies").join(groups, "vec", "left").join(counts, "vec", "left")
    found = found.select("k1", "k2", F.coalesce("component", "vec").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.when(F.col("sound"), F.col("component")).otherwise(F.col("vec_id"))
    return rows.drop("vector").join(stored(found, "links"), ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
