"""Linked groups: components of a distributed edge list, and comparison of large groups in blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from every id of the edge list ``a, b``.

    Alternates two star steps, each a join and a grouped minimum, until every id
    has one edge only, which then leads to its component's smallest id. The number of steps grows with the logarithm of the longest path. Each
    step is written down, so a lost executor costs one step; the join that meets
    a component's hub reads both sides from files, so that Spark can split it.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        ends = now.select("a", "b").union(now.select("b", "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        if ends.where("low < high").isEmpty():
            break
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m")).withColumn("m", F.least("k", "m"))
        lowest = stored(lowest, "lowest")
        far = both.where("b > a").join(lowest, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = far.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        near = far.join(lowest, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        now = stored(near.union(lowest.select("k", "m")).distinct(), "edges")
    return now.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(now.select("b", "b").distinct())


def in_blocks(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal the members of every group into parts in which each two of them meet.

    A group of up to ``limit`` members is one part. A larger one is cut into
    blocks, and each pair of blocks is a part, so no part holds more than about
    twice ``limit`` members whatever the group's size. Adds ``block`` and the
    part's ``low`` and ``high`` block. Groups of one member are left out.
    """
    sizes = members.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks: Column = F.ceil(F.col("_size") / limit).cast("int")
    return (
        members.join(sizes, F.col(group) == F.col("_group"))
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
        .drop("_group", "_size", "_other")
    )


def with_pivots(members: DataFrame, group: str, member: str, limit: int, pivots: int) -> DataFrame:
    """Deal the members of every group into parts of about ``limit``, each with the group's pivots.

    About ``pivots`` members of a group, chosen by a hash, stand in all of its
    parts, so members of different parts can be linked through them. The number
    of rows stays in proportion to the members. Adds ``part``; groups of one
    member are left out.
    """
    sizes = members.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size")).where("_size > 1")
    last: Column = F.ceil(F.col("_size") / limit) - 1
    own = F.pmod(F.xxhash64(member), last + 1)
    everywhere = F.pmod(F.xxhash64(F.lit(1), member), F.col("_size")) < pivots
    parts = F.when(everywhere, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array(own))
    return members.join(sizes, F.col(group) == F.col("_group")).withColumn("part", F.explode(parts)).drop("_group", "_size")


def still_apart(members: DataFrame, group: str, found: DataFrame, more_than: int) -> DataFrame:
    """``group, doc, component`` for groups of over ``more_than`` members that ``found`` (``id, component``) leaves in several components."""
    large = members.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size")).where(F.col("_size") > more_than).select("_group")
    rows = members.join(large, F.col(group) == F.col("_group"), "left_semi").join(found, F.col("doc") == F.col("id"), "left")
    rows = stored(rows.select(group, "doc", F.coalesce("component", "doc").alias("component")), "labelled")
    split = rows.groupBy(F.col(group).alias("_group")).agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return rows.join(split.where("_low < _high"), F.col(group) == F.col("_group"), "left_semi")


def across_components(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Deal ``group, doc, component`` into parts in which each two members of different components meet.

    Members of a group's largest component need not meet each other, so only the
    others are sent to several parts. No part holds more than about twice
    ``limit`` members. Adds ``part``.
    """
    sizes = members.groupBy(group, "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy(F.col(group).alias("_group")).agg(F.max(F.struct("n", "component")).alias("_main"), F.sum("n").alias("_size"))
    rows: Column = F.ceil(F.col("_size") / limit)
    columns: Column = F.ceil((F.col("_size") - F.col("_main.n")) / limit)
    row, column = F.pmod(F.xxhash64("doc"), rows), F.pmod(F.xxhash64("doc"), columns)
    zero = F.lit(0).cast("long")
    as_any = F.transform(F.sequence(zero, columns - 1), lambda c: row * columns + c)
    as_other = F.transform(F.sequence(zero, rows - 1), lambda r: r * columns + column)
    parts = F.when(F.col("component") == F.col("_main.component"), as_any).otherwise(F.array_union(as_any, as_other))
    dealt = members.join(sizes.where(F.col("_size") > F.col("_main.n")), F.col(group) == F.col("_group"))
    return dealt.select(group, "doc", "component", F.explode(parts).alias("part"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each, from batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            key = tuple(v[start] for v in values)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions the smallest position that the links left-right lead to."""
    label = np.arange(size)
    while True:
        before = label
        label = label.copy()
        lowest = np.minimum(label[left], label[right])
        np.minimum.at(label, left, lowest)
        np.minimum.at(label, right, lowest)
        label = label[label]
        if np.array_equal(label, before):
            return label
