"""Exact k-nearest neighbours by blocks of space with growing margins.

Space is cut into blocks over a few "grid" features. Each query lies in one
block, and training points are copied to every block that they lie in or closer
to than a margin. Any other training point is at least a margin away, so once a
query's k-th candidate is closer than that its k nearest neighbours are final.
Queries that are not yet final move to wider blocks and margins, first twice as
wide, then four times, eight times and so on. Once
the margin is wider than every value, a block holds every training point, so
every query ends settled and the answer is exact. Few queries reach the wide
levels, and only blocks that hold queries get training points.

A task compares the queries and training points of one block and returns only
the ``k`` best of each query, so pairs are neither sorted nor shuffled. The
training points of a crowded block are divided into parts, whose best are merged.

Distances are Euclidean over the grid features and any extra features
(binary flags, say), which take part in the distance but not in the blocks.
Ties in distance go to the smaller training id.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from quarry.operators.relational import join_statistics
from quarry.session import stored

# Expected training points, per neighbour wanted, in a cube of side twice the starting margin,
# taking the grid features to spread over about six units (standardised values).
START_OCCUPANCY = 2.0
SPREAD = 6.0
# Width of a block in margins, and the margin that points are copied over, a little wider against rounding.
BLOCK = 4.0
MARGIN = 1.001
# Most training points of a block that one task compares, and distances held at the same time.
PART_ROWS = 200_000
PAIRS = 1_000_000
LARGEST = sys.float_info.max


def _complete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The rows whose features are all finite numbers."""
    return df.where(F.forall(F.array(*features), lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False))))


def nearest_neighbours(
    queries: DataFrame,
    train: DataFrame,
    group: str,
    grid_features: Sequence[str],
    extra_features: Sequence[str],
    k: int,
    query_id: str = "qid",
    train_id: str = "tid",
    carry: Sequence[str] = ("label",),
) -> DataFrame:
    """The ``k`` nearest training rows of every query within the same ``group``.

    ``queries`` has ``group``, ``query_id`` and the features; ``train`` has
    ``group``, ``train_id``, the features and the ``carry`` columns. Returns
    one row per (group, query, neighbour): ``rank`` 1..k (fewer when the group
    has fewer training rows), ``train_id``, ``dist`` and the carried columns.
    A row with a null or non-finite feature has no neighbours and is nobody's.
    """
    feats = list(grid_features) + list(extra_features)
    queries, train = _complete(queries, feats), _complete(train, feats)
    reach = F.array_max(F.array(*[F.abs(F.col(c)) for c in grid_features]))
    sizes = train.groupBy(group).agg(F.count(F.lit(1)).alias("_n_train"), F.max(reach).cast("double").alias("_reach"))
    start = F.lit(SPREAD / 2) * F.pow(F.lit(START_OCCUPANCY * k) / F.col("_n_train"), 1.0 / len(grid_features))
    groups = stored(sizes.select(group, "_n_train", "_reach", F.greatest(start, F.lit(1e-9)).alias("_w")), "neighbour-groups")

    points = stored(train.select(group, F.col(train_id).alias("_tid"), *feats, *carry).join(groups.select(group, "_w"), group), "points")
    pending = stored(queries.select(group, F.col(query_id).alias("_qid"), *feats).join(groups, group), "queries")
    blocks = [f"_b{i}" for i in range(len(grid_features))]
    keys = [group, *blocks, "_part"]
    about = [group, "_qid", "_w", "_n_train", "_all", "_parts"]
    per_query = Window.partitionBy(group, "_qid")
    done: list[DataFrame] = []
    while not done or not pending.isEmpty():
        width = F.col("_w") * float(2 ** (len(done) * (len(done) + 1) // 2))
        asked = pending.withColumns({"_w": width, "_all": (width > F.col("_reach")) & (width > reach)})
        asked = asked.withColumns({b: F.floor(F.col(c) / (BLOCK * F.col("_w"))) for b, c in zip(blocks, grid_features)})
        near = points.withColumn("_w", width)
        for b, c in zip(blocks, grid_features):
            sides = [F.floor((F.col(c) + side * F.col("_w")) / (BLOCK * F.col("_w"))) for side in (-MARGIN, MARGIN)]
            near = near.withColumn(b, F.explode(F.array_distinct(F.array(*sides))))
        near = join_statistics(near.drop("_w"), asked.select(group, *blocks).distinct(), [group, *blocks], "inner")
        parts = near.groupBy(group, *blocks).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("_parts"))
        parts = stored(parts, "blocks")
        asked = asked.join(parts, [group, *blocks]).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        near = near.join(parts, [group, *blocks]).withColumn("_part", F.pmod(F.xxhash64("_tid"), F.col("_parts")).cast("int"))
        asked, near = asked.select(*keys, *about[1:], *feats), near.select(*keys, "_tid", *carry, *feats)

        fields = StructType([*(asked.schema[c] for c in about), *(near.schema[c] for c in ("_tid", *carry))])
        for name, kind in (("_d2", DoubleType()), ("rank", IntegerType()), ("_found", IntegerType()), ("_kth", DoubleType())):
            fields = fields.add(name, kind)
        best = _best_of_block(k, feats, about, ["_tid", *carry])
        found = stored(asked.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInArrow(best, fields), "candidates")
        merged = found.where("_parts > 1").withColumn("rank", F.row_number().over(per_query.orderBy("_d2", "_tid"))).where(F.col("rank") <= k)
        merged = merged.withColumns({"_found": F.count("*").over(per_query).cast("int"), "_kth": F.max("_d2").over(per_query)})
        settled = F.col("_all") | (F.col("_found") == F.col("_n_train")) | ((F.col("_found") == k) & (F.col("_kth") < F.col("_w") * F.col("_w")))
        final = found.where("_parts = 1").unionByName(merged).where(settled)
        done.append(final.select(group, F.col("_qid").alias(query_id), "rank", F.col("_tid").alias(train_id), F.sqrt("_d2").alias("dist"), *carry))
        pending = stored(pending.join(final.where("rank = 1").select(group, "_qid"), [group, "_qid"], "left_anti"), "queries")
    return reduce(DataFrame.unionByName, done)


def _best_of_block(k: int, feats: Sequence[str], about: Sequence[str], keep: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of a block's queries and training points: every query with its ``k`` nearest points, nearest first."""

    def best(asked: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("_tid")
        found = []
        step = max(1, PAIRS // max(near.num_rows, 1))
        for at in range(0, asked.num_rows if near.num_rows else 1, step):
            some = asked.slice(at, step if near.num_rows else 0)
            d2 = np.zeros((some.num_rows, near.num_rows))
            for c in feats:
                gap = some[c].to_numpy()[:, None] - near[c].to_numpy()
                d2 += gap * gap
            n = min(k, near.num_rows)
            kth = np.partition(d2, n - 1, axis=1)[:, n - 1] if d2.size else np.zeros(some.num_rows)
            query, point = np.nonzero(d2 <= kth[:, None])
            order = np.lexsort((point, d2[query, point], query))
            query, point = query[order], point[order]
            rank = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
            query, point, rank = query[rank <= n], point[rank <= n], rank[rank <= n]
            columns = [*some.select(about).take(query).columns, *near.select(keep).take(point).columns]
            numbers = [d2[query, point], rank.astype(np.int32), np.full(len(query), n, np.int32), kth[query]]
            found.append(pa.table([*columns, *map(pa.array, numbers)], names=[*about, *keep, "_d2", "rank", "_found", "_kth"]))
        return pa.concat_tables(found)

    return best
