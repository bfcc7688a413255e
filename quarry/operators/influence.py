"""Influence of the members of a graph: links from influential members count more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

DAMPING = 0.85
TOLERANCE = 1e-4


def influence(lists: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``id, influence`` by PageRank, for every row of ``lists`` (``id, targets``).

    ``targets`` are distinct ids of other rows; a null or empty list spreads its
    influence over all members. Ids are distinct. The values sum to 1, and each
    is within the share ``tolerance`` of the exact solution. That solution is what
    each member is given to start with, passed on in all rounds. What is still to
    move is the last move, passed on likewise. So the rounds end when no member
    moves by more than half that share of what it is given and gets in one round.

    The lists are dealt to their tasks once. Each round shuffles one number per
    member, and one per member and task that links to it, so a member that
    everyone links to does not fill a task.
    """
    spark = lists.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    linked = lists.where(F.size("targets") > 0).repartition(parts, "id").persist()
    members = lists.count()
    links = F.coalesce(F.size("targets") > 0, F.lit(False))
    now = stored(lists.select("id", links.alias("links"), F.lit(1.0 / max(members, 1)).alias("influence")), "influence")
    given = (1 - damping) / max(members, 1)
    passed_on, moved, scale = now.where("links").count() / max(members, 1), float("inf") if members else 0.0, None
    while moved > tolerance / 2:
        shares = linked.join(now.select("id", "influence"), "id").select(F.explode("targets").alias("id"), (F.col("influence") / F.size("targets")).alias("share"))
        received = shares.groupBy("id").agg(F.sum("share").alias("received"))
        value = F.lit((1 - damping * passed_on) / members) + damping * F.coalesce("received", F.lit(0.0))
        scale = damping * F.lit(given) + (1 - damping) * value if scale is None else F.col("scale")
        after = now.join(received, "id", "left").select(
            "id", "links", value.alias("influence"), scale.alias("scale"), (F.abs(value - F.col("influence")) / scale).alias("moved")
        )
        now = stored(after, "influence")
        passed_on, moved = now.agg(F.coalesce(F.sum(F.when(F.col("links"), F.col("influence"))), F.lit(0.0)), F.max("moved")).first()
    linked.unpersist()
    return now.select("id", "influence")
