"""Order-dependent results at scale: running totals and dense row positions.

A window without ``PARTITION BY`` sends every row to one task. Instead the rows
are dealt to partitions by ranges of the sort key and stored with the number of
their partition. Each partition gets the total of those before it from a tiny
aggregate, and the window runs inside each partition only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def running_totals(
    df: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
    suffix: str = "_cum",
    by: Sequence[str] = (),
    total_suffix: str | None = None,
) -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over this row and every row before it.

    Rows are ordered by ``key`` (NULLs last), then ``tiebreak``; with ``by`` the
    totals restart in each group. ``total_suffix`` also adds the sum over the whole
    group. ``buckets`` sets the number of partitions, which otherwise is Spark's own.
    """
    order = [F.desc_nulls_last(key) if descending else F.asc_nulls_last(key), *tiebreak]
    work = df.withColumn("_group", F.struct(*by) if by else F.struct(F.lit(0)))
    work = work.repartitionByRange(*([buckets] if buckets else []), "_group", *order)
    work = stored(work.withColumn("_bucket", F.spark_partition_id()), "ordered")

    per_bucket = work.groupBy("_group", "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    group = Window.partitionBy("_group")
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(f"_tot_{c}").over(group).alias(f"{c}{total_suffix}") for c in sum_cols] if total_suffix else []
    offsets = per_bucket.select(
        "_group", "_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols], *totals
    )
    within = Window.partitionBy("_group", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return work.join(offsets, ["_group", "_bucket"]).select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{c}{suffix}") for c in sum_cols],
        *[f"{c}{total_suffix}" for c in sum_cols if total_suffix],
    )


def row_positions(
    df: DataFrame,
    key: str,
    tiebreak: Sequence[str] = (),
    name: str = "pos",
    buckets: int | None = None,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Dense positions 0..n-1 in the order of ``key`` then ``tiebreak`` (per ``by`` group)."""
    ones = df.withColumn("_one", F.lit(1))
    out = running_totals(ones, key, ["_one"], tiebreak, descending=descending, buckets=buckets, by=by)
    return out.withColumn(name, (F.col("_one_cum") - 1).cast("long")).drop("_one", "_one_cum")
