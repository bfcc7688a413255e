"""Relational building blocks: counting, ranking, shares, copies and lookups.

All of them are plain DataFrame plans. Aggregations combine partially before
the shuffle, per-group rankings use ``row_number`` with a limit filter (which
Spark turns into a group limit applied on both sides of the shuffle), and
whole-table statistics are scalar subqueries instead of values collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

# Rows per generated chunk when a stored count is expanded back into copies.
EXPAND_CHUNK = 100_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key combination (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in the given total order."""
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_cols: Sequence[str | Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given total order, numbered from 1.

    The limit is a take-ordered over the whole input; the numbering runs on
    the ``k`` rows that survive it.
    """
    order = _cols(order_cols)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Each row's ``count_col`` divided by the column's total."""
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(name, F.col(count_col) / total)


def above_mean(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the mean of ``col`` over all rows."""
    mean = df.select(F.avg(col)).scalar()
    return df.filter(F.col(col) > mean)


def count_copies(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """One row per distinct row, with how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str, number_col: str) -> DataFrame:
    """Turn rows carrying a count back into that many rows numbered 1..count.

    Large counts are first cut into chunks that are spread over partitions, so
    a value that holds a large share of all rows is regenerated by many tasks.
    """
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / EXPAND_CHUNK)))
    )
    spread = chunked.repartition(F.xxhash64(*df.columns, "_chunk"))
    first = F.col("_chunk") * EXPAND_CHUNK + 1
    last = F.least(F.col(count_col), first + EXPAND_CHUNK - 1)
    out = spread.withColumn(number_col, F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return out.drop("_chunk")


def join_statistics(df: DataFrame, statistics: DataFrame, on: Sequence[str], how: str = "left", nulls: bool = False) -> DataFrame:
    """Join a table of a few figures per group to the rows of the groups.

    The figures are written first, so their size is known: Spark then broadcasts
    them and leaves the rows where they are, unless there are too many groups.
    With ``nulls``, rows with a NULL key are a group like any other.
    """
    known = stored(statistics, "statistics")
    if not nulls:
        return df.join(known, list(on), how)
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on]
    return df.join(known.withColumnsRenamed({c: f"_key_{c}" for c in on}), same, how).drop(*(f"_key_{c}" for c in on))
