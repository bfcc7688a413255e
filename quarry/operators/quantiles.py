"""Exact quantiles of columns of any size.

Spark's own exact percentile keeps all distinct values of a group in one
buffer. Here equal values are counted before the shuffle, the counts get running
totals over range partitions, and each quantile is read off the values that hold
its rank. No task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES, by: Sequence[str] = ()) -> DataFrame:
    """``by, column_name, quantiles``: an array of the ``probs`` quantiles of each column, by linear interpolation.

    NULLs are ignored; a column without values in a group has no row there.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    values = df.select(*by, F.explode(pairs).alias("_p")).select(*by, "_p.*").where("value is not null")
    keys = [*by, "column_name"]
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    placed = running_totals(counts, "value", ["n"], by=keys, total_suffix="_all")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("n_cum") > rank) & (F.col("n_cum") - F.col("n") <= rank), F.col("value")))

    ranks = [F.lit(float(p)) * (F.col("n_all") - 1) for p in probs]
    ends = [F.struct(at(F.floor(r)).alias("low"), at(F.ceil(r)).alias("high"), F.max(r - F.floor(r)).alias("part")) for r in ranks]
    found = placed.groupBy(*keys).agg(F.array(*ends).alias("_ends"))
    between = lambda e: F.when(e.low == e.high, e.low).otherwise(e.low + e.part * (e.high - e.low))
    return found.select(*keys, F.transform("_ends", between).alias("quantiles"))


def column_quantiles(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES) -> Column:
    """The quantiles of one column over all rows, for use in other expressions."""
    return exact_quantiles(df, [col], probs).select("quantiles").scalar()
