"""Binning: explicit breaks, equal widths, quantile edges and histograms.

Edges are computed once over the whole column (one aggregate, kept as a
scalar subquery) and every row is then binned by a plain expression, so the
rows are never shuffled for binning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles


def sturges_bins(n: Column, rule: str = "log2") -> Column:
    """Bin count from Sturges' rule: ``ceil(log2(n) + 1)``, or the ``1 + 3.22 log10(n)`` variant."""
    if rule == "log2":
        return F.ceil(F.log2(n) + 1).cast("int")
    if rule == "3.22":
        return F.round(1 + 3.22 * F.log10(n)).cast("int")
    raise ValueError(f"unknown rule {rule!r}")


def cut_breaks(c: Column, breaks: Sequence[float]) -> Column:
    """Left-closed bins with open ends: 0 below ``breaks[0]``, then one per break."""
    out = F.lit(0)
    for b in breaks:
        out = out + F.when(c >= F.lit(b), 1).otherwise(0)
    return F.when(c.isNotNull(), out.cast("int"))


def cut_quantile_edges(df: DataFrame, col: str, q: int, out_col: str) -> DataFrame:
    """Quantile bins over the rows of ``df``, right-closed, the first holding the minimum.

    Edges are the 0, 1/q, ..., 1 quantiles by linear interpolation; repeated
    edges are dropped, so equal values always share a bin.
    """
    quantiles = exact_quantiles(df, [col], [i / q for i in range(q + 1)])
    edges = quantiles.select(F.array_sort(F.array_distinct("quantiles"))).scalar()
    last_inner = F.size(edges) - 2
    bin_no = F.lit(0)
    for i in range(1, q):
        below = (F.lit(i) <= last_inner) & (F.get(edges, i) < F.col(col))
        bin_no = bin_no + F.when(below, 1).otherwise(0)
    return df.withColumn(out_col, F.when(F.col(col).isNotNull(), bin_no.cast("int")))


def equal_width_bins(x: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Right-closed equal-width bin number 0..k-1 of ``x`` between ``lo`` and ``hi``.

    The first bin also holds ``lo``; a zero range puts everything in bin 0.
    Bin ``i`` covers ``(lo + i*w, lo + (i+1)*w]`` with ``w = (hi - lo) / k``.
    """
    width = (hi - lo) / k
    raw = F.ceil((x - lo) / width) - 1
    b = F.when(hi == lo, 0).otherwise(F.least(F.greatest(raw, F.lit(0)), k - 1))
    return F.when(x.isNotNull(), b.cast("int"))


def histogram_bins(x: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Left-closed equal-width bin number 0..k-1, the last bin also holding ``hi``."""
    width = (hi - lo) / k
    raw = F.floor((x - lo) / width)
    b = F.when(hi == lo, 0).otherwise(F.least(F.greatest(raw, F.lit(0)), k - 1))
    return F.when(x.isNotNull(), b.cast("int"))


def histogram(df: DataFrame, col: str, k: int | None = None, rule: str = "log2") -> DataFrame:
    """Counts of ``col`` in ``k`` equal left-closed bins from min to max (last bin closed).

    NULLs are dropped before binning; when ``k`` is not given it comes from
    Sturges' rule over all rows, NULLs included. Empty bins are listed with 0.
    """
    stats = df.agg(
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
        (F.lit(k) if k is not None else sturges_bins(F.count(F.lit(1)), rule)).alias("k"),
    )
    grid = stats.filter(F.col("lo").isNotNull()).select(
        "lo", "hi", F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.col("k")).alias("k")
    )
    lo, hi, kk = (grid.select(c).scalar() for c in ("lo", "hi", "k"))
    counts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(histogram_bins(F.col(col), lo, hi, kk).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bins = grid.select(F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"), "lo", "hi", "k")
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    edges = bins.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("hi"),
    )
    return edges.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).alias("n"))

