"""Descriptive statistics computed as single aggregates.

Every statistic ignores NULLs and takes optional ``by`` keys. Many statistics
of many columns go into one ``agg`` (one pass, partial aggregation before the
shuffle) and are then turned into rows with ``explode`` over an array of
structs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.relational import join_statistics


def sample_skewness(x: Column) -> Column:
    """Bias-corrected skewness G1 (as pandas ``skew``); NULL below 3 values or for a constant."""
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.var_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_kurtosis(x: Column) -> Column:
    """Bias-corrected excess kurtosis G2 (as pandas ``kurt``); NULL below 4 values or for a constant."""
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return F.when((n >= 4) & (F.var_pop(x) > 0), (n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3)))


def population_skewness(x: Column) -> Column:
    """Uncorrected skewness m3 / m2^1.5; NULL for no values or a constant."""
    return F.when((F.count(x) > 0) & (F.var_pop(x) > 0), F.skewness(x))


def population_kurtosis(x: Column) -> Column:
    """Non-excess kurtosis m4 / m2^2; NULL for no values or a constant."""
    return F.when((F.count(x) > 0) & (F.var_pop(x) > 0), F.kurtosis(x) + 3)


def exact_mean(c: Column) -> Column:
    """Mean from an exact decimal sum, so it does not depend on the order rows arrive in."""
    return (F.sum(c.cast("decimal(38,12)")) / F.count(c)).cast("double")


def with_quartiles(profile: DataFrame, df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``q1, median, q3`` of the columns of ``df`` to a profile with one row for each of them (and group)."""
    q = exact_quantiles(df, cols, by=by).withColumnsRenamed({c: f"_{c}" for c in by})
    same = F.col("column_name") == F.col("_name")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = profile.join(q.withColumnRenamed("column_name", "_name"), same, "left")
    return joined.select(*profile.columns, *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])


def describe_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column: n, mean, sample sd, min, quartiles (linear interpolation) and max."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("sd"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    agg = df.groupBy(*by).agg(F.array(*parts).alias("_stats"))
    rows = agg.select(*by, F.explode("_stats").alias("_s")).select(*by, "_s.*")
    return with_quartiles(rows, df, cols, by).select(*by, "column_name", "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def modes(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Every most frequent value of ``col`` per group (ties give several rows)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias(name))
    top = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn("_max", F.max(name).over(top)).filter(F.col(name) == F.col("_max")).drop("_max")


def boxplot_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers at the last values inside them, outlier count."""
    x = F.col(col)
    rows = df.filter(x.isNotNull())
    q = F.col("quantiles")
    fences = exact_quantiles(rows, [col], by=by).select(*by, q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = fences.withColumn("lower_fence", F.col("q1") - 1.5 * iqr).withColumn(
        "upper_fence", F.col("q3") + 1.5 * iqr
    )
    tails = (
        join_statistics(rows, fences.select(*by, "lower_fence", "upper_fence"), by, "inner")
        .groupBy(*by)
        .agg(
            F.min(F.when(x >= F.col("lower_fence"), x)).alias("whisker_low"),
            F.max(F.when(x <= F.col("upper_fence"), x)).alias("whisker_high"),
            F.count_if((x < F.col("lower_fence")) | (x > F.col("upper_fence"))).alias("n_outliers"),
        )
    )
    return fences.join(tails, list(by))


def frequency_table(df: DataFrame, col: str, total_row: bool = True) -> DataFrame:
    """Counts per value in value order (NULL last) with relative and running frequencies.

    Optionally appends a total row (value NULL, ``is_total`` true).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    with_rel = counts.withColumn("rel", F.col("n") / total)
    cum = running_totals(with_rel, col, ["n", "rel"])
    out = cum.select(
        col,
        F.lit(False).alias("is_total"),
        "n",
        "rel",
        F.col("n_cum").alias("cum_n"),
        F.col("rel_cum").alias("cum_rel"),
    )
    if total_row:
        totals = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(None).cast(df.schema[col].dataType).alias(col),
            F.lit(True).alias("is_total"),
            "n",
            F.lit(1.0).alias("rel"),
            F.col("n").alias("cum_n"),
            F.lit(1.0).alias("cum_rel"),
        )
        out = out.unionByName(totals)
    return out


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when undefined (constant side, n < 2)."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair: pairwise-complete n, Pearson r and sample covariance."""
    parts = []
    for a in cols:
        for b in cols:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            n = F.regr_count(y, x)
            parts.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    n.alias("n"),
                    pearson(x, y).alias("r"),
                    F.when(n >= 2, F.regr_sxy(y, x) / (n - 1)).alias("covariance"),
                )
            )
    return df.agg(F.array(*parts).alias("_m")).select(F.explode("_m").alias("_p")).select("_p.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count, percentage and flag for every column."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null")) for c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*parts).alias("_p"))
    rows = agg.select("_rows", F.explode("_p").alias("_c")).select("_rows", "_c.*")
    return rows.select(
        "column_name",
        "n_null",
        F.when(F.col("_rows") > 0, 100.0 * F.col("n_null") / F.col("_rows")).alias("pct_null"),
        (F.col("n_null") > 0).alias("any_null"),
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """``missing, n_missing, n, share``: which columns are NULL together, as sorted names joined by ',', and in how many rows.

    Each row becomes a bit mask, so only the few masks that occur are shuffled.
    """
    names = sorted(df.columns)
    parts = [names[i : i + 63] for i in range(0, len(names), 63)]
    masks = [sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0).cast("long") for i, c in enumerate(part)), F.lit(0)).alias(f"_m{p}") for p, part in enumerate(parts)]
    counts = df.groupBy(*masks).agg(F.count("*").alias("n"))
    hit = [F.when(F.col(f"_m{p}").bitwiseAND(F.lit(1 << i).cast("long")) != 0, c) for p, part in enumerate(parts) for i, c in enumerate(part)]
    found = F.array_compact(F.array(*hit))
    return counts.select(
        F.array_join(found, ",").alias("missing"), F.size(found).alias("n_missing"), "n", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))).alias("share")
    )


def most_frequent(df: DataFrame, col: str) -> Column:
    """The most frequent non-NULL value of a column, ties to the smaller, for use in other expressions."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    return counts.agg(F.min_by(col, F.struct(-F.col("n"), F.col(col)))).scalar()


def _grid_sums(batches: Iterator[pa.RecordBatch], grid: np.ndarray, width: float) -> Iterator[pa.RecordBatch]:
    """The kernels of all values of one partition, added up at every grid point."""
    total = np.zeros(len(grid))
    for batch in batches:
        values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
        for at in range(0, len(values), 1000):
            total += counts[at : at + 1000] @ np.exp(-0.5 * ((grid - values[at : at + 1000, None]) / width) ** 2)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(grid), dtype=np.int32)), pa.array(total)], ["point_no", "total"])


def kernel_density(df: DataFrame, col: str, points: int = 200, adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density ``point_no, x, density`` on an even grid of ``points`` from min - 3h to max + 3h.

    Bandwidth ``h = adjust * 1.06 * sd * n^(-1/5)``. Every partition adds up the
    kernels of its own values, so one number per grid point and partition is
    shuffled. Values that do not differ have no density, and the result no rows.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null")
    n, sd, low, high = values.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    if not sd:
        return df.sparkSession.createDataFrame([], "point_no int, x double, density double")
    h = adjust * 1.06 * sd * n**-0.2
    start, step = low - 3 * h, (high - low + 6 * h) / (points - 1)
    sums = values.mapInArrow(partial(_grid_sums, grid=start + step * np.arange(points), width=h), "point_no int, total double")
    return sums.groupBy("point_no").agg((F.sum("total") / (n * h * math.sqrt(2 * math.pi))).alias("density")).select(
        "point_no", (F.lit(start) + F.col("point_no") * step).alias("x"), "density"
    )
