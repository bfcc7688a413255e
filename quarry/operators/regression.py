"""Least-squares fits per group from aggregated sufficient statistics.

A fit never gathers a group's rows: every fit is one aggregation of sums of
products (combined map-side before the shuffle), followed by a tiny solve on
the one-row-per-group result. The straight line is solved with SQL
expressions; fits with more terms solve their small normal equations with
numpy inside ``mapInPandas`` over the per-group sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import join_statistics

# Huber tuning constant (95% efficiency under normal errors) and the normal-consistency factor of the MAD.
HUBER_K = 1.345
MAD_NORMAL = 0.6745
#: Groups whose state is sent to all tasks; with more, their rows are joined by shuffle.
BROADCAST_GROUPS = 100_000


def line_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, slope, intercept, r, r2, mean of x, Sxx and SSE of ``y = a + b x``.

    Rows with a NULL in x or y are left out. slope, intercept, r and r2 are
    NULL when n < 2 or x is constant; r and r2 are also NULL when y is constant.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.filter(xc.isNotNull() & yc.isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mean_x"),
        F.avg(yc).alias("mean_y"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r = F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    out = agg.select(
        *by,
        "n",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r.alias("r"),
        (r * r).alias("r2"),
        "mean_x",
        "sxx",
        F.when(ok, F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))).alias("sse"),
    )
    return out


def weighted_line(rows: DataFrame, x: Column, y: Column, w: Column, by: Sequence[str]) -> DataFrame:
    """Per group: weighted least-squares intercept and slope of ``y = a + b x``."""
    agg = rows.groupBy(*by).agg(
        F.sum(w).alias("_sw"),
        F.sum(w * x).alias("_swx"),
        F.sum(w * y).alias("_swy"),
        F.sum(w * x * x).alias("_swxx"),
        F.sum(w * x * y).alias("_swxy"),
    )
    den = F.col("_sw") * F.col("_swxx") - F.col("_swx") * F.col("_swx")
    slope = F.when(den != 0, (F.col("_sw") * F.col("_swxy") - F.col("_swx") * F.col("_swy")) / den)
    return agg.select(*by, ((F.col("_swy") - slope * F.col("_swx")) / F.col("_sw")).alias("a"), slope.alias("b"))


def normal_equations(df: DataFrame, y: str, terms: Sequence[Column], by: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Per group: n and the sums X'WX (upper triangle, row-major), X'Wy, y'Wy, sum(Wy) and sum(W).

    ``terms`` are the design columns; an intercept column is added first.
    Rows with a NULL in y or in any term are left out.
    """
    design = [F.lit(1.0)] + [t.cast("double") for t in terms]
    yc = F.col(y).cast("double")
    w = F.lit(1.0) if weight is None else weight.cast("double")
    complete = yc.isNotNull()
    for t in terms:
        complete = complete & t.isNotNull()
    rows = df.filter(complete)
    p = len(design)
    xtx = [F.sum(w * design[i] * design[j]) for i in range(p) for j in range(i, p)]
    xty = [F.sum(w * design[i] * yc) for i in range(p)]
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*xtx).alias("xtx"),
        F.array(*xty).alias("xty"),
        F.sum(w * yc * yc).alias("yty"),
        F.sum(w * yc).alias("sy"),
        F.sum(w).alias("sw"),
    )


SOLUTION_FIELDS = [
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("std_error", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sst", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("residual_se", T.DoubleType()),
]


def _from_standard(p: int, mean: float, spread: float) -> np.ndarray:
    """The matrix that turns coefficients of powers of (x - mean) / spread into those of powers of x."""
    return np.array([[comb(d, k) * (-mean) ** (d - k) / spread**d if d >= k else 0.0 for d in range(p)] for k in range(p)])


def _solve_one(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, sy: float, sw: float, p: int, mean: float, spread: float, level: float, exact: bool):
    if n < (p if exact else p + 1):
        return None
    a = np.zeros((p, p))
    k = 0
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = xtx[k]
            k += 1
    scale = np.sqrt(np.diag(a))
    if np.any(scale == 0) or not np.all(np.isfinite(a)):
        return None
    s = a / np.outer(scale, scale)
    if np.linalg.cond(s) > 1e12:
        return None
    inv = np.linalg.inv(s) / np.outer(scale, scale)
    b = inv @ xty
    sse = max(float(yty - b @ xty), 0.0)
    sst = float(yty - sy * sy / sw)
    sigma2 = sse / (n - p) if n > p else np.nan
    back = _from_standard(p, mean, spread)
    b = back @ b
    b[0] += level
    se = np.sqrt(np.maximum(np.diag(back @ inv @ back.T), 0.0) * sigma2)
    r2 = 1.0 - sse / sst if sst > 0 else None
    known = n > p
    return list(map(float, b)), list(map(float, se)) if known else None, sse, sst, r2, float(np.sqrt(sigma2)) if known else None


def solve_normal_equations(stats: DataFrame, p: int, exact: bool = False) -> DataFrame:
    """Solve each group's normal equations (``p`` design columns including the intercept).

    Adds coefficients, their standard errors, SSE, SST, r2 and the residual
    standard error ``sqrt(SSE / (n - p))``; all NULL when n <= p or the design
    is singular. With ``exact``, n = p rows have coefficients too, but no errors.
    Each input row is one group, so the work is per group and tiny.
    Columns ``mean_x, spread_x, mean_y`` say that the sums were taken over powers
    of the standardised x and the centred y; the results are for x and y themselves.
    """
    sums = ("xtx", "xty", "yty", "sy", "sw", "mean_x", "spread_x", "mean_y")
    keep = [f for f in stats.schema.fields if f.name not in sums]
    schema = T.StructType(keep + SOLUTION_FIELDS)
    names = [f.name for f in keep]

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                d = rec._asdict()
                scales = d.get("mean_x", 0.0), d.get("spread_x", 1.0), d.get("mean_y", 0.0)
                sol = _solve_one(int(d["n"]), np.asarray(d["xtx"]), np.asarray(d["xty"]), d["yty"], d["sy"], d["sw"], p, *scales, exact)
                rows.append([d[c] for c in names] + (list(sol) if sol else [None] * len(SOLUTION_FIELDS)))
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return stats.mapInPandas(solve, schema)


def polynomial_fit(df: DataFrame, x: str, y: str, degree: int, by: Sequence[str]) -> DataFrame:
    """Per group: least squares of y on 1, x, ..., x^degree with fit statistics.

    The sums are taken over standardised x and centred y, so that values far from
    0, such as years, lose no digits.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(xc.isNotNull() & yc.isNotNull()).select(*by, xc.alias("_x"), yc.alias("_y"))
    scales = rows.groupBy(*by).agg(F.avg("_x").alias("mean_x"), F.stddev_pop("_x").alias("spread_x"), F.avg("_y").alias("mean_y"))
    scales = scales.withColumn("spread_x", F.when(F.col("spread_x") > 0, F.col("spread_x")).otherwise(1.0))
    rows = join_statistics(rows, scales, by, "inner", nulls=True)
    z = (F.col("_x") - F.col("mean_x")) / F.col("spread_x")
    rows = rows.withColumn("_y", F.col("_y") - F.col("mean_y"))
    sums = normal_equations(rows, "_y", [F.pow(z, F.lit(float(d))) for d in range(1, degree + 1)], [*by, "mean_x", "spread_x", "mean_y"])
    return solve_normal_equations(sums, degree + 1)


def huber_line(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    k: float = HUBER_K,
    tol: float = 1e-5,
    max_rounds: int = 50,
) -> DataFrame:
    """Huber M-estimate of ``y = a + b x`` per group by iteratively reweighted least squares.

    Starts from least squares. Each round takes scale = median|residual| /
    0.6745 and weights min(1, k / |residual / scale|) and refits. A group stops
    when both coefficients change by less than ``tol`` relative, or after
    ``max_rounds``. Every round is two aggregations over the rows; the
    per-group state is a small table that is checkpointed each round so the
    plan does not grow with the number of rounds.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.filter(xc.isNotNull() & yc.isNotNull()).select(*by, xc.alias("_x"), yc.alias("_y"))
    start = line_fit(rows, "_x", "_y", by).select(
        *by, "n", F.col("intercept").alias("a"), F.col("slope").alias("b")
    )
    state = start.select(
        *by, "n", "a", "b", F.lit(None).cast("double").alias("scale"), F.lit(0).alias("rounds"),
        F.col("b").isNull().alias("done"),
    ).checkpoint()
    shared = F.broadcast if state.count() <= BROADCAST_GROUPS else lambda table: table
    residual = F.col("_y") - F.col("a") - F.col("b") * F.col("_x")
    for _ in range(max_rounds):
        if state.filter(~F.col("done")).isEmpty():
            break
        active = state.filter(~F.col("done")).select(*by, "a", "b")
        res = rows.join(shared(active), list(by)).select(*by, "_x", "_y", residual.alias("_r"))
        scale = res.groupBy(*by).agg((F.median(F.abs("_r")) / MAD_NORMAL).alias("_s"))
        r, s = F.col("_r"), F.col("_s")
        w = F.when(r == 0, 1.0).when(s == 0, 0.0).otherwise(F.least(F.lit(1.0), F.lit(k) / F.abs(r / s)))
        refit = weighted_line(res.join(shared(scale), list(by)), F.col("_x"), F.col("_y"), w, by)
        refit = refit.withColumnsRenamed({"a": "a_new", "b": "b_new"}).join(scale, list(by))
        state = _next_state(state.join(refit, list(by), "left"), by, tol).checkpoint()
    return state.select(*by, "n", F.col("a").alias("intercept"), F.col("b").alias("slope"), "scale", "rounds")


def _next_state(nxt: DataFrame, by: Sequence[str], tol: float) -> DataFrame:
    """Advance each group that is still iterating by one round."""
    active = ~F.col("done") & F.col("b_new").isNotNull()

    def moved(old: str, new: str) -> Column:
        return F.abs(F.col(new) - F.col(old)) >= tol * F.abs(F.col(old))

    settled = ~(moved("a", "a_new") | moved("b", "b_new"))
    return nxt.select(
        *by,
        "n",
        F.when(active, F.col("a_new")).otherwise(F.col("a")).alias("a"),
        F.when(active, F.col("b_new")).otherwise(F.col("b")).alias("b"),
        F.when(active, F.col("_s")).otherwise(F.col("scale")).alias("scale"),
        (F.col("rounds") + F.when(active, 1).otherwise(0)).cast("int").alias("rounds"),
        (F.col("done") | ~active | settled).alias("done"),
    )
