"""Quantiles, splits and fits against NumPy on small made-up rows, and the plans that keep them sound at scale."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import column_quantiles, exact_quantiles
from quarry.operators.regression import polynomial_fit
from quarry.operators.sampling import stratified_folds, stratified_split


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(["a", "b", None][i % 3], float(rng.integers(0, 40)) / 7, None if i % 5 else float(rng.normal())) for i in range(900)]
    rows += [("one", 2.5, None), ("flat", 1.1, 1.0), ("flat", 1.1, 2.0), ("none", None, None)]
    df, probs = spark.createDataFrame(rows, "g string, x double, y double"), [0, 0.1, 1 / 3, 0.5, 0.99, 1]
    got = {(r.g, r.column_name): r.quantiles for r in exact_quantiles(df, ["x", "y"], probs, by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        for at, name in ((1, "x"), (2, "y")):
            values = [r[at] for r in rows if r[0] == g and r[at] is not None]
            assert got.get((g, name)) == (pytest.approx(np.quantile(values, probs)) if values else None)
    assert df.select(column_quantiles(df, "x", [0.5])[0]).first()[0] == pytest.approx(np.median([r[1] for r in rows if r[1] is not None]))


def _sizes(df, *by):
    return {tuple(r[c] for c in by): r["count"] for r in df.groupBy(*by).count().collect()}


def test_splits_and_folds_have_exact_sizes(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3, "rare").when(F.col("id") < 4000, "common").alias("c"), F.lit("wide").alias("feature"))
    parts = stratified_split(rows, "c", "id", 0.3, seed=4)
    assert _sizes(parts, "c", "split") == {("rare", "test"): 1, ("rare", "train"): 2, ("common", "test"): 1199, ("common", "train"): 2798, (None, "test"): 300, (None, "train"): 700}
    assert set(_sizes(stratified_split(rows, "c", "id", 0.0), "split")) == {("train",)}
    assert set(_sizes(stratified_split(rows, "c", "id", 1.0), "split")) == {("test",)}
    folds = _sizes(stratified_folds(rows, "c", "id", 3, seed=4), "c", "fold")
    assert sorted(folds.values()) == [1, 1, 1, 333, 333, 334, 1332, 1332, 1333]
    assert stratified_folds(rows.repartition(7), "c", "id", 3, seed=4).exceptAll(stratified_folds(rows, "c", "id", 3, seed=4)).isEmpty()


def test_a_split_does_not_shuffle_the_rows(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("c"), F.lit("wide").alias("feature"))
    plan = stratified_split(rows, "c", "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_parabola_over_years_is_solved(spark):
    rows = [(g, 2010 + i, 3.0 - 2 * i + 0.5 * i * i + 1e6 * (g or 0)) for g in (1, 2, None) for i in range(9)] + [(7, 2010, float(i)) for i in range(9)]
    fits = {r.g: r for r in polynomial_fit(spark.createDataFrame(rows, "g int, x int, y double"), "x", "y", 2, ["g"]).collect()}
    for g in (1, 2, None):
        value = np.polyval(fits[g].coef[::-1], [2010, 2014, 2018])
        assert value == pytest.approx([3 + 1e6 * (g or 0), 3 + 1e6 * (g or 0), 19 + 1e6 * (g or 0)], abs=1e-3)
        assert fits[g].coef[2] == pytest.approx(0.5) and fits[g].r2 == pytest.approx(1)
    assert fits[7].coef is None
