import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import t_two_sided_p
from quarry.plans import panel
from tests.conftest import assert_same_rows

CASES = [
    (panel.tidy, panel.TIDY_SQL),
    (panel.group_size_check, panel.GROUP_SIZE_CHECK_SQL),
    (panel.year_regression, panel.YEAR_REGRESSION_SQL),
    (panel.regression_diagnostics, panel.REGRESSION_DIAGNOSTICS_SQL),
    (panel.regression_imputation, panel.REGRESSION_IMPUTATION_SQL),
    (panel.grouped_profile, panel.GROUPED_PROFILE_SQL),
    (panel.internet_bins, panel.INTERNET_BINS_SQL),
    (panel.compare_transforms, panel.COMPARE_TRANSFORMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def _complete(spark, d):
    return panel.complete_rows(spark, d).toPandas()


def test_renaming_leaves_no_short_group(spark, sf):
    tidy_raw = panel.raw_panel(spark, sf).withColumn("area", panel.canonical_area(F.col("area")))
    counts = tidy_raw.groupBy("area").count().filter("count <> 6")
    assert counts.count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_quadratic_matches_numpy(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = _complete(spark, d)
    got = {r.year: r for r in panel.quadratic_fit(spark, d).collect()}
    for year, g in rows.groupby("year"):
        x, y = g.internet_pct.to_numpy(), g.facebook.to_numpy()
        X = np.column_stack([np.ones_like(x), x, x * x])
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        sse = float(((y - X @ b) ** 2).sum())
        sst = float(((y - y.mean()) ** 2).sum())
        r = got[year]
        assert r.n == len(x)
        assert np.allclose([r.intercept, r.b_linear, r.b_square], b, rtol=1e-6, atol=1e-8)
        assert math.isclose(r.residual_se, math.sqrt(sse / (len(x) - 3)), rel_tol=1e-6)
        assert math.isclose(r.r2, 1 - sse / sst, rel_tol=1e-6)


def _huber_numpy(x, y, k=1.345, tol=1e-10, rounds=500):
    X = np.column_stack([np.ones_like(x), x])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    for _ in range(rounds):
        res = y - X @ b
        s = np.median(np.abs(res)) / 0.6745
        u = np.abs(res / s)
        w = np.where(res == 0, 1.0, np.minimum(1.0, k / np.where(u == 0, 1.0, u)))
        nb = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
        if np.all(np.abs(nb - b) < tol * np.abs(b)):
            return nb, s
        b = nb
    return b, s


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_huber_agrees_with_converged_fit(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = _complete(spark, d)
    got = {r.year: r for r in panel.robust_fit(spark, d).collect()}
    for year, g in rows.groupby("year"):
        b, s = _huber_numpy(g.internet_pct.to_numpy(), g.facebook.to_numpy())
        r = got[year]
        assert r.rounds >= 1
        assert math.isclose(r.intercept, b[0], rel_tol=1e-4)
        assert math.isclose(r.slope, b[1], rel_tol=1e-4)
        assert math.isclose(r.scale, s, rel_tol=1e-3)


def test_t_p_value_against_numeric_integral():
    for t, df in [(0.5, 3), (2.0, 10), (3.3, 25), (1.1, 1)]:
        xs = np.linspace(abs(t), abs(t) + 2000, 2_000_001)
        c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
        pdf = c * (1 + xs**2 / df) ** (-(df + 1) / 2)
        tail = float(np.trapezoid(pdf, xs))
        assert math.isclose(t_two_sided_p(t, df), 2 * tail, rel_tol=2e-3, abs_tol=1e-6)


def test_correlation_test_consistent(spark, sf):
    line = {r.year: r for r in panel.year_regression(spark, sf).collect()}
    for r in panel.correlation_test(spark, sf).collect():
        assert r.r == pytest.approx(line[r.year].r)
        assert r.df == r.n - 2
        assert r.t == pytest.approx(r.r * math.sqrt(r.df) / math.sqrt(1 - r.r**2))
        assert r.p_value == pytest.approx(t_two_sided_p(r.t, r.df))
        assert r.ci_low < r.r < r.ci_high
        assert r.ci_low == pytest.approx(math.tanh(math.atanh(r.r) - 1.959964 / math.sqrt(r.n - 3)))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_bootstrap_donors_laws(spark, request, folder):
    d = request.getfixturevalue(folder)
    tidy = panel.tidy(spark, d).filter("year = 2018").toPandas()
    population = set(tidy.facebook.dropna())
    out = panel.bootstrap_donors(spark, d, size=37, seed=5).toPandas().sort_values("draw_no")
    assert list(out.draw_no) == list(range(37))
    assert set(out.value) <= population
    again = panel.bootstrap_donors(spark, d, size=37, seed=5).toPandas().sort_values("draw_no")
    assert list(again.value) == list(out.value)
    default = panel.bootstrap_donors(spark, d).count()
    assert default == max(int(tidy.facebook.isna().sum()), 1)


def test_bootstrap_independent_of_partitioning(spark, sf):
    a = panel.bootstrap_donors(spark, sf, size=50, seed=9).toPandas().sort_values("draw_no")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = panel.bootstrap_donors(spark, sf, size=50, seed=9).toPandas().sort_values("draw_no")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert list(a.value) == list(b.value)


def test_regression_table_lines_up(spark, sf):
    table = panel.regression_table(spark, sf).toPandas()
    line = {r.year: r for r in panel.year_regression(spark, sf).collect()}
    quad = {r.year: r for r in panel.quadratic_fit(spark, sf).collect()}
    for year in line:
        lin = table[(table.year == year) & (table.model == "linear")].set_index("term")
        assert lin.loc["internet_pct", "estimate"] == pytest.approx(line[year].slope)
        q = table[(table.year == year) & (table.model == "quadratic")].set_index("term")
        assert q.loc["internet_pct_squared", "estimate"] == pytest.approx(quad[year].b_square)
        assert set(table[table.year == year].model) == {"linear", "quadratic", "huber"}
