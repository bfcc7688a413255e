"""Tables for modelling: missing values, sparse columns, quotes, film features and refitted lines, with known answers."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.stats import null_patterns
from quarry.plans import ico, panel
from quarry.session import run_folder
from tests.conftest import assert_same_rows


def test_missing_patterns_of_known_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (None, "", 0.5), (2, None, None), (3, "x", 1.0)], "b int, a string, c double")
    assert {tuple(r) for r in null_patterns(rows).collect()} == {("a,c", 2, 2, 0.5), ("b", 1, 1, 0.25), ("", 0, 1, 0.25)}
    wide = spark.range(3).select(*(F.when(F.col("id") == i % 3, i).alias(f"c{i:03}") for i in range(130)))
    assert {r.missing for r in null_patterns(wide).collect()} == {",".join(f"c{i:03}" for i in range(130) if i % 3 != k) for k in range(3)}


def test_patterns_and_sparse_columns_cover_the_dataset(spark, sf):
    data = ico.build_dataset(spark, sf).toPandas()
    found = ico.missing_patterns(spark, sf).toPandas()
    assert found.n.sum() == len(data) and found.share.sum() == pytest.approx(1)
    assert found[found.missing.str.split(",").map(lambda c: "country" in c)].n.sum() == data.country.isna().sum()
    out = run_folder(spark, "dense-test")
    report = {r.column_name: r for r in ico.sparse_columns(spark, sf, out_dir=out).collect()}
    assert report["return_m3"].kept and report["country"].n_null == data.country.isna().sum()
    assert all(r.kept == (r.null_share <= 0.3) for r in report.values() if r.column_name != "return_m3")
    dense = spark.read.parquet(out)
    assert set(dense.columns) == {c for c, r in report.items() if r.kept} and dense.count() == len(data)


def test_quotes_of_known_payloads(spark, tmp_path, sf):
    market = {"current_price": {"usd": 1.5, "EUR": 2}, "market_cap": {"usd": "7", "btc": None}, "fully_diluted_valuation": {}, "other": 1}
    rows = [("a", json.dumps({"market_data": market})), ("b", None), ("c", "{broken"), ("d", '{"market_data": {"market_cap": 5}}'), ("e", '{"market_data": {"market_cap_change_24h_in_currency": {"x y": -1e3}}}')]
    spark.createDataFrame(rows, "coin_id string, payload string").write.parquet(f"{tmp_path}/coins.parquet")
    assert {tuple(r) for r in ico.currency_quotes(spark, str(tmp_path)).collect()} == {
        ("a", "usd", 1.5, None, None, None), ("a", "EUR", 2.0, None, None, None), ("a", "btc", None, None, None, None), ("e", "x y", None, None, None, -1000.0)
    }
    usd = {r.coin_id: (r.price, r.market_cap) for r in ico.currency_quotes(spark, sf).where("currency = 'usd'").collect()}
    features = {r.coin_id: (r.current_price_usd, r.market_cap_usd) for r in ico.market_features(spark, sf).collect()}
    assert usd and all(features[c] == v for c, v in usd.items())


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_refit_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(panel.refit_without_suspects(spark, d), d, panel.REFIT_WITHOUT_SUSPECTS_SQL)


def test_imputed_lines_of_known_rows(spark, tmp_path):
    # Made-up areas on the line facebook = 2 + internet / 2, one of them without internet use.
    cells = [(f"a{i}", x, 2 + x / 2) for i, x in enumerate((10, 20, 60))] + [("gap", None, 22.0), ("none", 70, None)]
    rows = [(a, f"2010|{m}", str(v).replace(".", ",")) for a, x, y in cells for m, v in (("Internet_por", x), ("Facebook", y)) if v is not None]
    spark.createDataFrame(rows, "area string, indicator string, value string").write.parquet(f"{tmp_path}/indicator_panel.parquet")
    got = {r.method: r for r in panel.imputation_effect(spark, str(tmp_path)).collect()}
    assert {m: (r.n, r.n_filled) for m, r in got.items()} == {"complete": (3, 0), "regression": (4, 1), "mean": (4, 1)}
    for m in ("complete", "regression"):
        assert (got[m].slope, got[m].intercept, got[m].r2, got[m].residual_se) == pytest.approx((0.5, 2, 1, 0), abs=1e-6)
    slope, intercept = np.polyfit([10, 20, 60, 40], [7, 12, 32, 22], 1)
    assert (got["mean"].slope, got["mean"].intercept) == pytest.approx((slope, intercept))
