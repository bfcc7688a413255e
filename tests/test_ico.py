import pandas as pd
import pytest

from quarry.plans import ico
from tests.conftest import assert_same_rows

CASES = [
    (ico.coin_match, ico.COIN_MATCH_SQL),
    (ico.launch_interest, ico.LAUNCH_INTEREST_SQL),
    (ico.market_features, ico.MARKET_FEATURES_SQL),
    (ico.price_usd, ico.PRICE_USD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_listing_dates(spark):
    from pyspark.sql import functions as F

    rows = [("15 Mar 2018",), ("15 MAR 2018",), ("2018-03-15",), ("March 2018",), ("TBA",), ("2018-02-30",), ("Q3 2018",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(ico.listing_date(F.col("t"))).collect()]
    import datetime as dt

    assert got == [dt.date(2018, 3, 15)] * 3 + [dt.date(2018, 3, 1), None, None, None, None]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_listing_clean_round_trip(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    stored = ico.listing_clean(spark, d, str(tmp_path / "listing"))
    direct = ico.listing(spark, d)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
    raw = pd.read_parquet(f"{d}/coin_offerings.parquet")
    assert stored.count() == (raw.ico_launch_month.notna() & raw.ico_price.notna()).sum()
    text = (tmp_path / "listing").glob("*.csv")
    header = next(iter(text)).read_text().splitlines()[0]
    assert header.split(";") == [f.name for f in ico.LISTING_SCHEMA.fields]


def test_dataset_rerun_replaces(spark, sf, tmp_path):
    out = str(tmp_path / "ds")
    first = ico.dataset(spark, sf, out).count()
    second = ico.dataset(spark, sf, out).count()
    assert first == second == ico.coin_match(spark, sf).count()


def test_returns_and_target(spark, sf):
    ds = ico.build_dataset(spark, sf).toPandas()
    assert ((ds.return_m3 > 0).astype(int) == ds.target).all()
    ret = ico.price_returns(spark, sf).toPandas()
    ok = ret.return_m3.notna()
    assert ok.any()


def test_correlated_pairs_symmetric(spark, sf):
    out = ico.correlated_pairs(spark, sf).toPandas()
    pairs = {(a, b): r for a, b, r in zip(out.col_a, out.col_b, out.r)}
    for (a, b), r in pairs.items():
        assert a != b and abs(r) > 0.7 and pairs[(b, a)] == pytest.approx(r)


def test_success_tree_importances(spark, sf):
    out = ico.success_tree(spark, sf).toPandas()
    assert out.feature.is_unique and (out.importance >= 0).all()
    assert out.importance.sum() == pytest.approx(1.0) or out.importance.sum() == 0


def test_forest_search_grid(spark, sf, tmp_path):
    from pyspark.ml.classification import RandomForestClassificationModel

    out = ico.forest_search(spark, sf, model_dir=str(tmp_path / "best")).toPandas()
    assert len(out) == 48 and out.is_best.sum() == 1
    assert out[["mean_test_accuracy", "mean_train_accuracy"]].stack().between(0, 1).all()
    best = out[out.is_best].iloc[0]
    assert best.mean_test_accuracy == out.mean_test_accuracy.max()
    model = RandomForestClassificationModel.load(str(tmp_path / "best"))
    assert model.getNumTrees == best.n_trees
