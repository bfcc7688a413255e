import numpy as np
import pandas as pd
import pytest

from quarry.plans import stroke
from tests.conftest import assert_same_rows

CASES = [
    (stroke.bmi_group_ratio, stroke.BMI_GROUP_RATIO_SQL),
    (stroke.bmi_impute, stroke.BMI_IMPUTE_SQL),
    (stroke.classification_report, stroke.CLASSIFICATION_REPORT_SQL),
    (stroke.label_encode, stroke.LABEL_ENCODE_SQL),
    (stroke.standardize, stroke.STANDARDIZE_SQL),
    (stroke.work_crosstab, stroke.WORK_CROSSTAB_SQL),
    (stroke.precision_recall, stroke.PRECISION_RECALL_SQL),
    (stroke.roc_curve, stroke.ROC_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def _brute_force_neighbours(folds: pd.DataFrame, k: int) -> dict:
    feats = stroke.KNN_GRID_FEATURES + stroke.KNN_FLAG_FEATURES
    out = {}
    for f in range(stroke.KNN_FOLDS):
        train = folds[folds.fold != f].sort_values("id")
        test = folds[folds.fold == f]
        mu = train[feats].mean().to_numpy()
        sd = train[feats].std(ddof=0).to_numpy()
        sd_safe = np.where(sd > 0, sd, 1.0)
        zt = np.where(sd > 0, (train[feats].to_numpy() - mu) / sd_safe, 0.0)
        zq = np.where(sd > 0, (test[feats].to_numpy() - mu) / sd_safe, 0.0)
        labels = train.stroke.to_numpy()
        ids = train.id.to_numpy()
        for qid, q in zip(test.id, zq):
            d2 = ((zt - q) ** 2).sum(axis=1)
            order = np.lexsort((ids, d2))[:k]
            out[qid] = labels[order]
    return out


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_knn_predictions_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    folds = stroke.knn_folds(spark, d).toPandas()
    want = _brute_force_neighbours(folds, stroke.KNN_K)
    got = stroke.knn_cv_predictions(spark, d).toPandas()
    assert len(got) == len(folds) and got.id.is_unique
    assert set(got.id) == set(folds.id)
    for r in got.itertuples():
        assert r.prob_1 == pytest.approx(want[r.id].mean())
        assert r.prediction == int(r.prob_1 > 0.5)
        assert round(r.prob_1 * 7) == pytest.approx(r.prob_1 * 7)


def test_knn_sweep_matches_brute_force(spark, sf):
    folds = stroke.knn_folds(spark, sf).toPandas()
    neigh = _brute_force_neighbours(folds, 19)
    truth = dict(zip(folds.id, folds.stroke))
    fold_of = dict(zip(folds.id, folds.fold))
    got = {r.k: r for r in stroke.knn_sweep(spark, sf).collect()}
    assert sorted(got) == stroke.KNN_KS
    for k in stroke.KNN_KS:
        accs = []
        for f in range(3):
            ids = [i for i in neigh if fold_of[i] == f]
            hits = [int(neigh[i][:k].sum() * 2 > len(neigh[i][:k])) == truth[i] for i in ids]
            accs.append(np.mean(hits))
        assert got[k].mean_accuracy == pytest.approx(np.mean(accs))
        assert got[k].fold_sd == pytest.approx(np.std(accs), abs=1e-12)
        assert 0 <= got[k].mean_accuracy <= 1


def test_folds_are_stratified(spark, sf):
    folds = stroke.knn_folds(spark, sf).toPandas()
    for _, g in folds.groupby("stroke"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_threshold_report_exact_given_predictions(spark, sf):
    preds = stroke.knn_cv_predictions(spark, sf).toPandas()
    rep = {r.threshold: r for r in stroke.threshold_report(spark, sf).collect()}
    for t in stroke.THRESHOLDS:
        p = preds.prob_1 > t
        y = preds.label == 1
        r = rep[t]
        assert (r.tp, r.fp, r.tn, r.fn) == ((p & y).sum(), (p & ~y).sum(), (~p & ~y).sum(), (~p & y).sum())
        assert r.tp + r.fp + r.tn + r.fn == len(preds)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_split_exact_sizes_and_stable(spark, request, folder):
    d = request.getfixturevalue(folder)
    a = stroke.split(spark, d, seed=3).toPandas()
    for _, g in a.groupby("stroke"):
        assert (g.split == "test").sum() == round(0.3 * len(g))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = stroke.split(spark, d, seed=3).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.set_index("id").split.sort_index().equals(b.set_index("id").split.sort_index())


def test_split_class_independent(spark, sf):
    from quarry.operators.sampling import stratified_split

    rows = stroke.patients(spark, sf).select("id", "stroke")
    full = stratified_split(rows, "stroke", "id", 0.3, 1).toPandas()
    only_pos = stratified_split(rows.filter("stroke = 1"), "stroke", "id", 0.3, 1).toPandas()
    merged = only_pos.merge(full, on="id", suffixes=("_a", "_b"))
    assert (merged.split_a == merged.split_b).all()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_smoking_impute_laws(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = stroke.patients(spark, d).select("id", "smoking_status").toPandas()
    out = stroke.smoking_impute(spark, d).toPandas().merge(raw, on="id")
    assert len(out) == len(raw) and out.id.is_unique
    known = out.smoking_status != "Unknown"
    assert (out[known].smoking_status_filled == out[known].smoking_status).all()
    assert not out[known].imputed.any()
    assert out[~known].imputed.all()
    statuses = set(raw.smoking_status) - {"Unknown"}
    assert set(out[~known].smoking_status_filled) <= statuses
    assert "Unknown" not in set(out.smoking_status_filled)


def test_smoking_tree_accuracy_per_depth(spark, sf):
    rows = stroke.smoking_tree_accuracy(spark, sf).collect()
    known = stroke.patients(spark, sf).where("smoking_status <> 'Unknown'").count()
    assert sorted((r.max_depth, r.split) for r in rows) == [(d, s) for d in range(1, 10) for s in ("test", "train")]
    for r in rows:
        assert r.n == next(o.n for o in rows if o.split == r.split) and r.used_to_impute == (r.max_depth == 4)
        assert 0 <= r.accuracy <= 1 and abs(r.accuracy * r.n - round(r.accuracy * r.n)) < 1e-6
    assert sum(r.n for r in rows if r.max_depth == 1) == known
    train = {r.max_depth: r.accuracy for r in rows if r.split == "train"}
    assert train[9] > train[1]


def test_standardize_laws(spark, sf):
    z = stroke.standardize(spark, sf).toPandas()
    for c in ("age_z", "glucose_z", "bmi_z"):
        v = z[c].dropna()
        assert abs(v.mean()) < 1e-9 and abs(v.std(ddof=0) - 1) < 1e-9
