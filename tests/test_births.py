import math

import pytest

from quarry.plans import births
from tests.conftest import assert_same_rows

CASES = [
    (births.by_state, births.BY_STATE_SQL),
    (births.mean_weight, births.MEAN_WEIGHT_SQL),
    (births.top_months, births.TOP_MONTHS_SQL),
    (births.long_gestation, births.LONG_GESTATION_SQL),
    (births.oldest_mothers, births.OLDEST_MOTHERS_SQL),
    (births.describe, births.DESCRIBE_SQL),
    (births.weight_boxplot, births.WEIGHT_BOXPLOT_SQL),
    (births.weight_histogram, births.WEIGHT_HISTOGRAM_SQL),
    (births.weight_shape, births.WEIGHT_SHAPE_SQL),
    (births.age_modes, births.AGE_MODES_SQL),
    (births.weight_density, births.WEIGHT_DENSITY_SQL),
    (births.plurality_frequency, births.PLURALITY_FREQUENCY_SQL),
]
ORDERED = [
    (births.by_sex, births.BY_SEX_SQL),
    (births.by_plurality, births.BY_PLURALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_ordered_results(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql, ordered=True)


def test_density_integrates_to_one(spark, sf):
    rows = sorted(births.weight_density(spark, sf).collect())
    step = rows[1].x - rows[0].x
    assert math.isclose(sum(r.density for r in rows) * step, 1.0, abs_tol=0.02)


def test_approx_deciles_within_rank_error(spark, sf):
    import pandas as pd

    got = births.weight_quantiles_approx(spark, sf).toPandas()
    raw = pd.read_parquet(f"{sf}/natality.parquet").dropna(subset=["state", "weight_pounds"])
    for state, grp in raw.groupby("state"):
        w = grp.weight_pounds.sort_values().to_numpy()
        n = len(w)
        for r in got[got.state == state].itertuples():
            assert r.n == n
            target = math.ceil(r.p * n)
            lo = (w < r.q).sum() + 1
            hi = (w <= r.q).sum()
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
