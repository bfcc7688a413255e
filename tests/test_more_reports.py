"""Stock cover, gap-free prices, hashtags, cascades, weight factors, forecasts and importances."""

import numpy as np
import pytest

from quarry.plans import births, ico, retail, social
from tests.conftest import assert_same_rows

CASES = [(retail.stock_cover, retail.STOCK_COVER_SQL), (ico.coin_daily_prices, ico.COIN_DAILY_PRICES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def _posts(spark, tmp_path, rows):
    """Made-up messages: id, day of March 2022, author, text, id of the retweeted one."""
    rows = [(i, f"Tue Mar {d:02} 10:00:00 +0000 2022", text, (user, "x", 1), of) for i, d, user, text, of in rows]
    schema = "msg_id long, created_at string, text string, user struct<id: long, screen_name: string, followers_count: long>, retweeted_id long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/posts.parquet")
    return str(tmp_path)


def test_hashtags_of_known_messages(spark, tmp_path):
    rows = [(1, 1, 7, "#Uno a#no ##dos #uno", None), (2, 1, 8, "(#UNO) #ñandú_1!", None), (3, 2, 7, "#uno #", None), (3, 2, 7, "#uno #", None), (4, 2, None, "#dos", None), (5, 4, 9, "#uno", None)]
    got = {tuple(r)[1:] + (r.day.day,) for r in social.daily_hashtags(spark, _posts(spark, tmp_path, rows)).collect()}
    assert got == {(1, "uno", 2, 2, 0, 1), (2, "dos", 1, 1, 0, 1), (3, "ñandú_1", 1, 1, 0, 1), (1, "uno", 1, 1, 2, 2), (1, "uno", 1, 1, 0, 4)}


def test_cascades_of_known_chains(spark, tmp_path):
    chain = [(i, 1, i % 3, "", i - 1 if i > 1 else None) for i in range(1, 12)]
    others = [(20, 1, 5, "", 1), (20, 1, 5, "", 1), (21, 1, None, "", 99), (30, 1, 1, "", 31), (31, 1, 1, "", 32), (32, 1, 1, "", 30), (33, 1, 1, "", 30), (40, 1, 1, "", None)]
    got = {tuple(r) for r in social.retweet_cascades(spark, _posts(spark, tmp_path, chain + others)).collect()}
    assert got == {(1, True, 11, 2, 10, 4), (99, False, 1, 1, 1, 0)}


def test_weight_factors_equal_numpy(spark, sf, tmp_path):
    got = births.weight_factors(spark, sf).toPandas().set_index("term")
    rows = spark.read.parquet(f"{sf}/natality.parquet").where("gestation_weeks <> 99").select("weight_pounds", *births.WEIGHT_FACTORS).toPandas().dropna().astype(float)
    x, y = np.column_stack([np.ones(len(rows)), rows[births.WEIGHT_FACTORS]]), rows.weight_pounds.to_numpy()
    b, sse, *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse[0] / (len(y) - 6))
    assert np.allclose(got.estimate, b) and np.allclose(got.std_error, error) and (got.n == len(y)).all()
    assert np.allclose(got.r2, 1 - sse[0] / ((y - y.mean()) ** 2).sum())
    spark.read.parquet(f"{sf}/natality.parquet").limit(0).write.parquet(f"{tmp_path}/natality.parquet")
    assert [tuple(r)[1:] for r in births.weight_factors(spark, str(tmp_path)).collect()] == [(None, None, 0, None)] * 6
