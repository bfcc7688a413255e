"""Stored tables that late, repeated and interrupted deliveries bring up to date, and follow suggestions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans import retail, social
from quarry.session import run_folder
from quarry.sources.tables import read_written
from quarry.streaming.feed import count_batch, count_hourly, hourly_counts, read_feed
from tests.conftest import assert_same_rows

CASES = [
    (retail.daily_sales, retail.DAILY_SALES_SQL),
    (social.stream_hourly, social.STREAM_HOURLY_SQL),
    (social.follow_suggestions, social.FOLLOW_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_late_and_repeated_purchases_update_their_days_only(spark):
    row = lambda shop, day, price, hour=9: (1, "Tea", shop, datetime(2021, 5, day, hour), price, "Card", (1.0, 2.0))
    load = lambda *rows: retail.load_sales(spark.createDataFrame(rows, retail.PURCHASE_SCHEMA.removesuffix(", day date")), store)
    sales = lambda: {(r.shop_id, r.day.day): (r.n_purchases, r.n_unpriced, r.revenue) for r in read_written(spark, f"{store}/sales", retail.DAILY_SALES_SCHEMA).collect()}
    store = run_folder(spark, "sales-test")
    assert sales() == {}
    load(row(1, 1, 2.0), row(1, 1, 2.0), row(1, 2, None), row(2, 2, 0.0))
    first = {(1, 1): (1, 0, 2.0), (1, 2): (1, 1, None), (2, 2): (1, 0, 0.0)}
    assert sales() == first
    load(row(1, 1, 2.0))
    assert sales() == first
    load(row(1, 3, 5.0), row(1, 2, 4.0, hour=23), row(1, 2, 4.0, hour=23))
    assert sales() == first | {(1, 2): (2, 1, 4.0), (1, 3): (1, 0, 5.0)}
    retail.load_sales(spark.createDataFrame([], retail.PURCHASE_SCHEMA.removesuffix(", day date")), store)
    assert len(sales()) == 4


def test_hourly_counts_survive_restarts_and_repeated_batches(spark, sf):
    posts = social.posts(spark, sf)
    source, store, ckpt = (run_folder(spark, f"hourly-test-{x}") for x in ("source", "store", "checkpoint"))
    parts = [posts.where(F.pmod("msg_id", F.lit(3)) == i) for i in (2, 0, 1)]
    for delivery in (parts[0], parts[1].unionByName(parts[0]), parts[2].unionByName(parts[1])):
        delivery.repartition(3).write.mode("append").parquet(source)
        count_hourly(read_feed(spark, source, files_per_batch=2), store, ckpt).awaitTermination()
    assert_same_rows(hourly_counts(spark, store), sf, social.STREAM_HOURLY_SQL)
    count_batch(parts[1], 10, store)
    count_batch(parts[1], 10, store)
    assert_same_rows(hourly_counts(spark, store), sf, social.STREAM_HOURLY_SQL)


def test_suggestions_count_common_follows(spark, tmp_path):
    rows = [(1, [2, 3, 3, None, 1]), (2, [4, 5, 1]), (3, [5, 4, 2, 9]), (4, None), (5, []), (6, [5])]
    spark.createDataFrame(rows, "account_id long, friend_ids array<long>").write.parquet(f"{tmp_path}/accounts.parquet")
    got = [tuple(r) for r in social.follow_suggestions(spark, str(tmp_path)).orderBy("account_id", "rank").collect()]
    assert got == [(1, 1, 4, 2), (1, 2, 5, 2), (1, 3, 9, 1), (2, 1, 3, 1), (3, 1, 1, 1)]


def test_paths_of_suggestions_are_not_shuffled(spark, sf):
    """Follow lists go to blocks of accounts; the paths between accounts stay in the task that forms them."""
    plan = social.follow_suggestions(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(block" in plan and "hashpartitioning(account_id" not in plan
