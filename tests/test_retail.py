import pytest

from quarry.plans import retail
from tests.conftest import assert_same_rows

CASES = [
    (retail.top_products, retail.TOP_PRODUCTS_SQL),
    (retail.type_share, retail.TYPE_SHARE_SQL),
    (retail.top_per_type, retail.TOP_PER_TYPE_SQL),
    (retail.above_mean_price, retail.ABOVE_MEAN_PRICE_SQL),
    (retail.busiest_shop, retail.BUSIEST_SHOP_SQL),
    (retail.top_revenue_shop, retail.TOP_REVENUE_SHOP_SQL),
    (retail.purchase_areas, retail.PURCHASE_AREAS_SQL),
    (retail.top_paypal_area, retail.TOP_PAYPAL_AREA_SQL),
    (retail.top_per_area, retail.TOP_PER_AREA_SQL),
    (retail.lowest_revenue_area, retail.LOWEST_REVENUE_AREA_SQL),
    (retail.stock_shortfall, retail.STOCK_SHORTFALL_SQL),
    (retail.duplicate_flags, retail.DUPLICATE_FLAGS_SQL),
    (retail.price_terciles, retail.PRICE_TERCILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_duplicate_flags_laws(spark, sf):
    out = retail.duplicate_flags(spark, sf)
    rows = spark.read.parquet(f"{sf}/purchases.parquet")
    assert out.count() == rows.count()
    assert out.filter("not is_repeat").count() == rows.distinct().count()
