"""Shop purchase feed: product rankings, shop and area revenue, stock shortfall.

Inputs are the ``purchases`` feed (one row per delivered purchase event, with
redelivered identical copies counted as rows) and ``stock`` (one counted
quantity per product, as text). Counting happens before any join or ranking,
so a product holding a large share of the rows is combined map-side and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.geo import longitude_band
from quarry.functions.text import strip_outer_space
from quarry.operators.binning import cut_quantile_edges
from quarry.operators.relational import (
    above_mean,
    count_by,
    count_copies,
    expand_copies,
    share_of_total,
    top_k,
    top_n_per_group,
)
from quarry.operators.stats import exact_mean
from quarry.session import run_folder, stored
from quarry.sources.tables import days_of, read_table, read_written, replace_days

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("counted_at", T.TimestampNTZType()),
    ]
)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def with_area(df: DataFrame) -> DataFrame:
    """Add the longitude band of each purchase as ``area``."""
    return df.withColumn("area", longitude_band(F.col("location.lon")))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most purchase rows; equal counts by product_id descending."""
    counts = count_by(purchases(spark, data_dir), ["product_id"], "n_purchases")
    ranked = top_k(counts, [F.desc("n_purchases"), F.desc("product_id")], k)
    return ranked.select("product_id", "n_purchases", F.col("rank").cast("int"))


TOP_PRODUCTS_SQL = """
SELECT product_id, n_purchases,
       CAST(row_number() OVER (ORDER BY n_purchases DESC, product_id DESC) AS INTEGER) AS rank
FROM (SELECT product_id, count(*) AS n_purchases FROM purchases GROUP BY product_id)
QUALIFY rank <= 10
"""


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchase rows per item type."""
    counts = count_by(purchases(spark, data_dir), ["item_type"], "n_purchases")
    return share_of_total(counts, "n_purchases").select("item_type", "n_purchases", "share")


TYPE_SHARE_SQL = """
SELECT item_type, count(*) AS n_purchases, count(*) / (SELECT count(*) FROM purchases) AS share
FROM purchases GROUP BY item_type
"""


def top_per_type(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased products per item type; ties by product_id ascending."""
    counts = count_by(purchases(spark, data_dir), ["item_type", "product_id"], "n_purchases")
    ranked = top_n_per_group(counts, ["item_type"], [F.desc("n_purchases"), F.asc("product_id")], n)
    return ranked.select("item_type", "product_id", "n_purchases", F.col("rank").cast("int"))


TOP_PER_TYPE_SQL = """
SELECT item_type, product_id, n_purchases,
       CAST(row_number() OVER (PARTITION BY item_type ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank
FROM (SELECT item_type, product_id, count(*) AS n_purchases FROM purchases GROUP BY item_type, product_id)
QUALIFY rank <= 3
"""


def above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row priced strictly above the mean price of all rows."""
    rows = purchases(spark, data_dir).select("product_id", "item_type", "price")
    return above_mean(rows, "price")


ABOVE_MEAN_PRICE_SQL = """
SELECT product_id, item_type, price FROM purchases
WHERE price > (SELECT avg(price) FROM purchases)
"""


def busiest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop with the most purchase rows; ties to the smallest shop_id."""
    counts = count_by(purchases(spark, data_dir), ["shop_id"], "n_purchases")
    return top_k(counts, [F.desc("n_purchases"), F.asc("shop_id")], 1).select("shop_id", "n_purchases")


BUSIEST_SHOP_SQL = """
SELECT shop_id, count(*) AS n_purchases FROM purchases GROUP BY shop_id
ORDER BY n_purchases DESC, shop_id LIMIT 1
"""


def top_revenue_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop with the highest summed price; ties to the smallest shop_id."""
    revenue = purchases(spark, data_dir).groupBy("shop_id").agg(F.sum("price").alias("revenue"))
    known = revenue.filter(F.col("revenue").isNotNull())
    return top_k(known, [F.desc("revenue"), F.asc("shop_id")], 1).select("shop_id", "revenue")


TOP_REVENUE_SHOP_SQL = """
SELECT shop_id, sum(price) AS revenue FROM purchases GROUP BY shop_id
HAVING sum(price) IS NOT NULL ORDER BY revenue DESC, shop_id LIMIT 1
"""


def purchase_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row labelled with its longitude band."""
    return with_area(purchases(spark, data_dir)).select(
        "product_id", "shop_id", "ts", "price", "payment_type", F.col("location.lon").alias("lon"), "area"
    )


_AREA_SQL = """CASE WHEN location.lon IS NULL THEN NULL
            WHEN location.lon < -108 THEN 'area 1' WHEN location.lon < -36 THEN 'area 2'
            WHEN location.lon < 36 THEN 'area 3' WHEN location.lon < 108 THEN 'area 4'
            ELSE 'area 5' END"""

PURCHASE_AREAS_SQL = f"""
SELECT product_id, shop_id, ts, price, payment_type, location.lon AS lon, {_AREA_SQL} AS area
FROM purchases
"""


def top_paypal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longitude band with the most purchases paid with exactly 'paypal'."""
    paid = with_area(purchases(spark, data_dir).filter(F.col("payment_type") == "paypal"))
    counts = count_by(paid.filter(F.col("area").isNotNull()), ["area"], "n_purchases")
    return top_k(counts, [F.desc("n_purchases"), F.asc("area")], 1).select("area", "n_purchases")


TOP_PAYPAL_AREA_SQL = f"""
SELECT area, count(*) AS n_purchases
FROM (SELECT {_AREA_SQL} AS area FROM purchases WHERE payment_type = 'paypal')
WHERE area IS NOT NULL GROUP BY area ORDER BY n_purchases DESC, area LIMIT 1
"""


def top_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased products per longitude band; ties by product_id."""
    banded = with_area(purchases(spark, data_dir)).filter(F.col("area").isNotNull())
    counts = count_by(banded, ["area", "product_id"], "n_purchases")
    ranked = top_n_per_group(counts, ["area"], [F.desc("n_purchases"), F.asc("product_id")], n)
    return ranked.select("area", "product_id", "n_purchases", F.col("rank").cast("int"))


TOP_PER_AREA_SQL = f"""
SELECT area, product_id, n_purchases,
       CAST(row_number() OVER (PARTITION BY area ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank
FROM (SELECT area, product_id, count(*) AS n_purchases
      FROM (SELECT {_AREA_SQL} AS area, product_id FROM purchases) WHERE area IS NOT NULL
      GROUP BY area, product_id)
QUALIFY rank <= 3
"""


def lowest_revenue_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longitude band with the smallest summed price; ties to the smaller label."""
    banded = with_area(purchases(spark, data_dir)).filter(F.col("area").isNotNull())
    revenue = banded.groupBy("area").agg(F.sum("price").alias("revenue"))
    return top_k(revenue, [F.asc_nulls_last("revenue"), F.asc("area")], 1).select("area", "revenue")


LOWEST_REVENUE_AREA_SQL = f"""
SELECT area, sum(price) AS revenue
FROM (SELECT {_AREA_SQL} AS area, price FROM purchases) WHERE area IS NOT NULL
GROUP BY area ORDER BY revenue ASC NULLS LAST, area LIMIT 1
"""


def whole_quantity() -> Column:
    """The stocked quantity as a number; NULL where its text is anything but digits that fit a bigint."""
    text = strip_outer_space(F.col("quantity"))
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def split_stock(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid stock counts (whole numbers of digits after trimming that fit a bigint) and the rows set aside.

    The second frame keeps the raw quantity text of every rejected row.
    """
    checked = stock.withColumn("_valid", whole_quantity().isNotNull())
    good = checked.filter("_valid").select("product_id", whole_quantity().alias("quantity"), "counted_at")
    bad = checked.filter(~F.col("_valid")).select("product_id", F.col("quantity").alias("raw_quantity"))
    return good, bad


def read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock table read with its declared schema, quantity kept as text."""
    return spark.read.schema(STOCK_SCHEMA).parquet(f"{data_dir.rstrip('/')}/stock.parquet")


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought more times than their valid stocked quantity.

    Stock rows with an invalid quantity are written to ``rejected-stock`` in the shared folder, with the raw text.
    """
    counts = count_by(purchases(spark, data_dir), ["product_id"], "n_purchases")
    good, bad = split_stock(read_stock(spark, data_dir))
    stored(bad, "rejected-stock")
    joined = counts.join(good.select("product_id", "quantity"), "product_id")
    return joined.filter(F.col("n_purchases") > F.col("quantity")).select("product_id", "n_purchases", "quantity")


STOCK_SHORTFALL_SQL = """
WITH c AS (SELECT product_id, count(*) AS n_purchases FROM purchases GROUP BY product_id),
     s AS (SELECT product_id, CAST(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS quantity
           FROM stock WHERE regexp_matches(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$'))
SELECT c.product_id, c.n_purchases, s.quantity FROM c JOIN s USING (product_id)
WHERE c.n_purchases > s.quantity
"""


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row numbered within its group of identical copies.

    Copies are counted per distinct row (combined map-side) and expanded back,
    so a row delivered very many times never sits in one window partition.
    """
    counted = count_copies(purchases(spark, data_dir), "_n")
    numbered = expand_copies(counted, "_n", "copy_no")
    return numbered.select(
        "product_id", "shop_id", "ts", "price", "payment_type", "copy_no", (F.col("copy_no") > 1).alias("is_repeat")
    )


DUPLICATE_FLAGS_SQL = """
SELECT product_id, shop_id, ts, price, payment_type,
       CAST(row_number() OVER (PARTITION BY product_id, item_type, shop_id, ts, price, payment_type,
                                            location.lat, location.lon, location IS NULL) AS INTEGER) AS copy_no,
       copy_no > 1 AS is_repeat
FROM purchases
"""


def price_terciles(spark: SparkSession, data_dir: str, q: int = 3) -> DataFrame:
    """Each product's mean price and its quantile bin over products (0 = cheapest)."""
    means = (
        purchases(spark, data_dir)
        .groupBy("product_id")
        .agg(exact_mean(F.col("price")).alias("mean_price"))
        .filter(F.col("mean_price").isNotNull())
    )
    binned = cut_quantile_edges(means, "mean_price", q, "tercile")
    return binned.select("product_id", "mean_price", "tercile")


PRICE_TERCILES_SQL = """
WITH m AS (SELECT product_id, avg(price) AS mean_price FROM purchases GROUP BY product_id HAVING avg(price) IS NOT NULL),
     e AS (SELECT list_distinct(quantile_cont(mean_price, [0, 1/3, 2/3, 1])) AS edges FROM m),
     s AS (SELECT list_sort(edges) AS edges FROM e)
SELECT product_id, mean_price,
       CAST(len(list_filter(s.edges[2:len(s.edges) - 1], lambda x: x < mean_price)) AS INTEGER) AS tercile
FROM m, s
"""


PURCHASE_SCHEMA = (
    "product_id long, item_type string, shop_id long, ts timestamp_ntz, price double, payment_type string, "
    "location struct<lat: double, lon: double>, day date"
)
DAILY_SALES_SCHEMA = "shop_id long, n_purchases long, n_unpriced long, revenue double, day date"


def load_sales(delivery: DataFrame, store: str) -> None:
    """Add a delivery of purchases to ``store`` and bring the daily sales there up to date.

    A delivery may be late, overlap earlier ones or arrive again. ``deliveries``
    keeps all of them in the order of their times, so that reading a few days skips
    most files. The days of the new one are counted again from the distinct
    purchases of all deliveries and replaced in ``sales``; no other day is read or
    written. If a load fails, running it again completes it.
    """
    spark = delivery.sparkSession
    new = delivery.withColumn("day", F.to_date("ts")).where(F.col("day").isNotNull())
    new.repartitionByRange("ts").sortWithinPartitions("ts").write.mode("append").parquet(f"{store}/deliveries")
    days = days_of(new)
    rows = read_written(spark, f"{store}/deliveries", PURCHASE_SCHEMA).where(F.col("day").isin(days)).distinct()
    sales = rows.groupBy("shop_id", "day").agg(
        F.count("*").alias("n_purchases"), F.count_if(F.col("price").isNull()).alias("n_unpriced"), F.sum("price").alias("revenue")
    )
    replace_days(sales, f"{store}/sales")


def daily_sales(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Purchases, unpriced purchases and revenue of every shop and day, after loading the feed into ``store``."""
    store = store or run_folder(spark, "daily-sales")
    load_sales(purchases(spark, data_dir), store)
    sales = read_written(spark, f"{store}/sales", DAILY_SALES_SCHEMA)
    return sales.select("shop_id", "day", "n_purchases", "n_unpriced", "revenue")


DAILY_SALES_SQL = """
SELECT shop_id, CAST(ts AS DATE) AS day, count(*) AS n_purchases, count(*) - count(price) AS n_unpriced, sum(price) AS revenue
FROM (SELECT DISTINCT * FROM purchases) GROUP BY ALL
"""


COVER_DAYS = 90


def stock_cover(spark: SparkSession, data_dir: str, days: int = COVER_DAYS) -> DataFrame:
    """How many days each product's counted stock lasts at the pace of the ``days`` before the count.

    Purchases delivered more than once count once, and are counted by product and time before they meet the stock.
    """
    stock = read_stock(spark, data_dir).select("product_id", "counted_at", whole_quantity().alias("quantity"))
    sold = purchases(spark, data_dir).distinct().groupBy("product_id", "ts").agg(F.count("*").alias("n"))
    span = (F.col("ts") >= F.col("counted_at") - F.make_dt_interval(F.lit(days))) & (F.col("ts") < F.col("counted_at"))
    recent = sold.join(stock.select("product_id", "counted_at"), "product_id").where(span).groupBy("product_id").agg(F.sum("n").alias("n_recent"))
    left = F.when(F.col("n_recent") > 0, F.col("quantity") * F.lit(float(days)) / F.col("n_recent"))
    return stock.join(recent, "product_id", "left").fillna(0, subset=["n_recent"]).select("product_id", "counted_at", "quantity", "n_recent", left.alias("days_left"))


STOCK_COVER_SQL = """
WITH s AS (SELECT product_id, counted_at, regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') AS q FROM stock),
v AS (SELECT product_id, counted_at, CASE WHEN regexp_matches(q, '^[0-9]+$') THEN TRY_CAST(q AS BIGINT) END AS quantity FROM s),
r AS (SELECT v.product_id, count(*) AS n FROM v JOIN (SELECT DISTINCT * FROM purchases) p ON p.product_id = v.product_id
      AND p.ts >= v.counted_at - INTERVAL 90 DAY AND p.ts < v.counted_at GROUP BY 1)
SELECT product_id, counted_at, quantity, coalesce(n, 0) AS n_recent, CASE WHEN n > 0 THEN quantity * 90.0::DOUBLE / n END AS days_left
FROM v LEFT JOIN r USING (product_id)
"""
