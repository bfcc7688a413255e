"""Loading jobs: birth records from delimited or fixed-width text and purchases from JSON lines.

Each job takes the folder of incoming text files, reads it with a declared
schema, sets aside the lines that do not fit with their raw text, and stores
the typed rows as Parquet partitioned by a date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.text_formats import read_delimited, read_fixed_width, read_json_lines, write_partitioned

NATALITY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("is_male", T.BooleanType()),
        T.StructField("weight_pounds", T.DoubleType()),
        T.StructField("gestation_weeks", T.IntegerType()),
        T.StructField("mother_age", T.IntegerType()),
        T.StructField("plurality", T.IntegerType()),
        T.StructField("mother_married", T.BooleanType()),
        T.StructField("cigarette_use", T.BooleanType()),
    ]
)

# Fixed-width birth record layout: field, width in characters, type.
NATALITY_FIXED_WIDTH = [
    ("year", 4, T.IntegerType()),
    ("month", 2, T.IntegerType()),
    ("day", 2, T.IntegerType()),
    ("state", 2, T.StringType()),
    ("is_male", 1, T.BooleanType()),
    ("weight_pounds", 12, T.DoubleType()),
    ("gestation_weeks", 2, T.IntegerType()),
    ("mother_age", 2, T.IntegerType()),
    ("plurality", 1, T.IntegerType()),
]

PURCHASE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    ]
)


def load_natality_csv(spark: SparkSession, text_dir: str, out_dir: str, rejected_dir: str) -> DataFrame:
    """Read comma-separated birth records, set rejects aside, store the typed rows by year; return them."""
    good, bad = read_delimited(spark, text_dir, NATALITY_SCHEMA)
    bad.write.mode("overwrite").text(rejected_dir)
    write_partitioned(good, out_dir, ["year"])
    stored = spark.read.parquet(out_dir)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in NATALITY_SCHEMA.fields])


def load_natality_fixed_width(spark: SparkSession, text_dir: str) -> DataFrame:
    """Read fixed-width birth record lines into typed columns."""
    return read_fixed_width(spark, text_dir, NATALITY_FIXED_WIDTH)


def load_purchases_json(spark: SparkSession, text_dir: str, out_dir: str, rejected_dir: str) -> DataFrame:
    """Read purchase JSON lines, set malformed lines aside, store typed rows by purchase date; return them."""
    good, bad = read_json_lines(spark, text_dir, PURCHASE_LINE_SCHEMA, required=["product_id", "shop_id"])
    bad.write.mode("overwrite").text(rejected_dir)
    flat = good.select(
        "product_id", "item_type", "shop_id", "ts", "price", "payment_type",
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
    )
    write_partitioned(flat.withColumn("purchase_date", F.to_date("ts")), out_dir, ["purchase_date"])
    return spark.read.parquet(out_dir).drop("purchase_date")
