"""Named Parquet tables in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that a job keeps, or an empty one before its first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_days(df: DataFrame, path: str) -> None:
    """Write ``df`` by its ``day`` column: the days that it holds are replaced, all others stay.

    A day with many rows is divided between tasks, and few files are written for small ones.
    """
    dealt = df.hint("rebalance", "day")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def days_of(df: DataFrame) -> list:
    """The distinct values of ``day``, at most one per calendar day, for reading only their folders."""
    return [r.day for r in df.select("day").where(F.col("day").isNotNull()).distinct().collect()]
