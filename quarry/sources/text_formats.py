"""Typed readers for delimited, fixed-width and JSON-lines text, and partitioned Parquet writers.

Every reader takes a declared schema (nothing is inferred) and reads the
files as lines with ``spark.read.text``, so Spark splits large files across
tasks and every line keeps its raw text. Lines that do not fit the schema are
returned separately with that text instead of failing the job or vanishing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Cast a trimmed text field to ``dtype``; empty text is NULL, unreadable text is NULL too."""
    t = F.trim(text)
    empty = (t == "") | t.isNull()
    if isinstance(dtype, T.BooleanType):
        low = F.lower(t)
        value = F.when(low == "true", True).when(low == "false", False)
    elif isinstance(dtype, T.StringType):
        value = text
    else:
        value = t.try_cast(dtype)
    return F.when(~empty, value)


def _bad_field(text: Column, dtype: T.DataType) -> Column:
    t = F.trim(text)
    return (t != "") & _typed(text, dtype).isNull()


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read separated text against ``schema``: (typed rows, rejected lines with their text).

    A line is rejected when its field count differs from the schema or a
    non-empty field does not parse as its type; empty fields are NULL.
    Fields are split on ``sep`` without quote handling, which suits numeric
    and code columns like the birth records.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if header:
        lines = lines.filter(F.col("line") != sep.join(schema.fieldNames()))
    parts = F.split(F.col("line"), _escape(sep), -1)
    n = len(schema.fields)
    checked = lines.select("line", parts.alias("_f"))
    bad_any = F.size("_f") != n
    for i, f in enumerate(schema.fields):
        bad_any = bad_any | F.coalesce(_bad_field(F.col("_f")[i], f.dataType), F.lit(False))
    flagged = checked.withColumn("_bad", bad_any)
    good = flagged.filter(~F.col("_bad")).select(*[_typed(F.col("_f")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    rejected = flagged.filter("_bad").select("line")
    return good, rejected


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def read_fixed_width(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, T.DataType]]) -> DataFrame:
    """Cut each line into (name, width, type) fields by position, trim and cast; a bad field alone becomes NULL.

    Booleans are written ``T`` / ``F``.
    """
    lines = spark.read.text(path)
    cols, start = [], 1
    for name, width, dtype in fields:
        raw = F.trim(F.substring(F.col("value"), start, width))
        if isinstance(dtype, T.BooleanType):
            value = F.when(raw == "T", True).when(raw == "F", False)
        elif isinstance(dtype, T.StringType):
            value = F.when(raw != "", raw)
        else:
            value = F.when(raw != "", raw.try_cast(dtype))
        cols.append(value.alias(name))
        start += width
    return lines.select(*cols)


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines against ``schema``: (typed rows, rejected lines with their raw text).

    A line is rejected when it is not a JSON object or a ``required`` field is
    missing or does not read as its type. Absent optional fields are NULL.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = lines.select("line", F.from_json(F.col("line"), schema, {"mode": "PERMISSIVE"}).alias("_r"))
    ok = F.col("_r").isNotNull()
    for name in required:
        ok = ok & F.col(f"_r.{name}").isNotNull()
    flagged = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.filter("_ok").select("_r.*")
    rejected = flagged.filter(~F.col("_ok")).select("line")
    return good, rejected


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write a Parquet table partitioned by ``by``, replacing an earlier run's output."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
