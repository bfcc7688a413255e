"""Seeded, partition-independent splits and folds.

Every row's place is decided by a hash of (seed, id), never by partition
order, so the same seed and ids always give the same split on any cluster.
Exact sizes per class need only the hash at which each part of a class begins.
It is found by counting hashes by their first bits and ranking just those that
share the bits of a wanted one. Rows are then labelled where they are, by
comparing their hash with those few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import join_statistics

#: Bits of the hash that are not counted by; 2**16 ranges remain for each class.
REST_BITS = 48


def seeded_key(id_col: str, seed: int) -> Column:
    """A 64-bit hash of (seed, id): the row's place in a seeded random order."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _with_part(df: DataFrame, strata: str, id_col: str, seed: int, starts: Callable[[Column], list[Column]], name: str) -> DataFrame:
    """Add the row's part of its class: how many of the ``starts``, given for a class of n rows, its position has reached."""
    keys = {"_class": F.xxhash64(strata), "_place": F.struct(seeded_key(id_col, seed).alias("h"), F.col(id_col).alias("id"))}
    rows = df.select(*(c.alias(k) for k, c in keys.items())).withColumn("_range", F.shiftright("_place.h", REST_BITS))
    group = Window.partitionBy("_class")
    counts = rows.groupBy("_class", "_range").agg(F.count("*").alias("n")).select(
        "*", (F.sum("n").over(group.orderBy("_range")) - F.col("n")).alias("_first"), F.sum("n").over(group).alias("_all")
    )
    wanted = counts.withColumn("_start", F.explode(F.array_distinct(F.array(*starts(F.col("_all"))))))
    wanted = wanted.withColumn("_rest", F.col("_start") - F.col("_first")).where((F.col("_rest") >= 0) & (F.col("_rest") < F.col("n")))
    near = join_statistics(rows, wanted.select("_class", "_range", "_start", "_rest"), ["_class", "_range"], "inner")
    at = F.row_number().over(Window.partitionBy("_class", "_start").orderBy("_place")) - 1
    begins = near.withColumn("_at", at).where("_at = _rest").groupBy("_class").agg(F.collect_list("_place").alias("_begins"))
    part = F.size(F.filter("_begins", lambda begin: begin <= F.col("_place")))
    return join_statistics(df.withColumns(keys), begins, ["_class"]).withColumn(name, F.coalesce(part, F.lit(0))).drop("_class", "_place", "_begins")


def stratified_split(
    df: DataFrame, strata: str, id_col: str, test_fraction: float = 0.3, seed: int = 0, name: str = "split"
) -> DataFrame:
    """Label rows 'train' or 'test'; each stratum of n rows gets exactly round(test_fraction * n) test rows."""
    n_test = lambda n: [F.bround(F.lit(test_fraction) * n, 0).cast("long")]
    out = _with_part(df, strata, id_col, seed, n_test, name)
    return out.withColumn(name, F.when(F.col(name) == 0, "test").otherwise("train"))


def stratified_folds(df: DataFrame, strata: str, id_col: str, n_folds: int = 3, seed: int = 0, name: str = "fold") -> DataFrame:
    """Divide the rows of each stratum, in seeded order, into folds 0..n_folds-1 whose sizes differ by one at most."""
    starts = lambda n: [F.floor(n * i / n_folds) for i in range(1, n_folds)]
    return _with_part(df, strata, id_col, seed, starts, name)
