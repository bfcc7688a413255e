"""Training batches of texts of similar length.

Texts in one batch are padded to one length. The lengths to pad to are chosen by
dynamic programming over the histogram of all lengths, so that the padding of
the whole corpus is as small as that number of lengths allows. Inside each
length bucket, batches are filled up to a budget of padded tokens.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

BUCKETS = 16
BUDGET = 32_768
STEPS = 256
SHARD = 10_000
LEAST_SHARDS = 4096


def word_count(text: Column) -> Column:
    """The words of a text, a length that needs no tokenizer; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def rounded_length(length: Column) -> Column:
    """The length, rounded up so that each doubling has at most STEPS different values; short lengths stay exact."""
    step = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(math.log2(STEPS))).cast("long"))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The padded lengths, at most ``buckets``, that give the fewest padded tokens in all.

    ``lengths`` are distinct and ascending. The last one is always a boundary.
    """
    n = len(lengths)
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    best, choices = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        now, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        now[0] = 0
        for end in range(1, n + 1):
            total = best[:end] + lengths[end - 1] * (before[end] - before[:end])
            choice[end] = total.argmin()
            now[end] = total[choice[end]]
        choices.append(choice)
        best = now
    ends, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        ends.append(int(lengths[end - 1]))
        end = int(choice[end])
    return ends[::-1]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """All rows and columns of ``docs``, with ``pack_length, pack_padded, pack_batch, pack_slot``.

    ``length`` gives the tokens of a row. Rows are padded to ``pack_padded``
    tokens, and a batch ``(pack_padded, pack_batch)`` has rows in slots 0, 1, ...
    for at most ``budget`` padded tokens; all batches of a bucket but its last
    are full. A text longer than the budget is a batch of its own and stays
    whole. A row of null or zero length needs no padding and gets padded length
    0, batch and slot null. Repeated rows are packed each for itself.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    sized = docs.select(F.struct(*own).alias("row"), F.coalesce(length.cast("long"), F.lit(0)).alias("pack_length"), F.xxhash64(*own).alias("_key"))
    lengths = stored(sized.select("_key", "pack_length"), "lengths")
    histogram = lengths.where("pack_length > 0").groupBy(rounded_length(F.col("pack_length")).alias("rounded")).count().orderBy("rounded").collect()
    if not histogram:
        return sized.select("row.*", "pack_length", F.lit(0).cast("long").alias("pack_padded"), F.lit(None).cast("long").alias("pack_batch"), F.lit(None).cast("int").alias("pack_slot"))
    ends = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    # Boundaries are rounded lengths, so a length is below one exactly if its rounded length is.
    # Never null: a null check on the join key would repeat the whole expression in a filter.
    padded = F.when(F.col("pack_length") == 0, F.lit(0))
    for end in ends[:-1]:
        padded = padded.when(F.col("pack_length") <= end, F.lit(end))
    padded = padded.otherwise(F.lit(ends[-1])).cast("long")

    shards = max(LEAST_SHARDS, math.ceil(sum(r[1] for r in histogram) / SHARD))
    shard = F.pmod("_key", F.lit(shards))
    sized = sized.withColumns({"pack_padded": padded, "_shard": shard})
    counts = lengths.groupBy(shard.alias("_shard"), padded.alias("pack_padded")).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("pack_padded").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select("_shard", "pack_padded", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")), "offsets")
    place = F.row_number().over(Window.partitionBy("_shard", "pack_padded").orderBy("_key")) - 1 + F.col("_before")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("pack_padded")))
    filled = F.col("pack_padded") > 0
    placed = sized.join(offsets, ["_shard", "pack_padded"]).withColumn("_place", place)
    return placed.select(
        "row.*", "pack_length", "pack_padded",
        F.when(filled, F.floor(F.col("_place") / per_batch)).cast("long").alias("pack_batch"),
        F.when(filled, F.col("_place") % per_batch).cast("int").alias("pack_slot"),
    )
