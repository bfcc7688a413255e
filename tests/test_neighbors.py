import numpy as np
import pyarrow as pa

from quarry.operators import neighbors
from quarry.operators.neighbors import nearest_neighbours
from quarry.operators.stats import kernel_density


def test_neighbours_of_outliers_ties_and_small_groups(spark):
    """Far queries, equal distances, fewer training rows than neighbours, and rows without a usable feature."""
    rng = np.random.default_rng(1)
    train = [("a", i, *map(float, rng.integers(-5, 6, 2)), float(i % 2), i % 3) for i in range(300)]
    train += [("a", 900, 1e7, -1e7, 0.0, 1), ("b", 0, 0.0, 0.0, 0.0, 1), ("b", 1, 3.0, 0.0, 1.0, 2), ("b", 2, float("nan"), 0.0, 0.0, 0), ("b", 3, None, 0.0, 0.0, 0)]
    queries = [("a", i, *map(float, rng.integers(-5, 6, 2)), 0.0) for i in range(40)]
    queries += [("a", 100, 1e9, 0.0, 1.0), ("a", 101, 2e7, 1.0, 0.0), ("b", 0, 50.0, 1.0, 0.0), ("b", 1, None, 0.0, 0.0), ("b", 2, float("inf"), 0.0, 0.0), ("c", 0, 0.0, 0.0, 0.0)]
    want = set()
    for group, q, *at in queries:
        if None in at or not np.isfinite(at).all():
            continue
        rows = [(sum((a - b) ** 2 for a, b in zip(at, r[2:5])), r[1], r[5]) for r in train if r[0] == group and None not in r and np.isfinite(r[2:5]).all()]
        want |= {(group, q, rank, t, label) for rank, (_, t, label) in enumerate(sorted(rows)[:4], start=1)}
    got = nearest_neighbours(
        spark.createDataFrame(queries, "grp string, qid long, x double, y double, flag double"),
        spark.createDataFrame(train, "grp string, tid long, x double, y double, flag double, label int"),
        "grp", ["x", "y"], ["flag"], 4,
    )
    assert {(r.grp, r.qid, r.rank, r.tid, r.label) for r in got.collect()} == want


def test_density_equals_the_formula(spark):
    values = np.random.default_rng(2).standard_normal(3000).round(3)
    table = spark.createDataFrame(pa.table({"v": [*values.tolist(), None]})).repartition(5)
    rows = kernel_density(table, "v", points=50).orderBy("point_no").collect()
    width = 1.06 * values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * width, values.max() + 3 * width, 50)
    want = np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2).sum(axis=1) / (len(values) * width * np.sqrt(2 * np.pi))
    assert np.allclose([r.x for r in rows], grid) and np.allclose([r.density for r in rows], want)
    assert kernel_density(table.where("v is null"), "v").count() == kernel_density(table.selectExpr("1.0 AS v"), "v").count() == 0


def test_parts_of_a_crowded_block_give_the_same_neighbours(spark, monkeypatch):
    """A block with more training points than a task may hold is divided, and the best of its parts are merged."""
    monkeypatch.setattr(neighbors, "PART_ROWS", 7)
    at = np.random.default_rng(4).integers(0, 4, 80).astype(float).tolist()
    train = spark.createDataFrame([(0, i, x, 0) for i, x in enumerate(at)], "grp int, tid long, x double, label int")
    got = nearest_neighbours(train.withColumnRenamed("tid", "qid"), train, "grp", ["x"], [], 3).collect()
    want = {(q, rank, t) for q, x in enumerate(at) for rank, (_, t) in enumerate(sorted((abs(x - y), t) for t, y in enumerate(at))[:3], start=1)}
    assert len(got) == len(want) and {(r.qid, r["rank"], r.tid) for r in got} == want
