"""Tree models with MLlib: regression scores and a fitted tree's leaves as a table.

Training is MLlib's distributed tree learner (binned features, one pass per
level). Scores are one aggregation over the scored rows. A fitted tree is
at most a few thousand nodes, so walking it on the driver is cheap; the
leaves it yields become SQL conditions that Spark evaluates on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add the vector column ``out`` of the given numeric feature columns."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def regression_scores(scored: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """mse, mae and r2 = 1 - SSE/SST of ``prediction`` against ``label``, per ``by`` group."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.groupBy(*by).agg(
        F.avg((y - p) * (y - p)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n")))
    return agg.select(*by, "mse", "mae", r2.alias("r2"))


def _walk(node, path: list[tuple[int, str, float]], out: list):
    if node.getClass().getSimpleName() == "LeafNode":
        out.append((list(path), float(node.prediction())))
        return
    split = node.split()
    feature, threshold = int(split.featureIndex()), float(split.threshold())
    _walk(node.leftChild(), path + [(feature, "<=", threshold)], out)
    _walk(node.rightChild(), path + [(feature, ">", threshold)], out)


def tree_leaves(model: DecisionTreeRegressionModel) -> list[tuple[list[tuple[int, str, float]], float]]:
    """Every leaf of a fitted regression tree on continuous features: its path of conditions and prediction.

    Leaves are listed left to right; a condition is (feature index, '<=' or '>', threshold).
    """
    out: list = []
    _walk(model._java_obj.rootNode(), [], out)
    return out


def rule_text(path: list[tuple[int, str, float]], names: Sequence[str]) -> str:
    """A leaf's conditions joined with AND, e.g. ``votes <= 1200.5 AND rating > 7.1``."""
    if not path:
        return "TRUE"
    return " AND ".join(f"{names[f]} {op} {t!r}" for f, op, t in path)


def rule_column(path: list[tuple[int, str, float]], names: Sequence[str]) -> Column:
    """A leaf's conditions as a boolean column over the feature columns."""
    cond = F.lit(True)
    for f, op, t in path:
        x = F.col(names[f]).cast("double")
        cond = cond & (x <= F.lit(t) if op == "<=" else x > F.lit(t))
    return cond


def leaf_of(leaves: list, names: Sequence[str]) -> Column:
    """The index of the leaf whose conditions hold, as one CASE expression."""
    expr = None
    for i, (path, _) in enumerate(leaves):
        expr = F.when(rule_column(path, names), i) if expr is None else expr.when(rule_column(path, names), i)
    return expr
