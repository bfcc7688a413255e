"""Stroke patients: cleaning, encoding, splits, nearest-neighbour classification and evaluation.

Input ``patients`` has one row per patient (unique ``id``) with a 0/1
``stroke`` label. Group statistics (medians, means, codes) are small
aggregates joined back to the rows; classifiers are evaluated with seeded,
partition-independent folds; the k-nearest-neighbour scoring is exact and compares
only patients of neighbouring blocks (see ``quarry.operators.neighbors``), never all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.binning import cut_breaks
from quarry.operators.neighbors import nearest_neighbours
from quarry.operators.ordering import running_totals
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.relational import join_statistics
from quarry.operators.sampling import stratified_folds, stratified_split
from quarry.session import stored
from quarry.sources.tables import read_table

CATEGORICAL = ["gender", "ever_married", "work_type", "residence_type", "smoking_status"]
# Left-closed BMI class breaks: underweight, normal, overweight, obese.
BMI_BREAKS = (18.5, 25.0, 30.0)
KNN_GRID_FEATURES = ["age", "avg_glucose_level", "bmi"]
KNN_FLAG_FEATURES = ["hypertension", "heart_disease"]
KNN_KS = list(range(1, 20, 2))
KNN_FOLDS = 3
KNN_K = 7
THRESHOLDS = (0.3, 0.6)
UNKNOWN_SMOKING = "Unknown"
SMOKING_FEATURES = [
    "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type", "residence_type",
    "avg_glucose_level", "bmi",
]
SMOKING_TREE_DEPTH = 4
SMOKING_TREE_DEPTHS = range(1, 10)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def bmi_group_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's BMI over the median BMI of their gender."""
    rows = patients(spark, data_dir)
    medians = exact_quantiles(rows, ["bmi"], [0.5], by=["gender"]).select("gender", F.col("quantiles")[0].alias("median_bmi"))
    joined = join_statistics(rows, medians, ["gender"])
    ratio = F.when(F.col("median_bmi") != 0, F.col("bmi") / F.col("median_bmi"))
    return joined.select("id", "gender", "bmi", "median_bmi", ratio.alias("ratio"))


BMI_GROUP_RATIO_SQL = """
WITH m AS (SELECT gender, median(bmi) AS median_bmi FROM patients GROUP BY gender)
SELECT id, gender, bmi, median_bmi, CASE WHEN median_bmi <> 0 THEN bmi / median_bmi END AS ratio
FROM patients LEFT JOIN m USING (gender)
"""


def bmi_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing BMI filled with the gender's mean BMI, flagged, and classed by the standard breaks."""
    rows = patients(spark, data_dir)
    means = rows.groupBy("gender").agg(F.avg("bmi").alias("_group_mean"))
    filled = F.coalesce(F.col("bmi"), F.col("_group_mean"))
    out = join_statistics(rows, means, ["gender"]).select(
        "id", filled.alias("bmi_filled"), F.col("bmi").isNull().alias("imputed")
    )
    return out.withColumn("bmi_class", cut_breaks(F.col("bmi_filled"), BMI_BREAKS))


BMI_IMPUTE_SQL = """
WITH m AS (SELECT gender, avg(bmi) AS g FROM patients GROUP BY gender),
f AS (SELECT id, coalesce(bmi, g) AS bmi_filled, bmi IS NULL AS imputed FROM patients LEFT JOIN m USING (gender))
SELECT id, bmi_filled, imputed,
       CAST(CASE WHEN bmi_filled IS NULL THEN NULL WHEN bmi_filled < 18.5 THEN 0 WHEN bmi_filled < 25 THEN 1
                 WHEN bmi_filled < 30 THEN 2 ELSE 3 END AS INTEGER) AS bmi_class
FROM f
"""


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report_of(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means, for 0/1 columns."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("rows"),
    )
    tp, fp, tn, fn, rows = (F.col(x) for x in ("tp", "fp", "tn", "fn", "rows"))
    accuracy = _ratio((tp + tn).cast("double"), rows)

    def cls(name: str, hit: Column, predicted: Column, support: Column) -> Column:
        prec = _ratio(hit.cast("double"), predicted)
        rec = _ratio(hit.cast("double"), support)
        f1 = _ratio(2 * prec * rec, prec + rec)
        return F.struct(
            F.lit(name).alias("class"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    per = c.select(
        cls("0", tn, tn + fn, tn + fp).alias("c0"), cls("1", tp, tp + fp, tp + fn).alias("c1"), accuracy.alias("accuracy"),
        "rows",
    )
    c0, c1 = F.col("c0"), F.col("c1")
    total = F.col("rows")

    def mean(name: str, w0: Column, w1: Column, den: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            *[_ratio(c0[m] * w0 + c1[m] * w1, den).alias(m) for m in ("precision", "recall", "f1")],
            total.cast("bigint").alias("support"),
        )

    macro = mean("macro avg", F.lit(1.0), F.lit(1.0), F.lit(2.0))
    weighted = mean("weighted avg", c0["support"].cast("double"), c1["support"].cast("double"), total.cast("double"))
    out = per.select(F.explode(F.array(c0, c1, macro, weighted)).alias("_r"), "accuracy")
    return out.select("_r.class", "_r.precision", "_r.recall", "_r.f1", "_r.support", "accuracy")


def classification_report(spark: SparkSession, data_dir: str, prediction: str = "hypertension") -> DataFrame:
    """Classification report of a 0/1 patient column taken as a prediction of stroke."""
    return classification_report_of(patients(spark, data_dir), "stroke", prediction)


CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE stroke = 1 AND hypertension = 1) AS tp,
                  count(*) FILTER (WHERE stroke = 0 AND hypertension = 1) AS fp,
                  count(*) FILTER (WHERE stroke = 0 AND hypertension = 0) AS tn,
                  count(*) FILTER (WHERE stroke = 1 AND hypertension = 0) AS fn, count(*) AS n FROM patients),
k AS (SELECT '0' AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall, tn + fp AS support, (tp + tn) / n AS accuracy, n FROM c
      UNION ALL
      SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
             tp + fn, (tp + tn) / n, n FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM k)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support, accuracy FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT), any_value(accuracy) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT), any_value(accuracy) FROM f
"""


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes 0..k-1 for the distinct non-null values of each column, in code-point order, with row counts."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_v")
    ).select("_v.column_name", "_v.value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return counts.select("column_name", "value", code.cast("int").alias("code"), "n")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of every categorical patient attribute with the value each stands for."""
    return label_codes(patients(spark, data_dir), CATEGORICAL)


LABEL_ENCODE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value,
       CAST(row_number() OVER (ORDER BY {c} COLLATE "binary") - 1 AS INTEGER) AS code, count(*) AS n
FROM patients WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in CATEGORICAL
)


def encode_columns(df: DataFrame, codes: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col><suffix>`` from a code table made by :func:`label_codes`."""
    out = df
    for c in cols:
        table = codes.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}{suffix}"))
        out = join_statistics(out, table, [c])
    return out


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of age, glucose and BMI with population standard deviations."""
    rows = patients(spark, data_dir)
    cols = {"age": "age_z", "avg_glucose_level": "glucose_z", "bmi": "bmi_z"}
    stats = rows.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    joined = rows.join(stats)
    zs = [
        F.when(F.col(c).isNotNull(), F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(0.0)).alias(z)
        for c, z in cols.items()
    ]
    return joined.select("id", *zs)


STANDARDIZE_SQL = """
WITH s AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(avg_glucose_level) AS mg, stddev_pop(avg_glucose_level) AS sg,
                  avg(bmi) AS mb, stddev_pop(bmi) AS sb FROM patients)
SELECT id, CASE WHEN age IS NULL THEN NULL WHEN sa > 0 THEN (age - ma) / sa ELSE 0 END AS age_z,
       CASE WHEN avg_glucose_level IS NULL THEN NULL WHEN sg > 0 THEN (avg_glucose_level - mg) / sg ELSE 0 END AS glucose_z,
       CASE WHEN bmi IS NULL THEN NULL WHEN sb > 0 THEN (bmi - mb) / sb ELSE 0 END AS bmi_z
FROM patients, s
"""


def split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Seeded stratified train/test split of patients by stroke."""
    rows = patients(spark, data_dir).select("id", "stroke")
    return stratified_split(rows, "stroke", "id", test_fraction, seed).select("id", "stroke", "split")


def work_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every (work_type, stroke) pair of present values, with joint and conditional shares.

    Both columns are never NULL. The few distinct labels travel as one small
    array that each work type expands, so no table is multiplied by another.
    """
    rows = patients(spark, data_dir).select("work_type", "stroke")
    counts = rows.groupBy("work_type", "stroke").agg(F.count(F.lit(1)).alias("n"))
    labels = rows.agg(F.array_sort(F.collect_set("stroke")).alias("_labels"), F.count(F.lit(1)).alias("_all"))
    grid = rows.select("work_type").distinct().join(labels).select("work_type", F.explode("_labels").alias("stroke"), "_all")
    full = grid.join(counts, ["work_type", "stroke"], "left").select(
        "work_type", "stroke", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "_all"
    )
    by_stroke = Window.partitionBy("stroke")
    by_work = Window.partitionBy("work_type")
    return full.select(
        "work_type",
        "stroke",
        "n",
        (F.col("n") / F.col("_all")).alias("joint"),
        (F.col("n") / F.sum("n").over(by_stroke)).alias("p_work_given_stroke"),
        (F.col("n") / F.sum("n").over(by_work)).alias("p_stroke_given_work"),
    )


WORK_CROSSTAB_SQL = """
WITH c AS (SELECT work_type, stroke, count(*) AS n FROM patients GROUP BY ALL),
g AS (SELECT w.work_type, s.stroke FROM (SELECT DISTINCT work_type FROM patients) w, (SELECT DISTINCT stroke FROM patients) s),
f AS (SELECT g.work_type, g.stroke, coalesce(c.n, 0) AS n FROM g LEFT JOIN c
      ON g.work_type IS NOT DISTINCT FROM c.work_type AND g.stroke IS NOT DISTINCT FROM c.stroke)
SELECT work_type, stroke, n, n / (SELECT count(*) FROM patients) AS joint,
       n / sum(n) OVER (PARTITION BY stroke) AS p_work_given_stroke,
       n / sum(n) OVER (PARTITION BY work_type) AS p_stroke_given_work
FROM f
"""


def _score_counts(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    """Per distinct non-null score: rows and positives, with running totals from the highest score down."""
    rows = patients(spark, data_dir).filter(F.col(score).isNotNull())
    per = rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stroke") == 1).alias("pos")
    )
    return running_totals(per, "threshold", ["n", "pos"], descending=True)


def precision_recall(spark: SparkSession, data_dir: str, score: str = "avg_glucose_level") -> DataFrame:
    """Precision and recall of predicting stroke when the score is at least each distinct value."""
    cum = _score_counts(spark, data_dir, score)
    positives = cum.select(F.sum("pos")).scalar()
    return cum.select(
        "threshold",
        F.col("n_cum").alias("n_pred"),
        F.col("pos_cum").alias("tp"),
        (F.col("pos_cum") / F.col("n_cum")).alias("precision"),
        _ratio(F.col("pos_cum").cast("double"), positives).alias("recall"),
    )


PRECISION_RECALL_SQL = """
WITH r AS (SELECT CAST(avg_glucose_level AS DOUBLE) AS s, stroke FROM patients WHERE avg_glucose_level IS NOT NULL),
p AS (SELECT count(*) FILTER (WHERE stroke = 1) AS positives FROM r),
t AS (SELECT DISTINCT s AS threshold FROM r)
SELECT threshold, count(*) AS n_pred, count(*) FILTER (WHERE stroke = 1) AS tp,
       count(*) FILTER (WHERE stroke = 1) / count(*) AS precision,
       CASE WHEN any_value(positives) > 0 THEN count(*) FILTER (WHERE stroke = 1) / any_value(positives) ELSE 0 END AS recall
FROM t JOIN r ON r.s >= t.threshold, p GROUP BY threshold
"""


def roc_curve(spark: SparkSession, data_dir: str, score: str = "avg_glucose_level") -> DataFrame:
    """ROC points from the highest score down, with a first point at (0, 0), and the area under them.

    The area is computed as the chance that a positive outranks a negative
    (ties count half), which equals the trapezoid area, from per-score counts.
    """
    cum = _score_counts(spark, data_dir, score).withColumn("neg", F.col("n") - F.col("pos")).withColumn(
        "neg_cum", F.col("n_cum") - F.col("pos_cum")
    )
    totals = cum.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    above_pos = F.col("pos_cum") - F.col("pos")
    wins = cum.select((F.col("neg") * (above_pos + 0.5 * F.col("pos"))).alias("w")).agg(F.sum("w").alias("_W"))
    big_p, big_n = F.col("_P"), F.col("_N")
    auc_row = totals.join(wins).select(
        F.when((big_p > 0) & (big_n > 0), F.col("_W") / big_p / big_n).alias("auc"), "_P", "_N"
    )
    points = cum.join(auc_row).select(
        "threshold",
        _ratio(F.col("neg_cum").cast("double"), big_n).alias("fpr"),
        _ratio(F.col("pos_cum").cast("double"), big_p).alias("tpr"),
        "auc",
    )
    origin = auc_row.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), "auc")
    return origin.unionByName(points)


ROC_CURVE_SQL = """
WITH r AS (SELECT CAST(avg_glucose_level AS DOUBLE) AS s, stroke FROM patients WHERE avg_glucose_level IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE stroke = 1) AS P, count(*) FILTER (WHERE stroke <> 1) AS N FROM r),
pts AS (SELECT t.s AS threshold, count(*) FILTER (WHERE r.stroke <> 1) AS fp, count(*) FILTER (WHERE r.stroke = 1) AS tp
        FROM (SELECT DISTINCT s FROM r) t JOIN r ON r.s >= t.s GROUP BY t.s),
a AS (SELECT CASE WHEN P > 0 AND N > 0 THEN
        (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0 END)
         FROM r p JOIN r q ON p.stroke = 1 AND q.stroke <> 1) / (P * N) END AS auc FROM tot)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr, auc FROM a
UNION ALL
SELECT threshold, CASE WHEN N > 0 THEN fp / N ELSE 0 END, CASE WHEN P > 0 THEN tp / P ELSE 0 END, auc FROM pts, tot, a
"""


def knn_folds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Patients with a BMI, dealt into stratified folds by a seeded order of their ids."""
    rows = patients(spark, data_dir).filter(F.col("bmi").isNotNull())
    features = KNN_GRID_FEATURES + KNN_FLAG_FEATURES
    rows = rows.select("id", "stroke", *[F.col(c).cast("double").alias(c) for c in features])
    return stratified_folds(rows, "stroke", "id", KNN_FOLDS, seed)


def knn_neighbours(spark: SparkSession, data_dir: str, k: int, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The k nearest training rows of every patient, scored by the model of the other folds.

    Each fold is one experiment: its rows are the queries; the other folds
    are the training rows, standardised with their own means and population
    SDs. Returns the neighbour table and the query table (experiment, id, label).
    """
    features = KNN_GRID_FEATURES + KNN_FLAG_FEATURES
    rows = knn_folds(spark, data_dir, seed)
    per_exp = rows.withColumn("exp", F.explode(F.sequence(F.lit(0), F.lit(KNN_FOLDS - 1))))
    is_query = F.col("exp") == F.col("fold")
    stats = per_exp.filter(~is_query).groupBy("exp").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features]
    )
    z = join_statistics(per_exp, stats, ["exp"], "inner").select(
        "exp", "id", "stroke", is_query.alias("_query"),
        *[F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(0.0).alias(c) for c in features],
    )
    queries = z.filter("_query").select("exp", F.col("id").alias("qid"), *features)
    train = z.filter(~F.col("_query")).select("exp", F.col("id").alias("tid"), F.col("stroke").alias("label"), *features)
    nn = nearest_neighbours(queries, train, "exp", KNN_GRID_FEATURES, KNN_FLAG_FEATURES, k)
    labels = z.filter("_query").select("exp", F.col("id").alias("qid"), F.col("stroke").alias("truth"))
    return nn, labels


def knn_sweep(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mean and spread over folds of k-NN accuracy for odd k from 1 to 19.

    One neighbour search with the largest k serves every k: the votes of the
    first k neighbours decide (class 0 on a tie). ``fold_sd`` is the
    population SD of the three fold accuracies.
    """
    nn, labels = knn_neighbours(spark, data_dir, max(KNN_KS), seed)
    ks = F.array(*[F.lit(k) for k in KNN_KS])
    votes = nn.select("exp", "qid", "label", F.explode(F.filter(ks, lambda k: k >= F.col("rank"))).alias("k"))
    per_q = votes.groupBy("exp", "qid", "k").agg(F.sum("label").alias("n1"), F.count(F.lit(1)).alias("nv"))
    pred = F.when(2 * F.col("n1") > F.col("nv"), 1).otherwise(0)
    scored = per_q.join(labels, ["exp", "qid"]).select("exp", "k", (pred == F.col("truth")).cast("double").alias("hit"))
    per_fold = scored.groupBy("exp", "k").agg(F.avg("hit").alias("acc"))
    return per_fold.groupBy(F.col("k").cast("int").alias("k")).agg(
        F.avg("acc").alias("mean_accuracy"), F.stddev_pop("acc").alias("fold_sd")
    )


def knn_cv_predictions(spark: SparkSession, data_dir: str, k: int = KNN_K, seed: int = 0) -> DataFrame:
    """Out-of-fold vote share and prediction of the k-nearest-neighbour classifier for every patient."""
    nn, labels = knn_neighbours(spark, data_dir, k, seed)
    shares = nn.groupBy("exp", "qid").agg((F.sum("label") / F.count(F.lit(1))).alias("prob_1"))
    out = labels.join(shares, ["exp", "qid"], "left")
    return out.select(
        F.col("qid").alias("id"),
        F.col("exp").cast("int").alias("fold"),
        F.col("truth").cast("int").alias("label"),
        "prob_1",
        F.when(F.col("prob_1") > 0.5, 1).otherwise(0).alias("prediction"),
    )


def threshold_report_of(predictions: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Confusion counts and rates of ``prob_1 > t`` against ``label`` for each threshold."""
    t = F.explode(F.array(*[F.lit(float(v)) for v in thresholds])).alias("threshold")
    rows = predictions.select("label", "prob_1", t)
    pred = F.col("prob_1") > F.col("threshold")
    y = F.col("label") == 1
    c = rows.groupBy("threshold").agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return c.select(
        "threshold", "tp", "fp", "tn", "fn",
        _ratio(tp.cast("double"), tp + fp).alias("precision"),
        _ratio(tp.cast("double"), tp + fn).alias("recall"),
        _ratio((tp + tn).cast("double"), tp + fp + tn + fn).alias("accuracy"),
    )


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-of-fold 7-NN vote shares relabelled at strict thresholds 0.3 and 0.6."""
    return threshold_report_of(knn_cv_predictions(spark, data_dir))


def _smoking_rows(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, list[str]]:
    """All patients with the tree's features, their split and status code, and the status that each code stands for.

    Patients of unknown status have the split 'unknown' and no code. A missing BMI is the mean of the training rows.
    """
    rows = patients(spark, data_dir)
    coded = ["gender", "ever_married", "work_type", "residence_type"]
    known = rows.where(F.col("smoking_status") != UNKNOWN_SMOKING)
    parted = stratified_split(known, "smoking_status", "id", 0.3, seed)
    parted = stored(parted.unionByName(rows.where(F.col("smoking_status") == UNKNOWN_SMOKING).withColumn("split", F.lit("unknown"))), "smoking")
    bmi_mean = parted.where("split = 'train'").select(F.avg("bmi")).scalar()
    statuses = [r[0] for r in known.select("smoking_status").distinct().orderBy("smoking_status").collect()]
    label = F.array_position(F.lit(statuses), F.col("smoking_status")) - 1
    design = encode_columns(parted, label_codes(rows, coded), coded).withColumns(
        {"bmi": F.coalesce(F.col("bmi"), bmi_mean), "label": F.when(F.col("split") != "unknown", label).cast("double")}
    )
    features = [f"{c}_code" if c in coded else c for c in SMOKING_FEATURES]
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(design)
    return stored(assembled.select("id", "smoking_status", "split", "label", "features"), "smoking-features"), statuses


def _smoking_tree(rows: DataFrame, depth: int, seed: int) -> DecisionTreeClassificationModel:
    tree = DecisionTreeClassifier(maxDepth=depth, seed=seed, labelCol="label", featuresCol="features")
    return tree.fit(rows.where("split = 'train'"))


def smoking_tree_accuracy(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train and held-out accuracy of smoking-status trees of growing depth, and which of them fills unknown ones."""
    rows, _ = _smoking_rows(spark, data_dir, seed)
    rows = rows.where("split <> 'unknown'")
    scored = [
        _smoking_tree(rows, depth, seed).transform(rows).groupBy("split").agg(
            F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
        ).select(F.lit(depth).alias("max_depth"), "split", "n", "accuracy", F.lit(depth == SMOKING_TREE_DEPTH).alias("used_to_impute"))
        for depth in SMOKING_TREE_DEPTHS
    ]
    return reduce(DataFrame.unionByName, scored)


def smoking_impute(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Unknown smoking status replaced by a depth-4 tree's prediction from the other attributes.

    ``smoking_tree_accuracy`` reports how well that tree predicts known ones.
    """
    rows, statuses = _smoking_rows(spark, data_dir, seed)
    filled = _smoking_tree(rows, SMOKING_TREE_DEPTH, seed).transform(rows)
    imputed = F.col("split") == "unknown"
    status = F.when(imputed, F.get(F.lit(statuses), F.col("prediction").cast("int"))).otherwise(F.col("smoking_status"))
    return filled.select("id", status.alias("smoking_status_filled"), imputed.alias("imputed"))
