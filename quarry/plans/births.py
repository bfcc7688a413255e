"""Birth records: counts, means, rankings, distributions and shape per year or state.

Input ``natality`` has one row per birth record, no key, and possibly
identical records, each of which counts. Gestation ``99`` means unknown and,
like NULL, is left out of every gestation statistic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.binning import histogram
from quarry.operators.regression import normal_equations, solve_normal_equations
from quarry.operators.relational import count_by, top_k
from quarry.operators.stats import (
    boxplot_stats,
    describe_numeric,
    frequency_table,
    kernel_density,
    modes,
    sample_kurtosis,
    sample_skewness,
)
from quarry.sources.tables import read_table

NUMERIC_COLUMNS = ["year", "month", "day", "weight_pounds", "gestation_weeks", "mother_age", "plurality"]

# Code the records use for an unknown gestation length.
UNKNOWN_GESTATION = 99


def natality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "natality")


def known_gestation() -> Column:
    """Gestation weeks with the unknown code turned into NULL."""
    g = F.col("gestation_weeks")
    return F.when(g != UNKNOWN_GESTATION, g)


def by_state(spark: SparkSession, data_dir: str, year: int = 2003) -> DataFrame:
    """Records per state (NULL state its own row) in one year."""
    rows = natality(spark, data_dir).filter(F.col("year") == year)
    return count_by(rows, ["state"], "n_births")


BY_STATE_SQL = "SELECT state, count(*) AS n_births FROM natality WHERE year = 2003 GROUP BY state"


def mean_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean birth weight per (year, state)."""
    return natality(spark, data_dir).groupBy("year", "state").agg(F.avg("weight_pounds").alias("mean_weight_pounds"))


MEAN_WEIGHT_SQL = "SELECT year, state, avg(weight_pounds) AS mean_weight_pounds FROM natality GROUP BY year, state"


def by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female counts per (year, month), in calendar order."""
    agg = natality(spark, data_dir).groupBy("year", "month").agg(
        F.count_if(F.col("is_male")).alias("n_male"), F.count_if(~F.col("is_male")).alias("n_female")
    )
    return agg.orderBy("year", "month")


BY_SEX_SQL = """
SELECT year, month, count(*) FILTER (WHERE is_male) AS n_male, count(*) FILTER (WHERE NOT is_male) AS n_female
FROM natality GROUP BY year, month ORDER BY year, month
"""


def top_months(spark: SparkSession, data_dir: str, year: int = 2005, k: int = 3) -> DataFrame:
    """The ``k`` months of ``year`` with most records; ties by month."""
    counts = count_by(natality(spark, data_dir).filter(F.col("year") == year), ["month"], "n_births")
    ranked = top_k(counts, [F.desc("n_births"), F.asc("month")], k)
    return ranked.select("month", "n_births", F.col("rank").cast("int"))


TOP_MONTHS_SQL = """
SELECT month, n_births, CAST(row_number() OVER (ORDER BY n_births DESC, month) AS INTEGER) AS rank
FROM (SELECT month, count(*) AS n_births FROM natality WHERE year = 2005 GROUP BY month)
QUALIFY rank <= 3
"""


def long_gestation(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose mean known gestation is above the mean over all records."""
    rows = natality(spark, data_dir).withColumn("_g", known_gestation())
    national = rows.select(F.avg("_g")).scalar()
    per_state = rows.filter(F.col("state").isNotNull()).groupBy("state").agg(F.avg("_g").alias("mean_gestation_weeks"))
    return per_state.filter(F.col("mean_gestation_weeks") > national)


LONG_GESTATION_SQL = """
WITH r AS (SELECT state, CASE WHEN gestation_weeks <> 99 THEN gestation_weeks END AS g FROM natality)
SELECT state, avg(g) AS mean_gestation_weeks FROM r WHERE state IS NOT NULL GROUP BY state
HAVING avg(g) > (SELECT avg(g) FROM r)
"""


def oldest_mothers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest mean maternal age; ties by state."""
    rows = natality(spark, data_dir).filter(F.col("state").isNotNull())
    means = rows.groupBy("state").agg(F.avg("mother_age").alias("mean_mother_age"))
    ranked = top_k(means, [F.desc("mean_mother_age"), F.asc("state")], k)
    return ranked.select("state", "mean_mother_age", F.col("rank").cast("int"))


OLDEST_MOTHERS_SQL = """
SELECT state, mean_mother_age, CAST(row_number() OVER (ORDER BY mean_mother_age DESC, state) AS INTEGER) AS rank
FROM (SELECT state, avg(mother_age) AS mean_mother_age FROM natality WHERE state IS NOT NULL GROUP BY state)
QUALIFY rank <= 5
"""


def by_plurality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known gestation and mean weight per plurality, NULL last."""
    agg = natality(spark, data_dir).groupBy("plurality").agg(
        F.avg(known_gestation()).alias("mean_gestation_weeks"), F.avg("weight_pounds").alias("mean_weight_pounds")
    )
    return agg.orderBy(F.asc_nulls_last("plurality"))


BY_PLURALITY_SQL = """
SELECT plurality, avg(CASE WHEN gestation_weeks <> 99 THEN gestation_weeks END) AS mean_gestation_weeks,
       avg(weight_pounds) AS mean_weight_pounds
FROM natality GROUP BY plurality ORDER BY plurality NULLS LAST
"""


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of every numeric column."""
    return describe_numeric(natality(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM natality"""
    for c in NUMERIC_COLUMNS
)


def weight_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of birth weight per non-null plurality."""
    rows = natality(spark, data_dir).filter(F.col("plurality").isNotNull())
    return boxplot_stats(rows, "weight_pounds", ["plurality"]).select(
        "plurality", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "n_outliers"
    )


WEIGHT_BOXPLOT_SQL = """
WITH r AS (SELECT plurality, weight_pounds AS w FROM natality WHERE plurality IS NOT NULL AND weight_pounds IS NOT NULL),
     q AS (SELECT plurality, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q3
           FROM r GROUP BY plurality),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.plurality, q1, median, q3, lower_fence, upper_fence,
       min(w) FILTER (WHERE w >= lower_fence) AS whisker_low, max(w) FILTER (WHERE w <= upper_fence) AS whisker_high,
       count(*) FILTER (WHERE w < lower_fence OR w > upper_fence) AS n_outliers
FROM f JOIN r USING (plurality) GROUP BY ALL
"""


def weight_histogram(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Birth weights in equal bins; the bin count defaults to Sturges' rule."""
    return histogram(natality(spark, data_dir), "weight_pounds", k)


WEIGHT_HISTOGRAM_SQL = """
WITH s AS (SELECT min(weight_pounds) AS lo, max(weight_pounds) AS hi, count(*) AS n_all FROM natality),
     g AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil(log2(n_all) + 1) AS INTEGER) END AS k FROM s WHERE lo IS NOT NULL),
     b AS (SELECT CAST(CASE WHEN g.hi = g.lo THEN 0 ELSE least(greatest(floor((weight_pounds - g.lo) / ((g.hi - g.lo) / g.k)), 0), g.k - 1) END AS INTEGER) AS bin
           FROM natality, g WHERE weight_pounds IS NOT NULL),
     c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
     e AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / k AS lo,
                  CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * (hi - lo) / k END AS hi
           FROM g, range(0, k) t(i))
SELECT e.bin, e.lo, e.hi, coalesce(c.n, 0) AS n FROM e LEFT JOIN c USING (bin)
"""


def weight_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of birth weight per state from a mergeable sketch (rank error about 1/accuracy)."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    rows = natality(spark, data_dir).filter(F.col("state").isNotNull() & F.col("weight_pounds").isNotNull())
    agg = rows.groupBy("state").agg(
        F.percentile_approx("weight_pounds", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    p = F.array(*[F.lit(v) for v in probs])
    zipped = agg.select("state", "n", F.explode(F.arrays_zip(p.alias("p"), F.col("_q").alias("q"))).alias("_z"))
    return zipped.select("state", F.col("_z.p").alias("p"), F.col("_z.q").alias("q"), "n")


def weight_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of birth weight per year."""
    w = F.col("weight_pounds")
    return natality(spark, data_dir).groupBy("year").agg(
        F.count(w).alias("n"), sample_skewness(w).alias("skewness"), sample_kurtosis(w).alias("kurtosis")
    )


WEIGHT_SHAPE_SQL = """
SELECT year, count(weight_pounds) AS n,
       CASE WHEN count(weight_pounds) >= 3 AND var_pop(weight_pounds) > 0 THEN skewness(weight_pounds) END AS skewness,
       CASE WHEN count(weight_pounds) >= 4 AND var_pop(weight_pounds) > 0 THEN kurtosis(weight_pounds) END AS kurtosis
FROM natality GROUP BY year
"""


def age_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every most frequent maternal age per state (NULL state its own group)."""
    return modes(natality(spark, data_dir), "mother_age", ["state"]).select("state", "mother_age", "n")


AGE_MODES_SQL = """
SELECT state, mother_age, n FROM (SELECT state, mother_age, count(*) AS n FROM natality
                                  WHERE mother_age IS NOT NULL GROUP BY state, mother_age)
QUALIFY n = max(n) OVER (PARTITION BY state)
"""


def weight_density(spark: SparkSession, data_dir: str, points: int = 200, adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density of birth weight on an even grid."""
    return kernel_density(natality(spark, data_dir), "weight_pounds", points, adjust)


WEIGHT_DENSITY_SQL = """
WITH v AS (SELECT weight_pounds AS x FROM natality WHERE weight_pounds IS NOT NULL),
     s AS (SELECT count(*) AS n, 1.06 * stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
     g AS (SELECT CAST(i AS INTEGER) AS point_no, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS gx, n, h FROM s, range(0, 200) t(i))
SELECT point_no, gx AS x, sum(exp(-0.5 * pow((gx - x) / h, 2))) / sqrt(2 * pi()) / (n * h) AS density
FROM g, v GROUP BY point_no, gx, n, h
"""


def plurality_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of plurality in value order, with a total row."""
    out = frequency_table(natality(spark, data_dir), "plurality")
    return out.select("plurality", "is_total", "n", "rel", "cum_n", "cum_rel")


PLURALITY_FREQUENCY_SQL = """
WITH c AS (SELECT plurality, count(*) AS n, count(*) / (SELECT count(*) FROM natality) AS rel FROM natality GROUP BY plurality)
SELECT plurality, false AS is_total, n, rel,
       sum(n) OVER (ORDER BY plurality NULLS LAST) AS cum_n, sum(rel) OVER (ORDER BY plurality NULLS LAST) AS cum_rel FROM c
UNION ALL SELECT NULL, true, count(*), 1.0, count(*), 1.0 FROM natality
"""


def age_at_date(spark: SparkSession, data_dir: str, on: date = date(2008, 7, 1)) -> DataFrame:
    """People by completed years of age on a date; those born later are left out, impossible birth dates have a null age.

    Records are counted by birth date first, so only one row per date is computed further.
    """
    days = natality(spark, data_dir).groupBy("year", "month", "day").agg(F.count("*").alias("n"), F.count_if("is_male").alias("n_male"))
    born = F.try_to_date(F.format_string("%04d-%02d-%02d", "year", "month", "day"), "yyyy-MM-dd")
    before_birthday = F.col("month") * 100 + F.col("day") > on.month * 100 + on.day
    age = F.when(born.isNotNull(), on.year - F.col("year") - before_birthday.cast("int"))
    counted = days.where(born.isNull() | (born <= F.lit(on)))
    return counted.groupBy(age.cast("int").alias("age")).agg(F.sum("n").alias("n"), F.sum("n_male").alias("n_male"))


AGE_AT_DATE_SQL = """
WITH b AS (SELECT is_male, TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) AS born FROM natality)
SELECT CAST(date_sub('year', born, DATE '2008-07-01') AS INTEGER) AS age, count(*) AS n, count(*) FILTER (WHERE is_male) AS n_male
FROM b WHERE born IS NULL OR born <= DATE '2008-07-01' GROUP BY 1
"""


WEIGHT_FACTORS = ["gestation_weeks", "mother_age", "plurality", "is_male", "cigarette_use"]


def weight_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How birth weight depends on gestation, mother's age, number of babies, sex and smoking, each with the others held equal.

    One least-squares fit from a single pass of sums; one row per coefficient.
    """
    rows = natality(spark, data_dir).where("gestation_weeks <> 99")
    terms = [F.col(c).cast("double") for c in WEIGHT_FACTORS]
    fit = solve_normal_equations(normal_equations(rows, "weight_pounds", terms, []), len(terms) + 1, exact=True)
    parts = [
        F.struct(F.lit(t).alias("term"), F.get("coef", F.lit(i)).alias("estimate"), F.get("std_error", F.lit(i)).alias("std_error"))
        for i, t in enumerate(["intercept", *WEIGHT_FACTORS])
    ]
    return fit.select("n", "r2", F.inline(F.array(*parts))).select("term", "estimate", "std_error", "n", "r2")
