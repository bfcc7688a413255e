"""Indicator panel: tidy the raw long panel, then fit and profile Facebook use against internet use.

The raw ``indicator_panel`` has one text value per (area, "year|measure").
``tidy`` turns it into one typed row per (area, year) and every other job
starts from that table. All fits are per year and are computed from
aggregated sums, so the rows of a year never have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import t_test_p
from quarry.functions.text import parse_locale_number
from quarry.operators.binning import sturges_bins
from quarry.operators.ordering import row_positions
from quarry.operators.regression import (
    HUBER_K,
    huber_line,
    line_fit,
    normal_equations,
    polynomial_fit,
    solve_normal_equations,
)
from quarry.operators.relational import join_statistics
from quarry.operators.stats import population_kurtosis, population_skewness, with_quartiles
from quarry.session import stored
from quarry.sources.tables import read_table

# Raw measure names and the columns they become.
MEASURES = {"Facebook": "facebook", "Internet_por": "internet_pct", "poblacion": "population"}
YEARS = (2010, 2018)
# Two-sided 95% normal quantile used for the Fisher-z interval of r.
Z_975 = 1.959964


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_panel")


def canonical_area(area: Column) -> Column:
    """'Name, Rep.' becomes 'Rep. Name': the text after the last ', ' moves to the front."""
    return F.when(
        area.contains(", "),
        F.concat(F.regexp_extract(area, r"^(.*), (.*)$", 2), F.lit(" "), F.regexp_extract(area, r"^(.*), (.*)$", 1)),
    ).otherwise(area)


def tidy_panel(raw: DataFrame) -> DataFrame:
    """One row per (area, year) with facebook, internet_pct and population as doubles.

    Cells that arrive under two spellings of one area are merged; each measure
    keeps its largest non-null value.
    """
    parts = F.split(F.col("indicator"), r"\|", 2)
    cells = raw.select(
        canonical_area(F.col("area")).alias("area"),
        parts[0].try_cast("int").alias("year"),
        parts[1].alias("measure"),
        parse_locale_number(F.col("value")).alias("value"),
    )
    aggs = [F.max(F.when(F.col("measure") == raw_name, F.col("value"))).alias(col) for raw_name, col in MEASURES.items()]
    return cells.groupBy("area", "year").agg(*aggs)


def tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed panel, one row per area and year."""
    return tidy_panel(raw_panel(spark, data_dir))


_TIDY_CTE = """
tidy AS (
  SELECT CASE WHEN contains(area, ', ') THEN regexp_extract(area, '^(.*), (.*)$', 2) || ' ' || regexp_extract(area, '^(.*), (.*)$', 1)
              ELSE area END AS area,
         TRY_CAST(split_part(indicator, '|', 1) AS INTEGER) AS year,
         split_part(indicator, '|', 2) AS measure,
         TRY_CAST(CASE WHEN regexp_matches(trim(replace(replace(value, '.', ''), ',', '.')), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN trim(replace(replace(value, '.', ''), ',', '.')) END AS DOUBLE) AS value
  FROM indicator_panel),
panel AS (
  SELECT area, year, max(value) FILTER (WHERE measure = 'Facebook') AS facebook,
         max(value) FILTER (WHERE measure = 'Internet_por') AS internet_pct,
         max(value) FILTER (WHERE measure = 'poblacion') AS population
  FROM tidy GROUP BY area, year)"""

TIDY_SQL = f"WITH {_TIDY_CTE} SELECT area, year, facebook, internet_pct, population FROM panel"


def group_size_check(spark: SparkSession, data_dir: str, expected: int = 6) -> DataFrame:
    """Areas, exactly as written, whose raw row count is not ``expected``."""
    counts = raw_panel(spark, data_dir).groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") != expected)


GROUP_SIZE_CHECK_SQL = "SELECT area, count(*) AS n_rows FROM indicator_panel GROUP BY area HAVING count(*) <> 6"


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with both facebook and internet_pct known."""
    return tidy(spark, data_dir).filter(F.col("facebook").isNotNull() & F.col("internet_pct").isNotNull())


def year_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: least-squares line of facebook on internet_pct."""
    fit = line_fit(complete_rows(spark, data_dir), "internet_pct", "facebook", ["year"])
    return fit.select("year", "n", "slope", "intercept", "r", "r2")


_LINE_CTE = """
line AS (
  SELECT year, count(*) AS n, regr_sxx(facebook, internet_pct) AS sxx, regr_syy(facebook, internet_pct) AS syy,
         regr_sxy(facebook, internet_pct) AS sxy, avg(internet_pct) AS mx, avg(facebook) AS my
  FROM panel WHERE facebook IS NOT NULL AND internet_pct IS NOT NULL GROUP BY year),
fit AS (
  SELECT year, n, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
         my - (CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END) * mx AS intercept,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, mx, sxx,
         CASE WHEN n >= 2 AND sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0) END AS sse
  FROM line)"""

YEAR_REGRESSION_SQL = f"WITH {_TIDY_CTE}, {_LINE_CTE} SELECT year, n, slope, intercept, r, r * r AS r2 FROM fit"


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: Pearson r, its t statistic, two-sided p-value and 95% Fisher-z interval."""
    fit = line_fit(complete_rows(spark, data_dir), "internet_pct", "facebook", ["year"])
    n, r = F.col("n"), F.col("r")
    df = F.when(n >= 3, n - 2)
    t = F.when(df.isNotNull() & (F.abs(r) < 1), r * F.sqrt(df) / F.sqrt(1 - r * r))
    z = F.atanh(r)
    half = F.when(n > 3, Z_975 / F.sqrt(n - 3))
    stats = fit.select(
        "year",
        "n",
        "r",
        t.alias("t"),
        df.cast("bigint").alias("df"),
        F.when(F.abs(r) < 1, F.tanh(z - half)).when(half.isNotNull(), r).alias("ci_low"),
        F.when(F.abs(r) < 1, F.tanh(z + half)).when(half.isNotNull(), r).alias("ci_high"),
    )
    p = F.when(F.abs(r) == 1, F.when(F.col("df").isNotNull(), 0.0)).otherwise(t_test_p(F.col("t"), F.col("df").cast("double")))
    return stats.select("year", "n", "r", "t", "df", p.alias("p_value"), "ci_low", "ci_high")


def quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: least squares of facebook on 1, internet_pct and internet_pct squared."""
    fit = polynomial_fit(complete_rows(spark, data_dir), "internet_pct", "facebook", 2, ["year"])
    c = F.col("coef")
    return fit.select(
        "year", "n", c[0].alias("intercept"), c[1].alias("b_linear"), c[2].alias("b_square"), "residual_se", "r2"
    )


def robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: Huber M-estimate (k = 1.345) of facebook on internet_pct."""
    return huber_line(complete_rows(spark, data_dir), "internet_pct", "facebook", ["year"]).select(
        "year", "n", "intercept", "slope", "scale", F.col("rounds").cast("int")
    )


def _diagnosed(rows: DataFrame) -> DataFrame:
    """Rows with the fitted value, residual, leverage and standardised residual of their year's line."""
    fit = line_fit(rows, "internet_pct", "facebook", ["year"])
    x, y = F.col("internet_pct"), F.col("facebook")
    joined = join_statistics(rows, fit.select("year", "n", "slope", "intercept", "mean_x", "sxx", "sse"), ["year"], "inner")
    fitted = F.col("intercept") + F.col("slope") * x
    h = F.when(F.col("sxx") > 0, 1 / F.col("n") + F.pow(x - F.col("mean_x"), 2) / F.col("sxx"))
    s = F.when(F.col("n") >= 3, F.sqrt(F.col("sse") / (F.col("n") - 2)))
    out = joined.select(*rows.columns, fitted.alias("fitted"), (y - fitted).alias("residual"), h.alias("leverage"), s.alias("_s"))
    std = F.when((F.col("_s") > 0) & (F.col("leverage") < 1), F.col("residual") / (F.col("_s") * F.sqrt(1 - F.col("leverage"))))
    return out.withColumn("std_residual", std).drop("_s")


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, leverage, standardised residual and Cook's distance of every fitted row."""
    cooks = F.pow("std_residual", 2) * F.col("leverage") / (2 * (1 - F.col("leverage")))
    out = _diagnosed(complete_rows(spark, data_dir)).withColumn("cooks_distance", cooks)
    return out.select(
        "area", "year", "fitted", "residual", "leverage", "std_residual", "cooks_distance",
        F.coalesce(F.col("cooks_distance") > 1, F.lit(False)).alias("influential"),
    )


REGRESSION_DIAGNOSTICS_SQL = f"""
WITH {_TIDY_CTE}, {_LINE_CTE},
d AS (SELECT p.area, p.year, f.intercept + f.slope * p.internet_pct AS fitted,
             p.facebook - (f.intercept + f.slope * p.internet_pct) AS residual,
             CASE WHEN f.sxx > 0 THEN 1.0 / f.n + pow(p.internet_pct - f.mx, 2) / f.sxx END AS leverage,
             CASE WHEN f.n >= 3 THEN sqrt(f.sse / (f.n - 2)) END AS s
      FROM panel p JOIN fit f USING (year) WHERE p.facebook IS NOT NULL AND p.internet_pct IS NOT NULL),
e AS (SELECT *, CASE WHEN s > 0 AND leverage < 1 THEN residual / (s * sqrt(1 - leverage)) END AS std_residual FROM d)
SELECT area, year, fitted, residual, leverage, std_residual,
       pow(std_residual, 2) * leverage / (2 * (1 - leverage)) AS cooks_distance,
       coalesce(pow(std_residual, 2) * leverage / (2 * (1 - leverage)) > 1, false) AS influential
FROM e
"""


def refit_without_suspects(spark: SparkSession, data_dir: str, limit: float = 2.0) -> DataFrame:
    """Each year's line over all rows, and once more without those whose standardised residual is beyond ``limit``."""
    rows = _diagnosed(complete_rows(spark, data_dir)).select("year", "internet_pct", "facebook", "std_residual")
    fits = F.when(F.abs("std_residual") > limit, F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("trimmed")))
    lines = line_fit(rows.withColumn("fit", F.explode(fits)), "internet_pct", "facebook", ["year", "fit"])
    left_out = F.max("n").over(Window.partitionBy("year")) - F.col("n")
    return lines.select("year", "fit", "n", left_out.alias("n_excluded"), "slope", "intercept", "r2")


REFIT_WITHOUT_SUSPECTS_SQL = f"""
WITH d AS ({REGRESSION_DIAGNOSTICS_SQL}), {_TIDY_CTE},
r AS (SELECT panel.*, coalesce(abs(std_residual) > 2, false) AS suspect FROM panel JOIN d USING (area, year)),
f AS (SELECT *, 'all' AS fit FROM r UNION ALL SELECT *, 'trimmed' FROM r WHERE NOT suspect)
SELECT year, fit, count(*) AS n, (SELECT count(*) FROM r WHERE r.year = f.year AND suspect AND f.fit = 'trimmed') AS n_excluded,
       regr_slope(facebook, internet_pct) AS slope, regr_intercept(facebook, internet_pct) AS intercept, regr_r2(facebook, internet_pct) AS r2
FROM f GROUP BY year, fit
"""


IMPUTED_LINES = ("complete", "regression", "mean")


def imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's line over the complete rows, and with missing internet use filled by regression or by the mean."""
    panel = tidy(spark, data_dir)
    x, y = F.col("internet_pct"), F.col("facebook")
    inverse = line_fit(panel, "facebook", "internet_pct", ["year"]).select("year", "slope", "intercept", F.col("n").alias("n_complete"))
    means = panel.groupBy("year").agg(F.avg(x).alias("mean")).join(inverse, "year").where("n_complete > 0")
    rows = join_statistics(panel.where(y.isNotNull()), means, ["year"], "inner")
    fills = [x, F.coalesce(x, F.col("intercept") + F.col("slope") * y), F.coalesce(x, F.col("mean"))]
    filled = F.array(*(F.struct(F.lit(m).alias("method"), f.alias("x")) for m, f in zip(IMPUTED_LINES, fills)))
    rows = rows.select("year", "facebook", x.isNull().alias("gap"), F.inline(filled)).where("x is not null")
    gaps = rows.groupBy("year", "method").agg(F.count_if("gap").alias("n_filled"))
    error = F.when(F.col("n") >= 3, F.sqrt(F.col("sse") / (F.col("n") - 2)))
    lines = line_fit(rows, "x", "facebook", ["year", "method"]).join(gaps, ["year", "method"])
    return lines.select("year", "method", "n", "n_filled", "intercept", "slope", "r2", error.alias("residual_se"))


def regression_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing facebook values filled from the same year's line on internet_pct."""
    panel = tidy(spark, data_dir)
    fit = line_fit(
        panel.filter(F.col("facebook").isNotNull() & F.col("internet_pct").isNotNull()), "internet_pct", "facebook", ["year"]
    )
    joined = join_statistics(panel, fit.select("year", "slope", "intercept"), ["year"])
    predicted = F.col("intercept") + F.col("slope") * F.col("internet_pct")
    fill = F.col("facebook").isNull() & predicted.isNotNull()
    return joined.select(
        "area",
        "year",
        F.when(fill, predicted).otherwise(F.col("facebook")).alias("facebook_filled"),
        fill.alias("imputed"),
    )


REGRESSION_IMPUTATION_SQL = f"""
WITH {_TIDY_CTE}, {_LINE_CTE}
SELECT p.area, p.year,
       CASE WHEN p.facebook IS NULL AND f.intercept + f.slope * p.internet_pct IS NOT NULL
            THEN f.intercept + f.slope * p.internet_pct ELSE p.facebook END AS facebook_filled,
       coalesce(p.facebook IS NULL AND f.intercept + f.slope * p.internet_pct IS NOT NULL, false) AS imputed
FROM panel p LEFT JOIN fit f USING (year)
"""

PROFILE_STATISTICS = ["n", "mean", "sd", "min", "q1", "median", "q3", "max", "skewness", "kurtosis"]


def grouped_profile(spark: SparkSession, data_dir: str, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Ten statistics of facebook as rows, one column per year."""
    v = F.col("facebook")
    rows = tidy(spark, data_dir).filter(v.isNotNull() & F.col("year").isin(*years))
    per_year = rows.groupBy("year").agg(
        F.count(v).cast("double").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        population_skewness(v).alias("skewness"),
        population_kurtosis(v).alias("kurtosis"),
    )
    per_year = with_quartiles(per_year.withColumn("column_name", F.lit("facebook")), rows, ["facebook"], ["year"])
    long = per_year.select(
        "year",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in PROFILE_STATISTICS])).alias("_s"),
    ).select("year", "_s.statistic", "_s.value")
    names = spark.createDataFrame([(s,) for s in PROFILE_STATISTICS], "statistic string")
    cols = [F.max(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in years]
    wide = long.groupBy("statistic").agg(*cols)
    out = names.join(wide, "statistic", "left")
    fill_n = [F.when(F.col("statistic") == "n", F.coalesce(F.col(f"y{y}"), F.lit(0.0))).otherwise(F.col(f"y{y}")).alias(f"y{y}") for y in years]
    return out.select("statistic", *fill_n)


def _profile_sql() -> str:
    stats = {
        "n": "CAST(count(facebook) AS DOUBLE)",
        "mean": "avg(facebook)",
        "sd": "stddev_samp(facebook)",
        "min": "min(facebook)",
        "q1": "quantile_cont(facebook, 0.25)",
        "median": "quantile_cont(facebook, 0.5)",
        "q3": "quantile_cont(facebook, 0.75)",
        "max": "max(facebook)",
        "skewness": "CASE WHEN var_pop(facebook) > 0 THEN avg(pow(facebook - m, 3)) / pow(var_pop(facebook), 1.5) END",
        "kurtosis": "CASE WHEN var_pop(facebook) > 0 THEN avg(pow(facebook - m, 4)) / pow(var_pop(facebook), 2) END",
    }
    selects = []
    for name, expr in stats.items():
        cols = ", ".join(
            f"(SELECT {expr} FROM (SELECT facebook, avg(facebook) OVER () AS m FROM panel WHERE year = {y} AND facebook IS NOT NULL)) AS y{y}"
            for y in YEARS
        )
        selects.append(f"SELECT '{name}' AS statistic, {cols}")
    return f"WITH {_TIDY_CTE} " + " UNION ALL ".join(selects)


GROUPED_PROFILE_SQL = _profile_sql()


def _edge(i) -> Column:
    """Edge ``i`` of the year's grid, computed as ``start + i * step`` like an even linspace."""
    return F.col("_a") + i * ((F.col("_b") - F.col("_a")) / F.col("_k"))


def internet_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: equal-width right-closed bins of internet_pct with counts and shares."""
    panel = tidy(spark, data_dir)
    x = F.col("internet_pct")
    grid = panel.groupBy("year").agg(
        F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.count(F.lit(1)).alias("_N"), sturges_bins(F.count(F.lit(1))).alias("_k")
    )
    same = F.col("_hi") == F.col("_lo")
    pad = F.when(F.col("_lo") != 0, 0.001 * F.abs(F.col("_lo"))).otherwise(0.001)
    grid = grid.select(
        "year",
        "_N",
        "_k",
        F.when(same, F.col("_lo") - pad).otherwise(F.col("_lo")).alias("_a"),
        F.when(same, F.col("_hi") + pad).otherwise(F.col("_hi")).alias("_b"),
        same.alias("_same"),
    )
    binned = join_statistics(panel, grid, ["year"], "inner").withColumn(
        "bin",
        F.when(
            x.isNotNull(),
            F.size(F.filter(F.sequence(F.lit(1), F.greatest(F.col("_k") - 1, F.lit(1))), lambda i: (i < F.col("_k")) & (_edge(i) < x))),
        ).cast("int"),
    )
    counts = binned.groupBy("year", "bin", "_N", "_k", "_a", "_b", "_same").agg(F.count(F.lit(1)).alias("n"))
    b = F.col("bin")
    lo = F.when(b == 0, F.when(F.col("_same"), F.col("_a")).otherwise(F.col("_a") - 0.001 * (F.col("_b") - F.col("_a")))).otherwise(_edge(b))
    hi = F.when(b == F.col("_k") - 1, F.col("_b")).otherwise(_edge(b + 1))
    return counts.select(
        "year",
        "bin",
        F.when(b.isNotNull(), lo).alias("lo"),
        F.when(b.isNotNull(), hi).alias("hi"),
        "n",
        (F.col("n") / F.col("_N")).alias("share"),
    )


INTERNET_BINS_SQL = f"""
WITH {_TIDY_CTE},
g AS (SELECT year, min(internet_pct) AS lo, max(internet_pct) AS hi, count(*) AS big_n,
             CAST(ceil(log2(count(*)) + 1) AS INTEGER) AS k FROM panel GROUP BY year),
h AS (SELECT year, big_n, k, hi = lo AS same,
             CASE WHEN hi = lo THEN lo - CASE WHEN lo <> 0 THEN 0.001 * abs(lo) ELSE 0.001 END ELSE lo END AS a,
             CASE WHEN hi = lo THEN hi + CASE WHEN lo <> 0 THEN 0.001 * abs(lo) ELSE 0.001 END ELSE hi END AS b FROM g),
r AS (SELECT p.year, h.big_n, h.k, h.a, h.b, h.same,
             CASE WHEN p.internet_pct IS NOT NULL THEN
               CAST(len(list_filter(range(1, greatest(h.k - 1, 1) + 1), lambda i: i < h.k AND h.a + i * ((h.b - h.a) / h.k) < p.internet_pct)) AS INTEGER)
             END AS bin
      FROM panel p JOIN h USING (year)),
c AS (SELECT year, bin, big_n, k, a, b, same, count(*) AS n FROM r GROUP BY ALL)
SELECT year, bin,
       CASE WHEN bin IS NULL THEN NULL WHEN bin = 0 THEN CASE WHEN same THEN a ELSE a - 0.001 * (b - a) END
            ELSE a + bin * ((b - a) / k) END AS lo,
       CASE WHEN bin IS NULL THEN NULL WHEN bin = k - 1 THEN b ELSE a + (bin + 1) * ((b - a) / k) END AS hi,
       n, n / big_n AS share
FROM c
"""

TRANSFORMS = ("identity", "square", "log", "sqrt")


def transformed(x: Column, name: str) -> Column:
    """``x`` under the named transform; NULL where the transform is undefined."""
    if name == "identity":
        return x
    if name == "square":
        return x * x
    if name == "log":
        return F.when(x > 0, F.ln(x))
    if name == "sqrt":
        return F.when(x >= 0, F.sqrt(x))
    raise ValueError(f"unknown transform {name!r}")


def compare_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and transform: n, population skewness and non-excess kurtosis of internet_pct."""
    x = F.col("internet_pct")
    rows = tidy(spark, data_dir).filter(x.isNotNull())
    long = rows.select(
        "year",
        F.explode(F.array(*[F.struct(F.lit(t).alias("transform"), transformed(x, t).alias("v")) for t in TRANSFORMS])).alias("_t"),
    ).select("year", "_t.transform", "_t.v")
    v = F.col("v")
    return long.groupBy("year", "transform").agg(
        F.count(v).alias("n"), population_skewness(v).alias("skewness"), population_kurtosis(v).alias("kurtosis")
    )


COMPARE_TRANSFORMS_SQL = f"""
WITH {_TIDY_CTE},
t AS (SELECT year, 'identity' AS transform, internet_pct AS v FROM panel WHERE internet_pct IS NOT NULL
      UNION ALL SELECT year, 'square', internet_pct * internet_pct FROM panel WHERE internet_pct IS NOT NULL
      UNION ALL SELECT year, 'log', CASE WHEN internet_pct > 0 THEN ln(internet_pct) END FROM panel WHERE internet_pct IS NOT NULL
      UNION ALL SELECT year, 'sqrt', CASE WHEN internet_pct >= 0 THEN sqrt(internet_pct) END FROM panel WHERE internet_pct IS NOT NULL),
m AS (SELECT *, avg(v) OVER (PARTITION BY year, transform) AS mu FROM t)
SELECT year, transform, count(v) AS n,
       CASE WHEN count(v) > 0 AND var_pop(v) > 0 THEN avg(pow(v - mu, 3)) / pow(var_pop(v), 1.5) END AS skewness,
       CASE WHEN count(v) > 0 AND var_pop(v) > 0 THEN avg(pow(v - mu, 4)) / pow(var_pop(v), 2) END AS kurtosis
FROM m GROUP BY year, transform
"""


def bootstrap_donors(
    spark: SparkSession, data_dir: str, year: int = 2018, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Exactly ``size`` seeded draws with replacement from the year's observed facebook values.

    The population is numbered 0..M-1 by a distributed ranking on a hash of
    the area name (ties by name); draw ``i`` picks position ``hash(seed, year, i) mod M``. The result
    depends only on the seed, the year and the data, never on partitioning.
    ``size`` defaults to the year's count of missing facebook values (at least 1).
    """
    panel = tidy(spark, data_dir).filter(F.col("year") == year)
    observed = panel.filter(F.col("facebook").isNotNull()).select("area", "facebook")
    keyed = observed.withColumn("_h", F.xxhash64("area"))
    population = row_positions(keyed, "_h", tiebreak=["area"], name="pos")
    m = population.select(F.count(F.lit(1))).scalar()
    if size is None:
        n_draws = panel.agg(F.greatest(F.count_if(F.col("facebook").isNull()), F.lit(1)).alias("n")).first()["n"]
    else:
        n_draws = size
    draws = spark.range(int(n_draws)).select(
        F.col("id").cast("int").alias("draw_no"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit(year), F.col("id")), m).alias("pos"),
    )
    return draws.join(population, "pos").select("draw_no", F.col("facebook").alias("value"))


def _terms_long(fit: DataFrame, model: str, terms: list[str]) -> DataFrame:
    """One row per (year, term) of a solved fit."""
    parts = [
        F.struct(F.lit(t).alias("term"), F.col("coef")[i].alias("estimate"), F.col("std_error")[i].alias("std_error"))
        for i, t in enumerate(terms)
    ]
    return fit.select("year", "n", "r2", "residual_se", F.explode(F.array(*parts)).alias("_t")).select(
        "year", F.lit(model).alias("model"), "_t.term", "_t.estimate", "_t.std_error", "n", "r2", "residual_se"
    )


def regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line, quadratic and Huber fits per year side by side, one row per model term.

    Least-squares rows carry the usual standard errors, r2 and residual standard
    error. The Huber rows carry the M-estimates with standard errors from the
    weighted least-squares problem at the final weights, and r2 of that weighted
    fit; their ``residual_se`` is the final robust scale.
    """
    x, y = "internet_pct", "facebook"
    rows = complete_rows(spark, data_dir)
    line = _terms_long(polynomial_fit(rows, x, y, 1, ["year"]), "linear", ["intercept", x])
    quad = _terms_long(polynomial_fit(rows, x, y, 2, ["year"]), "quadratic", ["intercept", x, f"{x}_squared"])
    huber = huber_line(rows, x, y, ["year"])
    at_final = join_statistics(rows, huber.select("year", "intercept", "slope", "scale"), ["year"], "inner")
    r = F.col(y) - F.col("intercept") - F.col("slope") * F.col(x)
    s = F.col("scale")
    w = F.when(r == 0, 1.0).when(s == 0, 0.0).otherwise(F.least(F.lit(1.0), F.lit(HUBER_K) / F.abs(r / s)))
    weighted = solve_normal_equations(normal_equations(at_final, y, [F.col(x)], ["year"], weight=w), 2)
    robust = (
        weighted.select("year", "std_error", "r2")
        .join(huber.select("year", "n", "intercept", "slope", "scale"), "year")
        .select(
            "year",
            "n",
            "r2",
            F.col("scale").alias("residual_se"),
            F.array("intercept", "slope").alias("coef"),
            "std_error",
        )
    )
    table = line.unionByName(quad).unionByName(_terms_long(robust, "huber", ["intercept", x]))
    return table.withColumn("t_value", F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))).select(
        "year", "model", "term", "estimate", "std_error", "t_value", "n", "r2", "residual_se"
    )


def year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy panel stored with one column per measure and year, and turned back into a row for each area and year."""
    rows = tidy(spark, data_dir).where("year is not null")
    years = [r[0] for r in rows.select("year").distinct().orderBy("year").collect()]
    if not years:
        return rows
    measures = list(MEASURES.values())
    cells = [F.max(F.when(F.col("year") == y, F.col(m))).alias(f"{m}_{y}") for y in years for m in measures]
    wide = stored(rows.groupBy("area").agg(*cells), "panel-by-area")
    back = [F.struct(F.lit(y).alias("year"), *(F.col(f"{m}_{y}").alias(m) for m in measures)) for y in years]
    return wide.select("area", F.explode(F.array(*back)).alias("r")).select("area", "r.*")


YEAR_PIVOT_SQL = f"""
WITH {_TIDY_CTE}, k AS (SELECT * FROM panel WHERE year IS NOT NULL)
SELECT a.area, y.year, k.facebook, k.internet_pct, k.population
FROM (SELECT DISTINCT area FROM k) a CROSS JOIN (SELECT DISTINCT year FROM k) y
LEFT JOIN k ON k.area IS NOT DISTINCT FROM a.area AND k.year = y.year
"""
