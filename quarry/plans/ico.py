"""Token sales: clean the scraped listing, match coins, convert prices, flatten payloads, build and model a dataset.

Inputs: ``coin_offerings`` (the scraped listing), ``coins`` (directory with a
JSON market payload), ``coin_prices`` (daily history with redelivered
copies) and ``search_interest`` (hourly interest per search term). Lookups
by name or symbol use normalised keys; the large side of every join is
reduced first (distinct days, interest summed per term and day) so the joins
meet small inputs.
"""

from __future__ import annotations

import logging
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import normalise_key, strip_outer_space
from quarry.operators.sampling import stratified_folds
from quarry.operators.stats import correlation_matrix, null_patterns, null_profile
from quarry.session import run_folder, stored
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_no", T.LongType()),
        T.StructField("ico_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ico_price", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("accepted_currency", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

DATASET_SCHEMA = T.StructType(
    [
        T.StructField("listing_no", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("reddit_subscribers", T.LongType()),
        T.StructField("twitter_followers", T.LongType()),
        T.StructField("telegram_channel_user_count", T.LongType()),
        T.StructField("total_supply", T.DoubleType()),
        T.StructField("return_m3", T.DoubleType()),
        T.StructField("interest_sum", T.LongType()),
        T.StructField("target", T.IntegerType()),
    ]
)

MODEL_NUMERIC = [
    "price_usd", "return_m3", "reddit_subscribers", "twitter_followers", "total_supply", "interest_sum",
    "telegram_channel_user_count",
]
CORRELATION_COLUMNS = [
    "price_usd", "reddit_subscribers", "twitter_followers", "telegram_channel_user_count", "total_supply", "return_m3",
    "interest_sum", "target",
]
# The random-forest grid: split criteria, depths and forest sizes.
FOREST_CRITERIA = ("gini", "entropy")
FOREST_DEPTHS = (2, 4, 6, 8, 10, 12)
FOREST_TREES = (10, 50, 100, 200)
CV_FOLDS = 3
#: Forests that are fitted, and so held by the driver, at the same time.
FITS_AT_ONCE = 4
CORRELATION_CUT = 0.7
#: Share of missing values above which a column is of no use for modelling.
SPARSE_SHARE = 0.3
QUOTES = {
    "price": "current_price", "market_cap": "market_cap", "fully_diluted_valuation": "fully_diluted_valuation",
    "market_cap_change_24h": "market_cap_change_24h_in_currency",
}
USD = "USD"


def _num(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType())


# Numbers are read as doubles whatever their JSON spelling, then cast; objects kept as raw text are parsed later.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "community_data",
            T.StructType(
                [_num(c) for c in (
                    "reddit_accounts_active_48h", "reddit_average_comments_48h", "reddit_subscribers", "twitter_followers",
                    "telegram_channel_user_count",
                )]
            ),
        ),
        T.StructField(
            "market_data",
            T.StructType(
                [_num(c) for c in ("max_supply", "circulating_supply", "total_supply", "market_cap_rank")]
                + [T.StructField("total_value_locked", T.StringType())]
                + [
                    T.StructField(c, T.MapType(T.StringType(), T.DoubleType()))
                    for c in ("current_price", "market_cap", "fully_diluted_valuation", "market_cap_change_24h_in_currency")
                ]
            ),
        ),
        _num("public_interest_score"),
        _num("sentiment_votes_up_percentage"),
        _num("sentiment_votes_down_percentage"),
    ]
)


def listing_date(text: Column) -> Column:
    """Parse '15 Mar 2018' (any case), '2018-03-15' or 'March 2018' (its first day); anything else gives NULL."""
    t = F.initcap(F.lower(strip_outer_space(text)))
    return (
        F.when(t.rlike(r"^\d{1,2} [A-Za-z]{3} \d{4}$"), F.try_to_date(t, "d MMM yyyy"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[A-Za-z]+ \d{4}$"), F.try_to_date(t, "MMMM yyyy"))
    )


def clean_listing(raw: DataFrame) -> DataFrame:
    """Priced, dated listing rows with parsed dates and trimmed name, category and country."""
    kept = raw.filter(F.col("ico_launch_month").isNotNull() & F.col("ico_price").isNotNull())
    return kept.select(
        "listing_no",
        strip_outer_space(F.col("ico_name")).alias("ico_name"),
        "url",
        "ico_price",
        "ticker",
        strip_outer_space(F.col("category")).alias("category"),
        strip_outer_space(F.col("country")).alias("country"),
        listing_date(F.col("ico_launch_month")).alias("launch_date"),
        listing_date(F.col("ico_end_month")).alias("end_date"),
        "accepted_currency",
        "platform",
    )


#: Outer spaces, quotes and line breaks of a value survive a write and a read.
SEMICOLON_CSV = {
    "sep": ";", "header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_semicolon_csv(df: DataFrame, path: str) -> None:
    """Write ';'-separated text with a header; a rerun replaces the folder's contents."""
    df.write.mode("overwrite").options(**SEMICOLON_CSV).csv(path)


def read_semicolon_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**SEMICOLON_CSV, multiLine=True).csv(path)


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listing(read_table(spark, data_dir, "coin_offerings"))


def listing_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the listing, store it as ';'-separated text and return the stored table."""
    path = out_dir or run_folder(spark, "listing-clean")
    write_semicolon_csv(listing(spark, data_dir), path)
    return read_semicolon_csv(spark, path, LISTING_SCHEMA)


def coin_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform listings joined to every directory coin of the same normalised name."""
    platforms = listing(spark, data_dir).filter(F.col("category").contains("Platform"))
    keyed = platforms.select("listing_no", normalise_key(F.col("ico_name")).alias("name_key"))
    coins = read_table(spark, data_dir, "coins").select("coin_id", "symbol", normalise_key(F.col("name")).alias("name_key"))
    return keyed.join(coins, "name_key").select("listing_no", "coin_id", "symbol", "name_key")


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One known price per (coin_id, day); redelivered copies collapse."""
    prices = read_table(spark, data_dir, "coin_prices").filter(F.col("price_usd").isNotNull())
    return prices.groupBy("coin_id", "day").agg(F.max("price_usd").alias("price"))


def coin_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin's price on each day from its first to its last known one, gaps bridged, and the daily change in per cent."""
    coin = Window.partitionBy("coin_id").orderBy("day")
    known = daily_prices(spark, data_dir).select("*", F.lag("price").over(coin).alias("_before"), F.lead("day").over(coin).alias("_next"))
    last = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    days = known.withColumn("_on", F.explode(F.sequence("day", last))).withColumn("days_old", F.datediff("_on", "day"))
    before = F.when(F.col("days_old") == 0, F.col("_before")).otherwise(F.col("price"))
    change = F.when(before != 0, 100 * (F.col("price") - before) / before)
    return days.select("coin_id", F.col("_on").alias("day"), F.col("price").alias("price_usd"), "days_old", change.alias("change_pct"))


COIN_DAILY_PRICES_SQL = """
WITH p AS (SELECT coin_id, day, max(price_usd) AS price FROM coin_prices WHERE price_usd IS NOT NULL GROUP BY ALL),
d AS (SELECT coin_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p GROUP BY coin_id),
f AS (SELECT d.coin_id, d.day, p.price AS price_usd, CAST(d.day - p.day AS INTEGER) AS days_old
      FROM d ASOF JOIN p ON d.coin_id = p.coin_id AND d.day >= p.day),
c AS (SELECT *, lag(price_usd) OVER (PARTITION BY coin_id ORDER BY day) AS b FROM f)
SELECT coin_id, day, price_usd, days_old, CASE WHEN b <> 0 THEN 100 * (price_usd - b) / b END AS change_pct FROM c
"""


def price_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing prices split into amount and currency, converted to dollars at the launch day's quote."""
    rows = listing(spark, data_dir)
    text = F.col("ico_price")
    first_space = F.instr(text, " ")
    amount_text = strip_outer_space(F.replace(F.when(first_space > 0, F.substring(text, 1, first_space - 1)).otherwise(text), F.lit(","), F.lit(".")))
    currency = F.upper(strip_outer_space(F.when(first_space > 0, F.substring(text, first_space + 1, 1 << 30))))
    amount = F.when(amount_text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), amount_text.try_cast("double"))
    split = rows.select("listing_no", "launch_date", amount.alias("amount"), currency.alias("currency"))
    quotes = read_table(spark, data_dir, "coins").groupBy(strip_outer_space(F.col("symbol")).alias("_sym")).agg(
        F.min("coin_id").alias("_quote_id")
    )
    with_quote = split.join(quotes, F.lower(split.currency) == quotes._sym, "left")
    prices = daily_prices(spark, data_dir)
    priced = with_quote.join(
        prices, (with_quote._quote_id == prices.coin_id) & (with_quote.launch_date == prices.day), "left"
    )
    is_usd = F.col("currency") == USD
    converted = ~is_usd & F.col("price").isNotNull()
    return priced.select(
        "listing_no",
        "amount",
        "currency",
        F.when(converted, F.col("amount") * F.col("price")).otherwise(F.col("amount")).alias("price_usd"),
        F.coalesce(converted, F.lit(False)).alias("converted"),
    )


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per coin with its market payload flattened into numeric columns."""
    coins = read_table(spark, data_dir, "coins")
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    parsed = coins.select("coin_id", p.alias("p"))
    cd, md = F.col("p.community_data"), F.col("p.market_data")
    tvl = md["total_value_locked"]
    tvl_usd = F.when(F.trim(tvl).startswith("{"), F.get_json_object(tvl, "$.usd").try_cast("double")).otherwise(
        tvl.try_cast("double")
    )
    return parsed.select(
        "coin_id",
        cd["reddit_accounts_active_48h"].cast("bigint").alias("reddit_accounts_active_48h"),
        cd["reddit_average_comments_48h"].alias("reddit_average_comments_48h"),
        cd["reddit_subscribers"].cast("bigint").alias("reddit_subscribers"),
        cd["twitter_followers"].cast("bigint").alias("twitter_followers"),
        cd["telegram_channel_user_count"].cast("bigint").alias("telegram_channel_user_count"),
        md["max_supply"].alias("max_supply"),
        md["circulating_supply"].alias("circulating_supply"),
        md["total_supply"].alias("total_supply"),
        md["market_cap_rank"].cast("bigint").alias("market_cap_rank"),
        md["current_price"]["usd"].alias("current_price_usd"),
        md["market_cap"]["usd"].alias("market_cap_usd"),
        md["fully_diluted_valuation"]["usd"].alias("fully_diluted_valuation_usd"),
        md["market_cap_change_24h_in_currency"]["usd"].alias("market_cap_change_24h_usd"),
        tvl_usd.alias("total_value_locked_usd"),
        F.col("p.public_interest_score").alias("public_interest_score"),
        F.col("p.sentiment_votes_up_percentage").alias("sentiment_up_pct"),
        F.col("p.sentiment_votes_down_percentage").alias("sentiment_down_pct"),
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched coin's price 3 and 6 months after launch and the return against the dollar sale price."""
    matched = coin_match(spark, data_dir).select("listing_no", "coin_id")
    rows = matched.join(listing(spark, data_dir).select("listing_no", "launch_date"), "listing_no").join(
        price_usd(spark, data_dir).select("listing_no", F.col("price_usd").alias("_p0")), "listing_no"
    )
    prices = daily_prices(spark, data_dir)
    for m in (3, 6):
        at = prices.select("coin_id", F.col("day").alias(f"_d{m}"), F.col("price").alias(f"price_m{m}"))
        rows = rows.withColumn(f"_d{m}", F.add_months("launch_date", m)).join(at, ["coin_id", f"_d{m}"], "left")
    return rows.select(
        "listing_no", "coin_id", "price_m3", "price_m6",
        _pct_return("price_m3").alias("return_m3"), _pct_return("price_m6").alias("return_m6"),
    )


def _pct_return(later: str) -> Column:
    """Percentage change from the sale price ``_p0``; NULL when either is NULL or the sale price is 0."""
    p0 = F.col("_p0")
    return F.when(p0 != 0, 100 * (F.col(later) - p0) / p0)


def launch_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed hourly search interest on each dated listing's launch day (NULL when there is none)."""
    dated = listing(spark, data_dir).filter(F.col("launch_date").isNotNull()).select(
        "listing_no", normalise_key(F.col("ico_name")).alias("_key"), F.col("launch_date").alias("_day")
    )
    interest = read_table(spark, data_dir, "search_interest")
    per_day = interest.groupBy(normalise_key(F.col("term")).alias("_key"), F.to_date("ts").alias("_day")).agg(
        F.sum("interest").alias("interest_sum")
    )
    return dated.join(per_day, ["_key", "_day"], "left").select("listing_no", F.col("interest_sum").cast("bigint"))


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: matched sales with listing, price, market, return and interest fields and the label."""
    matched = coin_match(spark, data_dir).select("listing_no", "coin_id")
    rows = (
        matched.join(listing(spark, data_dir).select("listing_no", "country", "launch_date"), "listing_no")
        .join(price_usd(spark, data_dir).select("listing_no", "price_usd"), "listing_no", "left")
        .join(
            market_features(spark, data_dir).select(
                "coin_id", "reddit_subscribers", "twitter_followers", "telegram_channel_user_count", "total_supply"
            ),
            "coin_id",
            "left",
        )
        .join(price_returns(spark, data_dir).select("listing_no", "coin_id", "return_m3"), ["listing_no", "coin_id"], "left")
        .join(launch_interest(spark, data_dir), "listing_no", "left")
    )
    target = F.when(F.col("return_m3") > 0, 1).otherwise(0)
    return rows.select(*[f.name for f in DATASET_SCHEMA.fields if f.name != "target"], target.cast("int").alias("target"))


def dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the modelling table, store it as ';'-separated text (replacing any earlier run) and return it."""
    path = out_dir or run_folder(spark, "ico-dataset")
    write_semicolon_csv(build_dataset(spark, data_dir), path)
    return read_semicolon_csv(spark, path, DATASET_SCHEMA)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the modelling table, with the six-month return, are missing together, and how often."""
    later = price_returns(spark, data_dir).select("listing_no", "coin_id", "return_m6")
    return null_patterns(build_dataset(spark, data_dir).join(later, ["listing_no", "coin_id"], "left"))


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched sale with all that is known about it: listing, price, market, returns and search interest."""
    rows = coin_match(spark, data_dir)
    for table in (listing, price_usd, launch_interest):
        rows = rows.join(table(spark, data_dir), "listing_no", "left")
    return rows.join(market_features(spark, data_dir), "coin_id", "left").join(price_returns(spark, data_dir), ["listing_no", "coin_id"], "left")


def sparse_columns(spark: SparkSession, data_dir: str, limit: float = SPARSE_SHARE, out_dir: str | None = None) -> DataFrame:
    """The share of missing values in every column of the wide table, and whether the column is kept.

    The table is stored in ``out_dir`` without the columns that miss more than
    ``limit`` of their values. ``return_m3`` always stays, as the label comes from it.
    """
    wide = stored(wide_table(spark, data_dir), "wide-table")
    share = F.col("pct_null") / 100
    kept = F.coalesce(share <= limit, F.lit(True)) | (F.col("column_name") == "return_m3")
    report = stored(null_profile(wide).select("column_name", "n_null", share.alias("null_share"), kept.alias("kept")), "sparse-columns")
    names = {r.column_name for r in report.where("kept").collect()}
    wide.select([c for c in wide.columns if c in names]).write.mode("overwrite").parquet(out_dir or run_folder(spark, "dense-table"))
    return report


def currency_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's price, market value, diluted value and daily change in every currency that its payload quotes."""
    schema = ", ".join(f"`{c}`: map<string, variant>" for c in QUOTES.values())
    quotes = F.from_json("payload", f"market_data struct<{schema}>").market_data
    rows = read_table(spark, data_dir, "coins").select("coin_id", *(quotes[source].alias(c) for c, source in QUOTES.items()))
    codes = F.array_distinct(F.flatten(F.array(*(F.coalesce(F.map_keys(c), F.array().cast("array<string>")) for c in QUOTES))))

    def amount(c: str) -> Column:
        value = F.try_element_at(c, F.col("currency"))
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.try_variant_get(value, "$", "double")).alias(c)

    return rows.withColumn("currency", F.explode(codes)).select("coin_id", "currency", *(amount(c) for c in QUOTES))


def correlated_pairs(spark: SparkSession, data_dir: str, cut: float = CORRELATION_CUT) -> DataFrame:
    """Ordered pairs of distinct modelling columns with |r| above ``cut`` and each column's missing share."""
    table = build_dataset(spark, data_dir).checkpoint()
    pairs = correlation_matrix(table, CORRELATION_COLUMNS).filter((F.col("col_a") != F.col("col_b")) & (F.abs("r") > cut))
    shares = table.agg(
        F.array(*[F.struct(F.lit(c).alias("c"), F.avg(F.col(c).isNull().cast("double")).alias("s")) for c in CORRELATION_COLUMNS]).alias("_s")
    ).select(F.explode("_s").alias("_s")).select("_s.c", "_s.s")
    a = shares.select(F.col("c").alias("col_a"), F.col("s").alias("null_share_a"))
    b = shares.select(F.col("c").alias("col_b"), F.col("s").alias("null_share_b"))
    return pairs.join(a, "col_a").join(b, "col_b").select("col_a", "col_b", "r", "null_share_a", "null_share_b")


def model_features(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """The numeric features (missing as 0) plus one 0/1 column per country, NULL its own level, and their names.

    The country levels are the distinct values of one column, read once from
    the data to name the columns.
    """
    levels = sorted(
        (r["country"] for r in table.select("country").distinct().collect()), key=lambda v: (v is not None, v or "")
    )
    dummies = [(F.col("country").eqNullSafe(v).cast("double"), f"country_{i}") for i, v in enumerate(levels)]
    columns = MODEL_NUMERIC + [n for _, n in dummies]
    names = MODEL_NUMERIC + ["country missing" if v is None else f"country {v}" for v in levels]
    rows = table.select(
        "listing_no", "coin_id", F.col("target").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_NUMERIC],
        *[c.alias(n) for c, n in dummies],
    )
    return VectorAssembler(inputCols=columns, outputCol="features").transform(rows), names


def forest_search(spark: SparkSession, data_dir: str, seed: int = 0, model_dir: str | None = None) -> DataFrame:
    """Cross-validated grid search of random forests for the success label; the best is refitted and stored.

    Folds are seeded and stratified by label. Train accuracy is each fold
    model scored on its own training folds.
    """
    rows, _ = model_features(build_dataset(spark, data_dir))
    rows = stratified_folds(rows, "label", "listing_no", CV_FOLDS, seed).checkpoint()
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed)
    grid = (
        ParamGridBuilder()
        .addGrid(forest.impurity, list(FOREST_CRITERIA))
        .addGrid(forest.maxDepth, list(FOREST_DEPTHS))
        .addGrid(forest.numTrees, list(FOREST_TREES))
        .build()
    )
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))

    def score(task: tuple[int, dict]) -> tuple[float, float]:
        """Accuracy on the held-out fold and on the others. The forest is dropped with this call."""
        fold, params = task
        model = forest.copy(params).fit(rows.where(F.col("fold") != fold))
        means = {r.held_out: r.hits for r in model.transform(rows).groupBy((F.col("fold") == fold).alias("held_out")).agg(right.alias("hits")).collect()}
        return means.get(True, 0.0), means.get(False, 0.0)

    with ThreadPool(FITS_AT_ONCE) as pool:
        scores = pool.map(inheritable_thread_target(spark)(score), [(fold, params) for params in grid for fold in range(CV_FOLDS)], chunksize=1)
    means = [[sum(s) / CV_FOLDS for s in zip(*scores[i : i + CV_FOLDS])] for i in range(0, len(scores), CV_FOLDS)]
    best = max(range(len(grid)), key=lambda i: means[i][0])
    path = model_dir or run_folder(spark, "ico-forest")
    forest.copy(grid[best]).fit(rows).write().overwrite().save(path)
    log.info("best forest stored at %s", path)
    out = [
        (pm[forest.impurity], int(pm[forest.maxDepth]), int(pm[forest.numTrees]), *means[i], i == best)
        for i, pm in enumerate(grid)
    ]
    return spark.createDataFrame(
        out, "criterion string, max_depth int, n_trees int, mean_test_accuracy double, mean_train_accuracy double, is_best boolean"
    )


FORECAST_TREES, FORECAST_DEPTH = 50, 8


def six_month_forecast(spark: SparkSession, data_dir: str, seed: int = 0, model_dir: str | None = None) -> DataFrame:
    """Three months after launch, the chance that a token trades above its sale price at six months.

    Sales with a known outcome are scored by a forest fitted on the other two
    folds, the others by one fitted on all known outcomes, which is stored in
    ``model_dir`` for later listings.
    """
    returns = price_returns(spark, data_dir).where("return_m3 is not null").select("listing_no", "coin_id", "return_m6")
    rows, _ = model_features(build_dataset(spark, data_dir).join(returns.drop("return_m6"), ["listing_no", "coin_id"]))
    outcome = F.when(F.col("return_m6").isNotNull(), (F.col("return_m6") > 0).cast("int"))
    fold = F.when(outcome.isNotNull(), F.pmod(F.xxhash64(F.lit(seed), "listing_no"), F.lit(CV_FOLDS))).otherwise(CV_FOLDS)
    rows = rows.select("listing_no", "coin_id", "features").join(returns, ["listing_no", "coin_id"])
    rows = stored(rows.select("listing_no", "coin_id", "features", outcome.alias("outcome"), fold.alias("fold")), "forecast-rows")
    forest = RandomForestClassifier(labelCol="outcome", numTrees=FORECAST_TREES, maxDepth=FORECAST_DEPTH, seed=seed)
    scored = []
    for part in range(CV_FOLDS + 1):
        known, asked = rows.where((F.col("fold") != part) & F.col("outcome").isNotNull()), rows.where(F.col("fold") == part)
        if known.isEmpty():
            scored.append(asked.withColumn("probability", F.lit(None).cast("double")))
            continue
        model = forest.fit(known)
        if part == CV_FOLDS:
            model.write().overwrite().save(model_dir or run_folder(spark, "six-month-forest"))
        # A forest that has seen outcome 0 only gives one probability.
        chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        scored.append(model.transform(asked).withColumn("probability", chance).select(*rows.columns, "probability"))
    found = reduce(DataFrame.unionByName, scored)
    return found.select("listing_no", "coin_id", "outcome", "probability", (F.col("probability") > 0.5).cast("int").alias("forecast"))


# MLlib's deepest tree; the success tree is otherwise unconstrained.
UNLIMITED_DEPTH = 30


def success_tree(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Feature importances of an unconstrained classification tree for the success label."""
    rows, names = model_features(build_dataset(spark, data_dir))
    model = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=UNLIMITED_DEPTH, seed=seed).fit(rows)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")


_LISTING_CTE = """
l AS (SELECT listing_no, regexp_replace(ico_name, '^\\s+|\\s+$', '', 'g') AS ico_name, ico_price,
             regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category,
             regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
             CASE WHEN regexp_matches(trim(ico_launch_month), '^\\d{1,2} [A-Za-z]{3} \\d{4}$') THEN CAST(try_strptime(trim(ico_launch_month), '%d %b %Y') AS DATE)
                  WHEN regexp_matches(trim(ico_launch_month), '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(try_strptime(trim(ico_launch_month), '%Y-%m-%d') AS DATE)
                  WHEN regexp_matches(trim(ico_launch_month), '^[A-Za-z]+ \\d{4}$') THEN CAST(try_strptime('1 ' || trim(ico_launch_month), '%d %B %Y') AS DATE)
             END AS launch_date
      FROM coin_offerings WHERE ico_launch_month IS NOT NULL AND ico_price IS NOT NULL)"""

COIN_MATCH_SQL = f"""
WITH {_LISTING_CTE}
SELECT l.listing_no, c.coin_id, c.symbol, lower(l.ico_name) AS name_key
FROM l JOIN coins c ON lower(regexp_replace(c.name, '^\\s+|\\s+$', '', 'g')) = lower(l.ico_name)
WHERE contains(l.category, 'Platform')
"""

LAUNCH_INTEREST_SQL = f"""
WITH {_LISTING_CTE},
s AS (SELECT lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS k, CAST(ts AS DATE) AS d, sum(interest) AS v FROM search_interest GROUP BY 1, 2)
SELECT l.listing_no, CAST(s.v AS BIGINT) AS interest_sum FROM l LEFT JOIN s ON s.k = lower(l.ico_name) AND s.d = l.launch_date
WHERE l.launch_date IS NOT NULL
"""

_MARKET_PATHS = {
    "reddit_accounts_active_48h": ("$.community_data.reddit_accounts_active_48h", "BIGINT"),
    "reddit_average_comments_48h": ("$.community_data.reddit_average_comments_48h", "DOUBLE"),
    "reddit_subscribers": ("$.community_data.reddit_subscribers", "BIGINT"),
    "twitter_followers": ("$.community_data.twitter_followers", "BIGINT"),
    "telegram_channel_user_count": ("$.community_data.telegram_channel_user_count", "BIGINT"),
    "max_supply": ("$.market_data.max_supply", "DOUBLE"),
    "circulating_supply": ("$.market_data.circulating_supply", "DOUBLE"),
    "total_supply": ("$.market_data.total_supply", "DOUBLE"),
    "market_cap_rank": ("$.market_data.market_cap_rank", "BIGINT"),
    "current_price_usd": ("$.market_data.current_price.usd", "DOUBLE"),
    "market_cap_usd": ("$.market_data.market_cap.usd", "DOUBLE"),
    "fully_diluted_valuation_usd": ("$.market_data.fully_diluted_valuation.usd", "DOUBLE"),
    "market_cap_change_24h_usd": ("$.market_data.market_cap_change_24h_in_currency.usd", "DOUBLE"),
}

MARKET_FEATURES_SQL = (
    "SELECT coin_id, "
    + ", ".join(
        f"CAST(TRY_CAST(json_extract_string(payload, '{p}') AS DOUBLE) AS {t}) AS {name}" for name, (p, t) in _MARKET_PATHS.items()
    )
    + """, CASE WHEN json_type(payload, '$.market_data.total_value_locked') = 'OBJECT'
                THEN TRY_CAST(json_extract_string(payload, '$.market_data.total_value_locked.usd') AS DOUBLE)
                ELSE TRY_CAST(json_extract_string(payload, '$.market_data.total_value_locked') AS DOUBLE) END AS total_value_locked_usd,
       TRY_CAST(json_extract_string(payload, '$.public_interest_score') AS DOUBLE) AS public_interest_score,
       TRY_CAST(json_extract_string(payload, '$.sentiment_votes_up_percentage') AS DOUBLE) AS sentiment_up_pct,
       TRY_CAST(json_extract_string(payload, '$.sentiment_votes_down_percentage') AS DOUBLE) AS sentiment_down_pct
FROM coins"""
)

PRICE_USD_SQL = f"""
WITH {_LISTING_CTE},
s AS (SELECT listing_no, launch_date,
             trim(replace(CASE WHEN strpos(ico_price, ' ') > 0 THEN substr(ico_price, 1, strpos(ico_price, ' ') - 1) ELSE ico_price END, ',', '.')) AS a,
             upper(trim(CASE WHEN strpos(ico_price, ' ') > 0 THEN substr(ico_price, strpos(ico_price, ' ') + 1) END)) AS currency FROM l),
q AS (SELECT regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') AS sym, min(coin_id) AS qid FROM coins GROUP BY 1),
p AS (SELECT coin_id, day, max(price_usd) AS price FROM coin_prices WHERE price_usd IS NOT NULL GROUP BY ALL),
j AS (SELECT s.*, CASE WHEN regexp_matches(a, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(a AS DOUBLE) END AS amount, p.price
      FROM s LEFT JOIN q ON q.sym = lower(s.currency) LEFT JOIN p ON p.coin_id = q.qid AND p.day = s.launch_date)
SELECT listing_no, amount, currency,
       CASE WHEN currency IS DISTINCT FROM 'USD' AND price IS NOT NULL THEN amount * price ELSE amount END AS price_usd,
       coalesce(currency IS DISTINCT FROM 'USD' AND price IS NOT NULL, false) AS converted
FROM j
"""
