"""Scraped web pages: links with anchor text, page fields, and links resolved to fetched pages.

Each page is parsed once per job by a tolerant HTML parser running in
Arrow batches; ranking links, limiting, resolving and joining targets to
the fetched pages are Spark operations. Many links may point at one popular
page, so the target join is left to adaptive execution, which splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.html import parsed, resolve_url
from quarry.session import stored
from quarry.sources.tables import read_table

DEFAULT_LINKS = 10
# How many list items page_fields joins into its ``items`` text.
ITEMS_SHOWN = 5


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages(spark, data_dir).select("page_id", "url", parsed(F.col("html")).alias("p"))


def all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every page with its 1-based rank in document order."""
    p = _parsed(spark, data_dir)
    links = p.select("page_id", "url", F.posexplode("p.links").alias("_pos", "_l"))
    return links.select(
        "page_id", "url", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_l.href").alias("href"), F.col("_l.text").alias("text")
    )


def page_links(spark: SparkSession, data_dir: str, n: int | None = DEFAULT_LINKS) -> DataFrame:
    """The first ``n`` links (all when ``n`` is None) of each page: rank, href as written and anchor text."""
    links = all_links(spark, data_dir)
    if n is not None:
        links = links.filter(F.col("rank") <= n)
    return links.select("page_id", "rank", "href", "text")


def fields_of(parsed_pages: DataFrame) -> DataFrame:
    items = F.col("p.items")
    return parsed_pages.select(
        "page_id",
        F.col("p.title").alias("title"),
        F.col("p.h1").alias("h1"),
        F.col("p.lang").alias("lang"),
        F.when(F.size(items) > 0, F.array_join(F.filter(F.slice(items, 1, ITEMS_SHOWN), lambda x: x != ""), ", ")).alias("items"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("n_items"),
    )


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: title, first h1, html lang, the first list items and the number of list items."""
    return fields_of(_parsed(spark, data_dir))


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link resolved against its page's URL, with the fetched page it points to, if any.

    Of several pages with one URL, links point to the one with the smallest id.
    """
    p = stored(_parsed(spark, data_dir).select("page_id", "url", "p"), "parsed-pages")
    links = p.select("page_id", "url", F.posexplode("p.links").alias("_pos", "_l")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("rank"), resolve_url(F.col("url"), F.col("_l.href")).alias("target_url")
    )
    first = F.min(F.struct("page_id", "p.title"))
    targets = p.groupBy(F.col("url").alias("target_url")).agg(first.alias("t"))
    targets = targets.select("target_url", F.col("t.page_id").alias("target_page_id"), F.col("t.title").alias("target_title"))
    return links.join(targets, "target_url", "left").select("page_id", "rank", "target_url", "target_page_id", "target_title")
