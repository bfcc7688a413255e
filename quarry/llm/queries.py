"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator of this package to its whole table, with the
settings that a production run would use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filter_audit import audit_filters
from quarry.llm.languages import label_languages, learn_languages
from quarry.llm.lexical_search import search_documents
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.near_vectors import near_vectors
from quarry.llm.packing import pack
from quarry.llm.pieces import decode, encode, load_pieces
from quarry.llm.quality_rules import quality_rules
from quarry.llm.quality_votes import learn_quality, score_quality
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.token_counts import count_tokens
from quarry.llm.url_rules import judge_urls
from quarry.llm.vector_search import top_inner_products
from quarry.session import run_folder, stored
from quarry.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
GOOD_SCORE = 0.7
QUERY_STEP = 50

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _fold(folds: int):
    """The document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    """The file of the tokenizer that token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_batches(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """The training batch of every document, with lengths in tokens; for ``cache`` see ``document_token_counts``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), cache or run_folder(spark, "token-counts"))
    return pack(stored(counts.select("doc_id", "n_tokens"), "lengths"), F.col("n_tokens"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four folds of five."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(_fold(5) != 0).select("text", "lang"))
    found = label_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stays once passages of earlier documents are removed, with a digest of it."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"), digest=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length.

    ``cache`` is a folder of counts that lasts from run to run: texts that an
    earlier run counted are not encoded again. Without it, the run starts a new one.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), cache or run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unigram pieces of every document, and a digest of the text that they decode to."""
    pieces = load_pieces(tokenizer_file())
    found = decode(encode(read_table(spark, data_dir, "documents"), pieces), pieces)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three folds of four."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(4) != 2).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = learn_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language in each of their 120 orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products with each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
