"""From raw documents to training batches, in five stages.

Each stage is a function of (spark, docs, sf_dir). Its result is written as
Parquet, and the next stage reads that. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.languages import UNKNOWN, label_languages, learn_languages
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack
from quarry.llm.quality_rules import quality_rules
from quarry.llm.queries import tokenizer_file
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.token_counts import count_tokens
from quarry.session import run_folder, stored
from quarry.sources.tables import read_table

LEAST_LANGUAGE_SHARE = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    A null or empty text is too short and goes. Repeated rows and rows without an id are judged each for itself.
    """
    return quality_rules(docs, whole=True).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, most of them in one of the languages that the documents' own labels teach.

    Without any label nothing can be judged, and all documents stay. Otherwise null texts go.
    Repeated rows and rows without an id are judged each for itself.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = label_languages(docs, model, whole=True)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of equal texts with that id one stays; different ones all do. Rows without an id are in no group, and all of them stay.
    """
    kept = near_duplicates(docs, percent=80).where("kept and doc_id is not null").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier document has."""
    found = remove_repeated_passages(docs, whole=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in a training batch, by their length in tokens."""
    counts = count_tokens(docs, tokenizer_file(), run_folder(spark, "token-counts"), whole=True)
    return pack(counts.select("row.*", F.col("n_tokens").alias("_n_tokens")), F.col("_n_tokens")).drop("_n_tokens")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
