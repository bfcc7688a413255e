"""The stages from documents to batches, each on small made-up rows, and all of them in a row."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, k1 string"


def prose(seed, size=300):
    """Words in random order, made up for the test."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(size)]
    return " ".join(words)


@pytest.fixture
def table(spark):
    """Documents from (id, text) or (id, text, language), with columns whose names the operators use themselves."""
    return lambda *rows: spark.createDataFrame([(i, text, lang[0] if lang else "en", None, len(text or ""), "r", None) for i, text, *lang in rows], COLUMNS)


def texts(found):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in found.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, table, sf, stage):
    docs = table((1, "x")).limit(0)
    found = stage(spark, docs, sf)
    assert found.count() == 0 and found.columns[: len(docs.columns)] == docs.columns


def test_quality_stage_drops_junk_and_missing_texts(spark, table, sf):
    good = prose(1)
    docs = table((1, good), (1, good), (2, None), (3, ""), (4, "buy now " * 200), (None, good))
    found = pipeline.apply_quality_rules(spark, docs, sf)
    assert found.columns == docs.columns
    assert texts(found) == [(-1, good), (1, good), (1, good)]


def test_language_stage_drops_texts_without_letters(spark, table, sf):
    good = prose(2)
    docs = table((1, good), (1, good), (2, None, None), (3, "12 34 ! " * 60, None), (None, good))
    assert texts(pipeline.keep_known_languages(spark, docs, sf)) == [(-1, good), (1, good), (1, good)]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_known_languages(spark, unlabelled, sf).count() == 5


def test_near_duplicate_stage_keeps_one_of_each_group(spark, table, sf):
    a, b, c = prose(3), prose(4), prose(5)
    docs = table((1, a), (2, a), (3, a.replace(a.split()[150], "changed", 1)), (4, b), (4, c), (4, b), (5, None), (None, a), (None, a))
    assert texts(pipeline.drop_near_duplicates(spark, docs, sf)) == sorted([(1, a), (4, b), (4, c), (5, ""), (-1, a), (-1, a)])


def test_passage_stage_cuts_what_an_earlier_document_has(spark, table, sf):
    a, b = prose(6), prose(7)
    passage = " ".join(a.split()[100:180])
    found = pipeline.drop_repeated_passages(spark, table((1, a), (2, f"{b} {passage}"), (3, None), (None, a)), sf)
    assert texts(found.withColumn("text", F.trim("text"))) == sorted([(1, a), (2, b), (3, ""), (-1, a)])
    assert found.where(F.length("text") != F.col("n_chars")).count() == 0


def test_all_stages_in_a_row(spark, table, tmp_path):
    a, b = prose(8), prose(9)
    passage = " ".join(a.split()[:80])
    table((1, a), (2, a), (3, f"{b} {passage}"), (4, None), (5, "buy now " * 200)).write.parquet(str(tmp_path / "documents.parquet"))
    found = pipeline.run(spark, str(tmp_path))
    assert texts(found.withColumn("text", F.trim("text"))) == [(1, a), (3, b)]
    assert found.where("pack_length > 0 and pack_batch is not null").count() == 2
