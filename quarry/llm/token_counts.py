"""Token counts with a cache of earlier results.

Counts are stored under the digest of the normalised text and the digest of the
tokenizer file. A run joins its texts with the stored counts, encodes one copy of
each text that has none, and appends the new counts for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_slices
from quarry.session import stored

CACHE_COLUMNS = "content string, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def _encoder(model: bytes, json: bool):
    if json:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _encode(batches: Iterator[pa.RecordBatch], model, json: bool) -> Iterator[pa.RecordBatch]:
    count = _encoder(model.value, json)
    for batch in batches:
        for part in text_slices(batch, "text"):
            n_tokens = pa.array(count(pc.fill_null(part.column("text"), "").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("content"), n_tokens], ["content", "n_tokens"])


def normalised(text: Column, model: bytes, json: bool) -> Column:
    """The form in which texts that the tokenizer cannot tell apart are equal, as far as an expression can give it.

    A sentencepiece model that keeps all white space reads a space and its own
    space mark as one character. Other tokenizers may look for special strings
    before they normalise, so their texts stay as they are. Null is empty.
    """
    text = F.coalesce(text, F.lit(""))
    if json:
        return text
    from sentencepiece import sentencepiece_model_pb2

    rules = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
    same = rules.escape_whitespaces and not rules.remove_extra_whitespaces
    return F.replace(text, F.lit("\u2581"), F.lit(" ")) if same else text


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, whole: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens``, one row for every row of ``docs`` (``doc_id, text``).

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; whole texts are counted as that library
    encodes them, without special tokens added. ``cache`` is a folder that Spark
    can write, made if it is missing. A null text counts as an empty one.
    Repeated texts are encoded once (rows that repeat the id as well, once each)
    and stored once. Other columns are ignored; with ``whole`` the struct ``row``
    has all columns of ``docs``.
    """
    spark = docs.sparkSession
    model, json = Path(tokenizer_file).read_bytes(), tokenizer_file.endswith(".json")
    version = hashlib.sha256(model).hexdigest()
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), *row)
    docs = docs.withColumn("content", F.sha2(normalised(F.col("text"), model, json), 256))

    row = ["row"] if whole else []
    sized = docs.select("doc", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content", *row)
    if not whole:
        sized = stored(sized, "digests")

    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == version)
    # Stored, so that a short list of misses can be broadcast and texts with a count stay where they are.
    missing = stored(sized.groupBy("content").agg(F.min("doc").alias("doc")).join(known, "content", "left_anti"), "uncounted")
    encode = partial(_encode, model=spark.sparkContext.broadcast(model), json=json)
    new = docs.select("doc", "content", "text").join(missing, ["doc", "content"]).select("content", "text").mapInArrow(encode, "content string, n_tokens long")
    new = new.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    new.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return sized.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", *row)
