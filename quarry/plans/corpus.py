"""Document corpus for next-token prediction: vocabulary, id sequences, windows, n-gram model, sampling.

Input ``documents`` has one row per document (``doc_id`` unique, ``text``).
Tokens are maximal runs of Unicode letters, decimal digits and apostrophes,
or single other non-space characters, with case kept, after the literal
``<pre>``/``</pre>`` tags are removed.

The vocabulary and the encoded corpus are stored once as Parquet under the
shared folder and read back by every later job (windows, model, generation)
unless a rebuild is forced. The next-token model is a table of n-gram counts
normalised per context; it stands in for a recurrent network and gives the
same kind of output, a distribution over the next id given the preceding ids.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals
from quarry.operators.relational import top_k
from quarry.session import shared_dir, stored
from quarry.sources.tables import read_table

# Literal markup removed from every text before tokenising.
PRE_TAGS = ["<pre>", "</pre>"]

# One token: a run of letters, decimal digits and apostrophes, or one other non-space character.
TOKEN_PATTERN = r"(?U)[\p{L}\p{Nd}']+|[^\s\p{L}\p{Nd}']"

VOCABULARY_SIZE = 10_000
WINDOW_COUNT = 50_000
WINDOW_LENGTH = 30
MAX_CONTEXT = 3
GENERATED_TOKENS = 50
GENERATED_TEXTS = 15

_UNIT = float(1 << 53)

# DuckDB statement of the tokens of every document: doc_id, pos (0-based), token.
_TOKENS_SQL = r"""
  toks AS (
    SELECT doc_id, regexp_extract_all(replace(replace(text, '<pre>', ''), '</pre>', ''),
                                      '[\p{L}\p{Nd}'']+|[^\s\p{Z}\p{L}\p{Nd}'']') AS t
    FROM documents),
  occ AS (SELECT doc_id, unnest(t) AS token, unnest(range(len(t))) AS pos FROM toks),
  counted AS (SELECT token, count(*) AS n FROM occ GROUP BY token),
  first_seen AS (
    SELECT token, doc_id, pos FROM occ
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY doc_id, pos) = 1),
  vocab AS (
    SELECT * FROM (
      SELECT c.token, CAST(row_number() OVER (ORDER BY c.n DESC, f.doc_id, f.pos) - 1 AS INTEGER) AS token_id, c.n
      FROM counted c JOIN first_seen f USING (token))
    WHERE token_id < 10000),
  enc AS (
    SELECT d.doc_id,
           coalesce(list(v.token_id ORDER BY o.pos) FILTER (WHERE v.token_id IS NOT NULL), []) AS ids,
           CAST(count(o.token) AS INTEGER) AS n_tokens
    FROM documents d LEFT JOIN occ o USING (doc_id) LEFT JOIN vocab v USING (token)
    GROUP BY d.doc_id)
"""

# The vocabulary with the default size, in SQL.
VOCABULARY_SQL = "WITH" + _TOKENS_SQL + "SELECT token, token_id, n FROM vocab"

# The encoded corpus with the default vocabulary, in SQL.
ENCODE_SQL = "WITH" + _TOKENS_SQL + "SELECT doc_id, ids, n_tokens, CAST(len(ids) AS INTEGER) AS n_known FROM enc"

# The n-gram model for contexts of one to three ids, in SQL.
NGRAM_MODEL_SQL = "WITH" + _TOKENS_SQL + """,
  places AS (SELECT ids, unnest(range(2, len(ids) + 1)) AS i FROM enc),
  grams AS (
    SELECT CAST(c AS INTEGER) AS context_len, list_slice(ids, i - c, i - 1) AS context, ids[i] AS next_id
    FROM (SELECT ids, i, unnest(range(1, least(3, i - 1) + 1)) AS c FROM places)),
  counted_grams AS (SELECT context_len, context, next_id, count(*) AS n FROM grams GROUP BY ALL)
SELECT context_len, context, next_id, n, n / sum(n) OVER (PARTITION BY context_len, context) AS p
FROM counted_grams
"""


def tokens(text: Column) -> Column:
    """The token array of a text (NULL text gives NULL)."""
    cleaned = text
    for tag in PRE_TAGS:
        cleaned = F.replace(cleaned, F.lit(tag), F.lit(""))
    return F.regexp_extract_all(cleaned, F.lit(TOKEN_PATTERN), 0)


def token_rows(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: doc_id, pos (0-based within the document), token."""
    return docs.select("doc_id", F.posexplode(tokens(F.col("text"))).alias("pos", "token"))


def build_vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent tokens: token, token_id (rank from 0), n.

    Counting combines map-side before the shuffle on token, so a very common
    token costs one partial row per task. Ties in count go to the token seen
    first (smallest doc_id, then position). That place is kept as one number,
    which Spark can lower in its hash table; for a pair it would sort all tokens.
    Only the ``size`` winners reach the final numbering.
    """
    place = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(_BEFORE_ALL_IDS)) * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")
    counts = token_rows(docs).groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    top = top_k(counts, [F.desc("n"), F.asc("first")], size, "rank")
    return top.select("token", (F.col("rank") - 1).cast("int").alias("token_id"), F.col("n").cast("long").alias("n"))


# Orders the tokens of a document without an id before those of every other.
_BEFORE_ALL_IDS = Decimal(-(1 << 63) - 1)


def encode_documents(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every document as its vocabulary ids in document order; unknown tokens are dropped.

    Columns: doc_id, ids, n_tokens (all tokens), n_known (length of ids).
    Each task looks the tokens up in its own copy of the vocabulary, so
    documents stay where they are. Only texts that share their doc_id are
    brought together, as one document.
    """
    words = vocabulary.select("token", "token_id").toArrow()

    def look_up(batches):
        for batch in batches:
            found = pc.index_in(batch.column("tokens").flatten(), words.column("token"))
            lengths = batch.column("tokens").value_lengths().fill_null(0).to_numpy()
            known_before = np.append(0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False)))
            ends = known_before[np.append(0, np.cumsum(lengths))].astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, words.column("token_id").take(found.drop_null()).combine_chunks())
            columns = [batch.column("doc_id"), ids, pa.array(lengths, pa.int32()), pa.array(np.diff(ends), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "n_known"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_id")), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    single = docs.join(repeated, same, "left_anti").select("doc_id", tokens(F.col("text")).alias("tokens"))
    encoded = single.mapInArrow(look_up, "doc_id long, ids array<int>, n_tokens int, n_known int")
    if repeated.isEmpty():
        return encoded
    rows = docs.join(repeated, same, "left_semi").select("doc_id", F.posexplode_outer(tokens(F.col("text"))).alias("pos", "token"))
    known = F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id"))
    merged = rows.join(vocabulary.select("token", "token_id"), "token", "left").groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(known)), lambda p: p["token_id"]).alias("ids"), F.count("token").cast("int").alias("n_tokens")
    )
    return encoded.unionByName(merged.withColumn("n_known", F.size("ids")))


def decode_ids(df: DataFrame, ids_col: str, key: str, vocabulary: DataFrame, out: str = "text") -> DataFrame:
    """Add ``out``: the tokens of ``ids_col`` looked up in the vocabulary and joined by single spaces."""
    rows = df.select(key, F.posexplode_outer(ids_col).alias("_pos", "token_id"))
    looked = rows.join(vocabulary.select("token_id", "token"), "token_id", "left")
    texts = looked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "token"))).alias("_pairs"))
    joined = texts.select(key, F.array_join(F.transform("_pairs", lambda p: p["token"]), " ").alias(out))
    return df.join(joined, key, "left")


def _store_key(data_dir: str, size: int) -> str:
    raw = f"{os.path.abspath(data_dir)}|{size}|{TOKEN_PATTERN}|{'|'.join(PRE_TAGS)}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def _read_stored(spark: SparkSession, paths: list[str]) -> list[DataFrame] | None:
    try:
        return [spark.read.parquet(p) for p in paths]
    except AnalysisException:
        return None


def corpus_store(
    spark: SparkSession,
    data_dir: str,
    size: int = VOCABULARY_SIZE,
    store_dir: str | None = None,
    rebuild: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The stored (vocabulary, encoded corpus), built and written on first use.

    The store lives in ``store_dir`` or, by default, under the shared folder
    in a sub-folder named from the input folder and vocabulary size. A later
    call reads the stored tables back; ``rebuild=True`` recomputes them.
    """
    root = store_dir or f"{shared_dir(spark)}/corpus-{_store_key(data_dir, size)}"
    vocab_path, encoded_path = f"{root}/vocabulary", f"{root}/encoded"
    if not rebuild:
        stored = _read_stored(spark, [vocab_path, encoded_path])
        if stored is not None:
            return stored[0], stored[1]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    build_vocabulary(docs, size).coalesce(1).write.mode("overwrite").parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    encode_documents(docs, vocab).write.mode("overwrite").parquet(encoded_path)
    return vocab, spark.read.parquet(encoded_path)


def vocabulary(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The stored vocabulary: token, token_id, n."""
    return corpus_store(spark, data_dir, size)[0].select("token", "token_id", "n")


def encode(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The stored encoded corpus: doc_id, ids, n_tokens, n_known."""
    return corpus_store(spark, data_dir, size)[1].select("doc_id", "ids", "n_tokens", "n_known")


def _uniform(*parts: Column) -> Column:
    """A value in [0, 1) from a hash of ``parts``: the same inputs always give the same value."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def draw_windows(encoded: DataFrame, count: int, length: int, seed: int) -> DataFrame:
    """``count`` window starts drawn with replacement, uniformly over every position with ``length`` + 1 ids ahead.

    Positions are numbered 0..M-1 across documents in doc_id order (a
    distributed running total of each document's number of starts). Draw
    ``w`` picks position hash(seed, w) mod M, so the result depends only on
    the seed and the data. Positions are matched to documents through
    fixed-size chunks of the position range, an equi-join in which each
    draw meets only the few documents overlapping its chunk.
    """
    spark = encoded.sparkSession
    starts = encoded.select("doc_id", (F.col("n_known") - F.lit(length)).alias("m")).filter(F.col("m") > 0)
    totals = starts.agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("docs")).first()
    total, n_docs = (totals["total"] or 0), totals["docs"]
    schema = "window_no int, doc_id bigint, start int"
    if total == 0:
        return spark.createDataFrame([], schema)
    chunk = max(1, -(-total // n_docs))
    placed = running_totals(starts, "doc_id", ["m"]).withColumn("off", F.col("m_cum") - F.col("m"))
    spans = placed.select(
        "doc_id",
        "off",
        "m",
        F.explode(F.sequence(F.floor(F.col("off") / chunk), F.floor((F.col("off") + F.col("m") - 1) / chunk))).alias("chunk"),
    )
    draws = spark.range(count).select(
        F.col("id").cast("int").alias("window_no"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("r"),
    ).withColumn("chunk", F.floor(F.col("r") / chunk))
    hit = spans.join(draws, "chunk").filter((F.col("r") >= F.col("off")) & (F.col("r") < F.col("off") + F.col("m")))
    return hit.select("window_no", "doc_id", (F.col("r") - F.col("off")).cast("int").alias("start"))


def windows_from(encoded: DataFrame, count: int, length: int, seed: int) -> DataFrame:
    """Drawn windows with their ids and the following id.

    The draws are written first, so their size is known: Spark then broadcasts
    them and leaves the documents where they are, unless there are too many.
    """
    drawn = stored(draw_windows(encoded, count, length, seed), "draws")
    joined = encoded.select("doc_id", "ids").join(drawn, "doc_id")
    return joined.select(
        "window_no",
        "doc_id",
        "start",
        F.slice("ids", F.col("start") + 1, length).alias("ids"),
        F.element_at("ids", F.col("start") + length + 1).alias("next_id"),
    )


def next_token_windows(
    spark: SparkSession,
    data_dir: str,
    count: int = WINDOW_COUNT,
    length: int = WINDOW_LENGTH,
    seed: int = 0,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Training windows: window_no, doc_id, start, ids (``length`` ids), next_id."""
    return windows_from(encode(spark, data_dir, size), count, length, seed)


# Ids of the corpus that one task counts, and ids that it numbers at a time.
PART_IDS = 1_000_000
BATCH_IDS = 4_000_000
FEWEST_PARTS = 16


def next_token_counts(
    encoded: DataFrame, max_context: int = MAX_CONTEXT, min_context: int = 1, id_bound: int | None = None
) -> DataFrame:
    """n-gram counts and probabilities: context_len, context, next_id, n, p.

    Each position ``i`` of a document yields one count per context length ``c``
    with ``c`` ids before it; contexts never cross documents. When every id is
    known to be below ``id_bound``, an id and its context are one exact 64-bit
    number (ids as digits in base ``id_bound + 1``), and each position is
    shuffled once, with its longest context.
    """
    if id_bound is not None and _fits(id_bound, max_context):
        counted = _packed_counts(encoded, max_context, min_context, id_bound + 1, model_parts(encoded))
        return counted.select("context_len", "context", "next_id", "n", "p")
    ids = F.col("ids")

    def grams_at(i: Column) -> Column:
        return F.array(
            *[
                F.when(i > c, F.struct(
                    F.lit(c).alias("context_len"),
                    (F.slice(ids, i - c, F.lit(c)) if c > 0 else F.array().cast("array<int>")).alias("context"),
                    F.element_at(ids, i).alias("next_id"),
                ))
                for c in range(min_context, max_context + 1)
            ]
        )

    per_doc = encoded.filter(F.size(ids) > 0).select(F.flatten(F.transform(F.sequence(F.lit(1), F.size(ids)), grams_at)).alias("g"))
    grams = per_doc.select(F.explode_outer("g").alias("g")).filter(F.col("g").isNotNull()).select("g.*")
    counted = grams.groupBy("context_len", "context", "next_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("context_len", "context")))


def _fits(id_bound: int, max_context: int) -> bool:
    """Whether an id with its longest context is one 64-bit number."""
    return (id_bound + 1) ** (max_context + 1) < 1 << 63


def model_parts(encoded: DataFrame) -> int:
    """The number of parts that the next-token model of a corpus is counted and stored in."""
    total = encoded.agg(F.sum(F.size("ids"))).first()[0] or 0
    return max(FEWEST_PARTS, -(-total // PART_IDS))


def _numbered_grams(batches: Iterator[pa.RecordBatch], max_context: int, min_context: int, base: int) -> Iterator[pa.RecordBatch]:
    """``place, gram, n``: the ids with their contexts as numbers, counted in each batch.

    Contexts of up to one id are counted on their own. Other ids come with their
    longest context, which holds the shorter ones. ``place`` is the context's last two ids.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        step = (np.cumsum(lengths) - lengths) // BATCH_IDS
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            digits = batch.column("ids").slice(start, stop - start).flatten().to_numpy(zero_copy_only=False).astype(np.int64) + 1
            sizes = lengths[start:stop]
            before = np.arange(len(digits)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            grams, found = digits.copy(), []
            for c in range(max_context + 1):
                if c:
                    has = np.flatnonzero(before >= c)
                    grams[has] += digits[has - c] * base**c
                if min_context <= c < 2:
                    found.append(np.unique(grams[before >= c], return_counts=True))
            if max_context >= 2:
                found.append(np.unique(grams[before >= max(min_context, 2)], return_counts=True))
            for gram, n in found:
                yield pa.RecordBatch.from_arrays([pa.array(gram // base % base**2), pa.array(gram), pa.array(n)], ["place", "gram", "n"])


def _packed_counts(encoded: DataFrame, max_context: int, min_context: int, base: int, parts: int) -> DataFrame:
    """The counts of :func:`next_token_counts` with ``place``, by which they are dealt to ``parts`` tasks.

    All contexts of a position but the shortest end in the same two ids, so they
    are counted, and their totals taken, in the task that the position is sent to.
    """
    number = partial(_numbered_grams, max_context=max_context, min_context=min_context, base=base)
    rows = encoded.select("ids").mapInArrow(number, "place long, gram long, n long").repartition(parts, "place")
    gram = F.col("gram")
    held = [F.when(gram < base**2, gram)]
    held += [F.when(gram >= base**c, gram % base ** (c + 1)) for c in range(max(min_context, 2), max_context + 1)]
    grams = rows.select("place", F.explode(F.array_compact(F.array(*held))).alias("gram"), "n")
    counted = grams.groupBy("place", "gram").agg(F.sum("n").alias("n")).withColumn("before", F.expr(f"gram div {base}"))
    with_p = counted.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("place", "before")))
    length, context = F.lit(0), F.array().cast("array<int>")
    for c in range(1, max_context + 1):
        is_longer = F.col("before") >= base ** (c - 1)
        ids = [F.expr(f"cast(before div {base**k} % {base} - 1 as int)") for k in reversed(range(c))]
        length, context = F.when(is_longer, c).otherwise(length), F.when(is_longer, F.array(*ids)).otherwise(context)
    return with_p.select("place", length.alias("context_len"), context.alias("context"), (gram % base - 1).cast("int").alias("next_id"), "n", "p")


def ngram_model(
    spark: SparkSession, data_dir: str, max_context: int = MAX_CONTEXT, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Next-token probabilities for contexts of 1..``max_context`` preceding ids."""
    return next_token_counts(encode(spark, data_dir, size), max_context, 1, size)


# Multiplier and prime modulus of the context key, a polynomial hash that Spark
# and plain Python compute alike without overflow.
_KEY_BASE = 31_337
_KEY_MOD = 2_147_483_647


def _context_key(length: Column, context: Column) -> Column:
    """A lookup key of a context: equal contexts get equal keys (different ones rarely do)."""
    return F.aggregate(
        context, length.cast("long"), lambda acc, x: (acc * _KEY_BASE + x.cast("long") + 1) % _KEY_MOD
    )


def context_key(context: list[int]) -> int:
    """The key of ``context`` as :func:`_context_key` computes it in Spark."""
    acc = len(context)
    for x in context:
        acc = (acc * _KEY_BASE + x + 1) % _KEY_MOD
    return acc


def stored_model(
    spark: SparkSession, data_dir: str, max_context: int = MAX_CONTEXT, size: int = VOCABULARY_SIZE, rebuild: bool = False
) -> DataFrame:
    """The next-token model with the empty context (unigram fallback), stored once and keyed for lookups.

    Each part of the count is written where it was made, to a folder of its
    own and sorted by a hash of the context. A lookup of a few contexts opens
    only the folders that :func:`_part` names for them.
    """
    path = f"{shared_dir(spark)}/corpus-{_store_key(data_dir, size)}/model-{max_context}"
    if not rebuild:
        stored = _read_stored(spark, [path])
        if stored is not None:
            return stored[0]
    encoded = encode(spark, data_dir, size)
    parts = model_parts(encoded)
    model = next_token_counts(encoded, max_context, 0, size)
    last, second = (F.coalesce(F.try_element_at("context", F.lit(-i)).cast("long") + 1, F.lit(0)) for i in (1, 2))
    place = last + second * (size + 1)
    if not _fits(size, max_context):
        model = model.repartition(parts, place)
    keyed = model.withColumns({"key": _context_key(F.col("context_len"), F.col("context")), "part": _part(place, parts)})
    keyed.sortWithinPartitions("part", "key").write.mode("overwrite").partitionBy("part").parquet(path)
    return spark.read.parquet(path)


def _part(place: Column, parts: int) -> Column:
    """The part of the stored model that holds the contexts ending in the two ids of ``place``."""
    return F.pmod(F.hash(place.cast("long")), F.lit(parts))


def sample_next(temperature: Column, *salt: Column) -> Column:
    """Aggregate choosing the next id: argmax of p at temperature 0, else a draw in proportion to p^(1/T).

    The draw uses the Gumbel-max rule with a hashed uniform per candidate,
    ln(p)/T - ln(-ln(u)), so it is reproducible and needs no normalisation.
    """
    u = F.lit(1e-12) + _uniform(*salt, F.col("next_id")) * F.lit(1.0 - 2e-12)
    gumbel = -F.log(-F.log(u))
    score = F.when(temperature <= 0, F.log("p")).otherwise(F.log("p") / temperature + gumbel)
    return F.max_by(F.col("next_id"), F.struct(score, -F.col("next_id")))


def generate(
    spark: SparkSession,
    data_dir: str,
    n_texts: int = GENERATED_TEXTS,
    steps: int = GENERATED_TOKENS,
    seed: int = 0,
    max_context: int = MAX_CONTEXT,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Extend ``n_texts`` seed windows drawn from the corpus by ``steps`` sampled tokens each.

    Each seed draws its own temperature in [0, 1). At every step the next id
    comes from the longest context (up to ``max_context`` ids) the model
    knows, falling back to the unigram distribution. Generation is
    sequential by nature, so the state (``n_texts`` id lists, bounded by the
    parameters and not by the data) is carried from step to step; each step
    is one Spark job that reads only the model rows of the current contexts
    (from their folders of the stored model) and samples in Spark.
    Columns: seed_no, temperature, seed_text, generated_ids, text.
    """
    vocab, encoded = corpus_store(spark, data_dir, size)
    model = stored_model(spark, data_dir, max_context, size)
    parts = model_parts(encoded)
    seeds = windows_from(encoded, n_texts, WINDOW_LENGTH, seed).select(
        F.col("window_no").alias("seed_no"),
        _uniform(F.lit(seed), F.lit("temperature"), F.col("window_no")).alias("temperature"),
        F.col("ids").alias("seed_ids"),
    )
    state = {r["seed_no"]: (r["temperature"], list(r["seed_ids"]), []) for r in seeds.collect()}
    ctx_schema = "seed_no int, temperature double, context_len int, context array<int>, key long"
    for step in range(steps):
        rows, places = [], set()
        for seed_no, (temperature, seed_ids, made) in state.items():
            seq = seed_ids + made
            for c in range(0, min(max_context, len(seq)) + 1):
                context = seq[len(seq) - c:] if c else []
                rows.append((seed_no, temperature, c, context, context_key(context)))
                places.add(sum((x + 1) * (size + 1) ** i for i, x in enumerate(reversed(context[-2:]))))
        if not rows:
            break
        ctx = spark.createDataFrame(rows, ctx_schema)
        keys = sorted({r[4] for r in rows})
        held = F.col("part").isin([_part(F.lit(place), parts) for place in sorted(places)])
        found = model.filter(held & F.col("key").isin(keys)).join(F.broadcast(ctx), ["key", "context_len", "context"])
        longest = found.withColumn("_best", F.max("context_len").over(Window.partitionBy("seed_no")))
        chosen = longest.filter(F.col("context_len") == F.col("_best")).groupBy("seed_no", "temperature").agg(
            sample_next(F.col("temperature"), F.lit(seed), F.col("seed_no"), F.lit(step)).alias("_next")
        )
        for r in chosen.collect():
            state[r["seed_no"]][2].append(r["_next"])
    result = spark.createDataFrame(
        [(k, t, ids, made) for k, (t, ids, made) in sorted(state.items())],
        "seed_no int, temperature double, seed_ids array<int>, generated_ids array<int>",
    )
    with_seed = decode_ids(result, "seed_ids", "seed_no", vocab, "seed_text")
    with_text = decode_ids(with_seed, "generated_ids", "seed_no", vocab, "text")
    return with_text.select("seed_no", "temperature", "seed_text", "generated_ids", "text")
