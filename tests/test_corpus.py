import os
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from quarry.plans import corpus
from tests.conftest import assert_same_rows

# Plain-Python statement of the tokeniser, used as the brute-force answer.
PY_TOKEN = regex.compile(r"[\p{L}\p{Nd}']+|[^\s\p{L}\p{Nd}']")


def py_tokens(text):
    if text is None:
        return []
    for tag in corpus.PRE_TAGS:
        text = text.replace(tag, "")
    return PY_TOKEN.findall(text)


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def made_up_docs(spark):
    # Made-up texts for the test, with odd rows: no text, empty text, tags, apostrophes and other scripts.
    rows = [
        (3, "it's <pre>the</pre> end. The end!"),
        (1, "the cat, the dog; the end"),
        (2, None),
        (4, ""),
        (5, "Ünïcode ٣٤ digits — and   spaces\tand\nlines 'quoted'"),
        (6, "<pre></pre>"),
        (7, "the the the cat"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("job,sql", [(corpus.vocabulary, corpus.VOCABULARY_SQL), (corpus.encode, corpus.ENCODE_SQL)])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_ngram_model_matches_sql(spark, tiny):
    assert_same_rows(corpus.ngram_model(spark, tiny), tiny, corpus.NGRAM_MODEL_SQL)


def test_vocabulary_brute_force(spark, made_up_docs):
    got = corpus.build_vocabulary(made_up_docs, 4).orderBy("token_id").collect()
    counts, first = Counter(), {}
    for doc_id, text in sorted(made_up_docs.collect()):
        for pos, tok in enumerate(py_tokens(text)):
            counts[tok] += 1
            first.setdefault(tok, (doc_id, pos))
    want = sorted(counts, key=lambda t: (-counts[t], first[t]))[:4]
    assert [r.token for r in got] == want
    assert [r.token_id for r in got] == [0, 1, 2, 3]
    assert [r.n for r in got] == [counts[t] for t in want]


def test_encode_law(spark, made_up_docs):
    vocab = corpus.build_vocabulary(made_up_docs, 5)
    enc = {r.doc_id: r for r in corpus.encode_documents(made_up_docs, vocab).collect()}
    decoded = corpus.decode_ids(corpus.encode_documents(made_up_docs, vocab), "ids", "doc_id", vocab)
    by_id = {r.doc_id: r.text for r in decoded.collect()}
    words = {r.token for r in vocab.collect()}
    assert set(enc) == {1, 2, 3, 4, 5, 6, 7}
    for doc_id, text in made_up_docs.collect():
        toks = py_tokens(text)
        known = [t for t in toks if t in words]
        assert enc[doc_id].n_tokens == len(toks)
        assert enc[doc_id].n_known == len(enc[doc_id].ids) == len(known)
        assert (by_id[doc_id] or "") == " ".join(known)


def test_windows_laws_and_partition_independence(spark, tiny):
    enc = corpus.encode(spark, tiny)
    a = corpus.windows_from(enc, 500, 10, seed=7)
    b = corpus.windows_from(enc.repartition(5, "n_known"), 500, 10, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert [r[0] for r in rows_a] == list(range(500))
    ids = {r.doc_id: r.ids for r in enc.collect()}
    for window_no, doc_id, start, win, nxt in rows_a:
        assert win == ids[doc_id][start:start + 10]
        assert nxt == ids[doc_id][start + 10]
    other = sorted(tuple(r) for r in corpus.windows_from(enc, 500, 10, seed=8).collect())
    assert other != rows_a


def test_ngram_laws(spark, made_up_docs):
    vocab = corpus.build_vocabulary(made_up_docs, 100)
    enc = corpus.encode_documents(made_up_docs, vocab)
    model = corpus.next_token_counts(enc, 2).toPandas()
    sums = model.groupby(["context_len", model.context.map(tuple)]).p.sum()
    assert sums.round(9).eq(1).all()
    lengths = [len(r.ids) for r in enc.collect()]
    for c in (1, 2):
        assert model[model.context_len == c].n.sum() == sum(max(0, n - c) for n in lengths)


def test_context_key_agrees_with_spark(spark):
    from pyspark.sql import functions as F

    contexts = [[], [0], [5, 9], [9999, 1, 42]]
    df = spark.createDataFrame([(c,) for c in contexts], "context array<int>")
    got = [r.k for r in df.select(corpus._context_key(F.size("context"), F.col("context")).alias("k")).collect()]
    assert got == [corpus.context_key(c) for c in contexts]


def test_store_is_reused(spark, tiny):
    v1, e1 = corpus.corpus_store(spark, tiny)
    v2, e2 = corpus.corpus_store(spark, tiny)
    assert sorted(v1.inputFiles()) == sorted(v2.inputFiles())
    assert sorted(e1.inputFiles()) == sorted(e2.inputFiles())


def test_generate_shape(spark, tiny):
    out = corpus.generate(spark, tiny, n_texts=3, steps=4).collect()
    vocab_size = corpus.vocabulary(spark, tiny).count()
    assert len(out) == 3
    for r in out:
        assert len(r.generated_ids) == 4
        assert all(0 <= i < vocab_size for i in r.generated_ids)
        assert len(r.text.split(" ")) == 4
        assert 0 <= r.temperature < 1


def test_vocabulary_and_encoding_leave_tokens_in_place(spark, made_up_docs):
    """Tokens are counted in hash tables, not sorted, and documents with an id of their own are not shuffled."""
    vocab = corpus.build_vocabulary(made_up_docs, 5)
    assert "SortAggregate" not in vocab._jdf.queryExecution().executedPlan().toString()
    plan = corpus.encode_documents(made_up_docs, vocab)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Aggregate" not in plan


def test_texts_that_share_an_id_are_one_document(spark):
    # Made-up texts for the test.
    docs = spark.createDataFrame([(1, "a b"), (1, "a c"), (2, "b"), (None, "c"), (None, "c a")], "doc_id long, text string")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "token string, token_id int")
    got = {r.doc_id: (r.ids, r.n_tokens, r.n_known) for r in corpus.encode_documents(docs, vocab).collect()}
    assert got == {1: ([0, 0, 1], 4, 3), 2: ([1], 1, 1), None: ([0], 3, 1)}


def test_windows_leave_documents_in_place(spark, tiny):
    """Few draws go to the documents; the documents are not shuffled to them."""
    plan = corpus.windows_from(corpus.encode(spark, tiny), 500, 10, seed=7)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_ngram_counts_shuffle_each_position_once(spark, tiny):
    """Ids packed with their contexts give the counts of the plain arrays, by one shuffle."""
    encoded = corpus.encode(spark, tiny).where("doc_id % 7 = 0").select("ids")
    for shortest, longest in ((1, 3), (0, 1), (3, 3)):
        packed = corpus.next_token_counts(encoded, longest, shortest, corpus.VOCABULARY_SIZE)
        plain = corpus.next_token_counts(encoded, longest, shortest)
        assert packed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, plain.collect()))


def test_contexts_are_found_in_their_part_of_the_stored_model(spark, tiny):
    """Every row of the model lies in the folder that a lookup of its context opens, and each part is one file."""
    model = corpus.stored_model(spark, tiny)
    parts = corpus.model_parts(corpus.encode(spark, tiny))
    base = corpus.VOCABULARY_SIZE + 1
    place = F.aggregate(F.slice(F.reverse("context"), 1, 2), F.struct(F.lit(0).cast("long").alias("sum"), F.lit(1).cast("long").alias("scale")),
                        lambda acc, x: F.struct((acc["sum"] + (x + 1) * acc["scale"]).alias("sum"), (acc["scale"] * base).alias("scale")), lambda acc: acc["sum"])
    assert model.where(F.col("part") != corpus._part(place, parts)).isEmpty()
    assert len(model.inputFiles()) == model.select("part").distinct().count() > 1
