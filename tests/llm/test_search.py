"""Lexical search, vector search and the filter audit against plain versions over small made-up rows."""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import filter_audit, lexical_search, queries
from quarry.llm.filter_audit import Trie, audit_filters, failed_filters
from quarry.llm.lexical_search import search_documents
from quarry.llm.vector_search import score_bounds, top_inner_products
from quarry.sources.tables import read_table


def _whole(vector, scale=256):
    if not vector or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def _nearest(queries_, rows, k):
    """Every query against every other row."""
    out = set()
    for at, (q, vector) in queries_:
        a = _whole(vector)
        if q is None or a is None:
            continue
        scores = [(-sum(x * y for x, y in zip(a, b)), v) for i, (v, other) in enumerate(rows) if i != at and v is not None and (b := _whole(other)) and len(a) == len(b)]
        out |= {(q, rank, v, -s) for rank, (s, v) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_vector_search_equals_comparing_all_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((300, 8)) * 10.0 ** rng.integers(-3, 4, (300, 1)))]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [(2000 + i, [0.0] * 8) for i in range(60)]
    rows += [(3000, None), (3001, []), (3002, [1.0, None] * 4), (3003, [math.nan] * 8), (3004, [math.inf] * 8), (None, rows[1][1]), (3050, [1.0, 2.0]), (3051, [0.5, -2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"row": F.lit("x"), "score": F.lit(1)})
    got = top_inner_products(df.where("vec_id % 50 = 0"), df, 5)
    assert {tuple(r) for r in got.collect()} == _nearest([(i, r) for i, r in enumerate(rows) if r[0] is not None and r[0] % 50 == 0], rows, 5)
    assert top_inner_products(df.limit(0), df).count() == top_inner_products(df.where("vec_id = 50"), df.limit(0)).count() == 0


def test_bounds_hold_the_exact_products():
    rng = np.random.default_rng(4)
    asked, vectors = (rng.integers(-(2**size), 2**size, (50, 16)) for size in (12, 20))
    low = vectors.min(axis=1)
    step = (vectors.max(axis=1) - low) // 256 + 1
    lower, upper = score_bounds(asked, (vectors - low[:, None]) // step[:, None], low, step)
    assert (lower <= asked @ vectors.T).all() and (asked @ vectors.T <= upper).all()


def _best_documents(docs, items, k):
    """Every item against every document."""
    terms = lambda text: re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(d, Counter(terms(t))) for d, t in docs]
    some, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        asked, scores = Counter(terms(text)), []
        for d, c in counts:
            m = 75 + 25 * c.total() * some // length
            weight = lambda t: math.floor(1000 * math.log((2 * some + 2) / (2 * held[t] + 1)))
            score = sum(n * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in asked.items() if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard", [300, 2_000_000])
def test_lexical_search_equals_scoring_all_documents(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "READ", 2)
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ["w", "É", "x9", "漢"] for b in range(40)]
    text = lambda n: " ".join(words[int(i)] for i in np.minimum(rng.zipf(1.3, n) - 1, 159))
    docs = [(i, text(int(rng.integers(1, 40)))) for i in range(400)] + [(500 + i, "W3 same, same-text É1") for i in range(50)]
    docs += [(900, None), (901, ""), (902, "-- !"), (None, "w3 w4"), (903, "Wörter w3_w4\x00w5 " * 70_000)]
    items = [(i, text(12)) for i in range(12)] + [(50, "same text"), (51, None), (52, "!"), (53, "unknownterm"), (54, "W3 w3 w3 É1")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"term": F.lit(1), "n": F.lit("x")})
    got = search_documents(df, spark.createDataFrame([*items, items[0]], "item_id long, text string"), 7)
    assert {tuple(r) for r in got.collect()} == _best_documents(docs, items, 7)


def test_lexical_search_of_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert search_documents(some, none).count() == 0
    assert search_documents(some.limit(0), some.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_trie_holds_the_smallest_id_of_each_text():
    texts = [b"", b"ab", b"abc", b"abd", b"ab", b"b", b"", b"abcabc", b"abc"]
    trie = Trie()
    copies = [i for at, t in enumerate(texts) for i, _, _ in trie.insert(t).claim(10 - at % 7, ("x", 0))]
    ids = {t: min(10 - j % 7 for j, u in enumerate(texts) if u == t) for t in texts}
    assert {t: node.least for t, node in trie.texts()} == ids
    assert sorted([*copies, *ids.values()]) == sorted(10 - at % 7 for at in range(len(texts)))


def _failed(docs):
    """The failed filters of each row, one text at a time."""
    out = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall("[^\\x20\\x09-\\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), copy]
        out.append({f for f, failed in zip("ABCDE", fails) if failed})
    return out


@pytest.mark.parametrize("trie", [200, 32 << 20])
def test_audit_equals_applying_the_filters_in_every_order(spark, monkeypatch, trie):
    monkeypatch.setattr(filter_audit, "TRIE", trie)
    rng = np.random.default_rng(6)
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + "#", "w " * 120, "A" * 30 + long, "short", "", None, "short A", long + " é漢", "| " * 120 + "ABC" * 99, long * 3000]
    docs = [(int(i), texts[int(t)], [None, "", "en", "de"][int(x)]) for i, t, x in zip(rng.permutation(300), np.append(rng.integers(0, 10, 298), [10, 10]), rng.integers(0, 4, 300))]
    docs += [(None, long, "en"), (None, long, "en"), docs[0], docs[5]]
    labels = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 300, 2)] + [(0, None, 1), (4, 1, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5).withColumns({"part": F.lit(1), "mask": F.lit("x"), "n": F.lit(0)})
    failed = _failed(docs)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}

    want = {}
    for part in {x or "" for _, _, x in docs}:
        rows = [(i, f) for (i, _, x), f in zip(docs, failed) if (x or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, stay = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
                shapley[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(stay), len(gone), sum(letter in f for _, f in rows) - len(gone), sum(f == {letter} for _, f in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
                left = stay
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert got == want


def test_audit_of_no_documents_is_empty(spark, sf):
    docs = read_table(spark, sf, "documents").limit(0)
    assert failed_filters(docs).count() == audit_filters(docs, read_table(spark, sf, "labels")).count() == 0


def test_queries_cover_their_tables(spark, odd):
    audit = queries.filter_orders(spark, odd)
    documents = read_table(spark, odd, "documents")
    assert audit.count() == 600 * documents.select(F.coalesce("lang", F.lit(""))).distinct().count()
    assert audit.where("step = 1 and filter_order = 'ABCDE'").agg(F.sum(F.col("kept") + F.col("removed"))).first()[0] == documents.count()
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd, "embeddings").select("vec_id", "embedding").collect()]
    asked = [(i, r) for i, r in enumerate(rows) if r[0] is not None and r[0] % 50 == 0]
    assert {tuple(r) for r in queries.embedding_neighbours(spark, odd).collect()} == _nearest(asked, rows, 5)
    docs, items = ([tuple(r) for r in read_table(spark, odd, t).select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in queries.benchmark_matches(spark, odd).collect()} == _best_documents(docs, items, 20)
