"""Near-duplicate documents and vectors, and repeated passages, against plain comparisons of all pairs."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates as near
from quarry.llm.graph import across_components, connected_components, with_pivots
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.near_vectors import near_vectors
from quarry.llm.repeated_passages import build_sketch, estimated_repeats, remove_repeated_passages

#: Columns that a caller may have beside the needed ones, with names that the operators use themselves.
CLASHING = "1 AS component", "'x' AS k1", "CAST(NULL AS bigint) AS n_words", "2.0 AS row"


def roots(ids, links):
    """The smallest id that links lead to, by repeated merging."""
    group = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base = [[word() for _ in range(200)] for _ in range(6)]
    texts = [" ".join(b) for b in base] + [" ".join(base[0])] * 3
    for b in base[:4]:
        for changes in (1, 2, 3, 6, 12):
            copy = list(b)
            for at in rng.sample(range(200), changes):
                copy[at] = word()
            texts.append(("  " if changes % 2 else "\n").join(copy).upper())
    texts += [" ".join(base[4][:90] + base[5][20:80]), " ".join(base[5][:49]), "one two", "ONE  two", "", None, " \n ", "x " * 300, "x " * 301]
    return list(enumerate(texts, start=10))


def test_connected_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (102, 100), (100, 101)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_members_of_different_components_meet_and_rows_stay_few(spark):
    rows = [(1, i, 0 if i < 950 else i) for i in range(1000)] + [(2, i, 5) for i in range(50)]
    members = spark.createDataFrame(rows, "node long, doc long, component long")
    parts = {}
    for r in across_components(members, "node", 100).collect():
        assert r.node == 1
        parts.setdefault(r.part, set()).add(r.doc)
    met = {(a, b) for docs in parts.values() for a in docs if a >= 950 for b in docs}
    assert met == {(a, b) for a in range(950, 1000) for b in range(1000)}
    assert sum(map(len, parts.values())) < 2000
    assert with_pivots(members, "node", "doc", 100, 10).count() < 1500


@pytest.mark.parametrize("leaf, pivots, many", [(near.LEAF, near.PIVOTS, near.MANY), (3, 1, near.MANY), (3, 1, 2)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, leaf, pivots, many):
    """Also where every group is too large for one part and has few pivots, and where nodes branch further."""
    monkeypatch.setattr(near, "MANY", many)
    monkeypatch.setattr(near, "LEAF", leaf)
    monkeypatch.setattr(near, "PIVOTS", pivots)
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    docs = spark.createDataFrame([*rows, (None, rows[0][1]), rows[0]], "doc_id long, text string").selectExpr("*", *CLASHING)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_a_large_group_of_near_copies_stays_one_group(spark):
    rng = random.Random(1)
    base = [str(rng.random()) for _ in range(150)]
    rows = [(i, " ".join(base[:i % 150] + [str(i)] + base[i % 150 + 1 :])) for i in range(700)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in got.groupBy("component_id").count().collect()] == [(0, 700)]


def test_documents_that_share_a_passage_are_compared_in_few_rows(spark, monkeypatch):
    """A passage makes up over half of every document, and the only near copy is still found."""
    compared, linked = [], near._linked
    monkeypatch.setattr(near, "LEAF", 20)
    monkeypatch.setattr(near, "MANY", 100)
    monkeypatch.setattr(near, "_linked", lambda parts, *more: compared.append(parts.count()) or linked(parts, *more))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join([passage, *(f"w{i}-{k}" for k in range(40))])) for i in range(1000)]
    rows.append((1000, f"{rows[500][1]} end"))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in got.where("not kept").select("doc_id", "component_id").collect()] == [(1000, 500)]
    assert sum(compared) < 20 * len(rows), compared


@pytest.mark.parametrize("digest", [True, False])
def test_repeated_passages_equal_a_plain_search(spark, digest):
    rows = made_up_texts()
    first, want = {}, {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        want[i] = len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string").selectExpr("*", *CLASHING)
    got = remove_repeated_passages(docs, digest=digest).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        n_words, n_removed, kept = want[r.doc_id] if r.doc_id else (200, 0, rows[0][1].split())
        assert (r.n_words, r.n_removed) == (n_words, n_removed)
        assert (r.kept == hashlib.sha256(" ".join(kept).encode()).hexdigest()) if digest else (r.kept.split() == kept)
        if not digest and not n_removed:
            assert r.kept == (dict(rows).get(r.doc_id, rows[0][1]) or "")


def test_texts_without_an_id_keep_their_words(spark):
    """Rows without an id neither lose words nor take any, whoever has the same text."""
    passage, rest = " ".join(f"w{i}" for i in range(60)), " ".join(f"r{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (2, f"{rest} {passage}"), (None, f"{rest} {passage}"), (None, rest)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 60, 0), (0, 120, 0), (1, 60, 0), (2, 120, 60)]


@pytest.mark.parametrize("width", [50, 16000])
def test_sketch_never_counts_too_few(spark, width):
    anchors = spark.range(1000).selectExpr("explode(sequence(0, id % 3)) AS copy", "id AS anchor").repartition(7)
    got = {r.anchor: r.estimate for r in estimated_repeats(anchors, build_sketch(anchors, width), width).collect()}
    assert all(got.get(i, 1) >= i % 3 + 1 for i in range(1000))
    wrong = sum(n != i % 3 + 1 for i, n in got.items())
    assert wrong < 30 if width == 16000 else len(got) == 1000


def test_passages_of_an_empty_table_and_of_a_long_text(spark):
    """A text above the size that tasks handle at once is judged whole."""
    words = [f"w{i}" for i in range(200_000)]
    long = " ".join(words)
    docs = spark.createDataFrame([(1, long), (2, " ".join(["x", *words[-70:]])), (3, "y " + long)], "doc_id long, text string")
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    got = {r.doc_id: (r.n_removed, r.kept.strip()) for r in remove_repeated_passages(docs).collect()}
    assert got[1] == (0, long) and got[3] == (200_000, "y")
    assert got[2] == (70, "x")


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((40, 16))
    rows = [(i, (centers[i % 40] * (i + 1) + rng.standard_normal(16) * 0.12 * (i + 1)).tolist()) for i in range(240)]
    rows += [(500 + i, rows[0][1]) for i in range(3)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [float("inf")] * 16), (None, rows[0][1]), (906, [1.0, 2.0])]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    links = [(a, b) for a, b in itertools.combinations(units, 2) if units[a] @ units[b] >= 0.95]
    want, counts = roots(units, links), dict.fromkeys(units, 0)
    for pair in links:
        for i in pair:
            counts[i] += 1
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", *CLASHING)
    got = near_vectors(vectors).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (counts.get(r.vec_id, 0), want.get(r.vec_id, r.vec_id), want.get(r.vec_id, r.vec_id) == r.vec_id)


def test_isolated_pairs_in_a_dense_cluster_are_found(spark):
    """20,000 vectors with a mean cosine of 0.8, and 300 pairs among them at 0.955."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    spread = unit(rng.standard_normal((20000, 63)))
    away = rng.standard_normal((300, 63))
    away = unit(away - (away * spread[:300]).sum(axis=1, keepdims=True) * spread[:300])
    share = (0.955 - 0.8) / 0.2
    spread = np.concatenate([spread, share * spread[:300] + np.sqrt(1 - share**2) * away])
    rows = np.hstack([np.full((len(spread), 1), np.sqrt(0.8)), np.sqrt(0.2) * spread])
    want = np.concatenate([(rows[at : at + 2000] @ rows.T >= 0.95).sum(axis=1) - 1 for at in range(0, len(rows), 2000)])
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.FixedSizeListArray.from_arrays(rows.ravel(), 64).cast(pa.list_(pa.float64()))})
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(table)).select("vec_id", "n_links").collect()}
    assert want.sum() >= 600
    recall = sum(got.values()) / want.sum()
    assert 0.98 <= recall <= 1, recall


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
