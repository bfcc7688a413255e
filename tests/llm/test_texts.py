"""Languages, quality, tokens, packing and URL rules on small made-up rows and on held-out documents."""

import base64
import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import queries, token_counts
from quarry.llm.languages import best_labels, label_languages, learn_languages
from quarry.llm.packing import best_boundaries, pack, word_count
from quarry.llm.pieces import decode, encode, load_pieces
from quarry.llm.quality_rules import quality_rules
from quarry.llm.quality_votes import SHARPNESS, learn_quality, score_quality, text_features
from quarry.llm.token_counts import count_tokens
from quarry.llm.url_rules import build_cascade, judge_urls
from quarry.sources.tables import read_table

ODD_TEXTS = ["", None, " ", "  a  b ", "ﬁ Å ½ 漢字かな 🎉x", "a\n\tb", " x▁y ▁ z", "\x00 <s> </s>", "é" * 3000, "12 34 !!", "a b c\n" * 70, "A B C\n\nA B C\n x"]


@pytest.fixture
def odd_docs(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, ODD_TEXTS[3])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "content": F.lit(1), "row": F.lit(2)})


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_viterbi_labels_equal_the_best_of_all_labelings():
    rng = np.random.default_rng(0)
    scores, first, penalty = rng.standard_normal((15, 3)) * 3, np.array([0, 6, 6, 8, 15]), 2.5
    got = best_labels(scores, first, penalty)
    value = lambda a, labels: sum(scores[a + i, x] for i, x in enumerate(labels)) - penalty * sum(x != y for x, y in zip(labels, labels[1:]))
    for a, b in zip(first, first[1:]):
        best = max(itertools.product(range(3), repeat=b - a), key=lambda labels: value(a, labels))
        assert tuple(got[a:b]) == best


def test_languages_of_held_out_documents(spark, sf):
    found = queries.document_languages(spark, sf).join(read_table(spark, sf, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_mixed_text_is_labelled_by_stretch(spark, odd_docs):
    latin, greek = "the cat sat on the mat and then it slept ", "η γάτα κάθισε στο χαλί και μετά κοιμήθηκε "
    model = learn_languages(spark.createDataFrame([(latin * 5, "en"), (greek * 5, "el"), (None, "en"), ("x", None)], "text string, lang string"))
    row = label_languages(spark.createDataFrame([(1, latin * 2 + greek)], "doc_id long, text string"), model).first()
    assert [(s.start, s.end, s.lang) for s in row.spans] == [(0, 2 * len(latin) - 1, "en"), (2 * len(latin), 2 * len(latin) + len(greek) - 1, "el")]
    assert row.lang_pred == "en" and 0.5 < row.score < 1
    got = label_languages(odd_docs, model, whole=True).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    for r in got:
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.row.text or ""))


def test_words_take_only_languages_of_their_script(spark):
    """One Greek word inside Latin text is Greek, however short; a script that nobody taught is left to any language."""
    latin, greek = "the cat sat on the mat and then it slept ", "η γάτα κάθισε στο χαλί και μετά κοιμήθηκε "
    model = learn_languages(spark.createDataFrame([(latin, "en"), (greek, "el")], "text string, lang string"))
    docs = spark.createDataFrame([(1, "the cat η the mat"), (2, "\U00030000\U00030001"), (3, "кот")], "doc_id long, text string")
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "el", "en"]
    assert got[2].lang_pred != "und" and got[3].lang_pred != "und"
    nothing = learn_languages(docs.selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert {r.lang_pred for r in label_languages(docs, nothing).collect()} == {"und"}
    assert label_languages(docs.limit(0), model).count() == 0


def test_quality_rules_count_as_a_plain_loop_does(spark, sf, odd_docs):
    docs = read_table(spark, sf, "documents").select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10**9, "text").where("doc_id is not null"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules(docs).collect():
        words = [w for w in re.split("[\x20\x09-\x0d]+", texts[r.doc_id]) if w]
        lines = Counter(x for x in texts[r.doc_id].split("\n") if re.search("[^\x20\x09-\x0d]", x))
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), sum(lines.values()) - len(lines), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_compression_bands_reject_repetition_and_noise(spark):
    rng = np.random.default_rng(2)
    plain = " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(900))
    noise = " ".join(bytes(rng.integers(33, 127, 12).astype(np.uint8)).decode() for _ in range(900))
    loop = " ".join(f"item {i % 10} of the list costs {i} more" for i in range(900))
    docs = spark.createDataFrame([(1, plain), (2, noise), (3, loop)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules(docs).collect()} == {1: True, 2: False, 3: False}


@pytest.mark.parametrize("size", [4096, 8000, 16384, 30000, 81000])
def test_encoded_data_is_rejected_at_every_length(spark, size):
    """The encoded data is random bytes, made up for the test."""
    data = np.random.default_rng(size).bytes(size)
    lines = [data[i : i + 32].hex() for i in range(0, size, 32)]
    texts = [base64.encodebytes(data).decode(), "\n".join(lines), data.hex(" ")]
    docs = spark.createDataFrame([(i, text[:size]) for i, text in enumerate(texts)], "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in quality_rules(docs).collect()] == [(False, False)] * 3


@pytest.mark.parametrize("size", [3000, 8192])
def test_encoded_data_at_the_end_is_rejected(spark, size):
    """The words and the encoded data are random, made up for the test."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(400)]
    plain = " ".join(rng.choice(words, 3000))[: size + 4090]
    docs = spark.createDataFrame([(1, plain), (2, plain[:size] + base64.encodebytes(rng.bytes(4000)).decode()[:4090])], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules(docs).collect()} == {1: True, 2: False}


def test_clean_documents_stay_inside_the_bands(spark, sf):
    found = quality_rules(read_table(spark, sf, "documents")).where("not base_failed")
    assert found.count() > 500 and found.where("not kept").count() == 0


def test_quality_votes_on_held_out_labels(spark, sf, odd_docs):
    found = queries.document_quality_scores(spark, sf).join(read_table(spark, sf, "labels"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    model = learn_quality(spark.createDataFrame([(1, "a fine text", 1), (2, "### $$$", 0), (3, None, 1)], "doc_id long, text string, label int"))
    got = score_quality(odd_docs, model).collect()
    assert len(got) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in got)


def test_quality_votes_equal_a_plain_vote(spark, sf):
    docs = read_table(spark, sf, "documents").select("doc_id", "text").where("text is not null")
    model = learn_quality(docs.join(read_table(spark, sf, "labels").withColumnRenamed("quality", "label"), "doc_id"), sample=200)
    assert len(model.labels) == 200
    texts = {r.doc_id: r.text for r in docs.orderBy("doc_id").limit(40).collect()}
    got = {r.doc_id: r.score for r in score_quality(docs, model, neighbours=7).collect()}
    for i, text in texts.items():
        own = model.project(text_features(pa.array([text])))[0]
        votes = sorted(((float(own @ v), float(label)) for v, label in zip(model.vectors, model.labels)), reverse=True)[:7]
        weights = [np.exp(SHARPNESS * (near - votes[0][0])) for near, _ in votes]
        assert abs(got[i] - sum(w * label for w, (_, label) in zip(weights, votes)) / sum(weights)) < 1e-3


def test_quality_without_labels_is_neutral(spark, odd_docs):
    model = learn_quality(odd_docs.selectExpr("doc_id", "text", "CAST(NULL AS int) AS label"))
    assert [r.score for r in score_quality(odd_docs, model).collect()] == [0.5] * (len(ODD_TEXTS) + 2)
    assert score_quality(odd_docs.limit(0), model).count() == 0


def test_later_runs_encode_nothing_again(spark, sf, tmp_path, monkeypatch):
    cache = str(tmp_path / "cache")
    first = sorted(queries.document_token_counts(spark, sf, cache).collect())
    stored = spark.read.parquet(cache).count()

    def refuse(*_):
        raise AssertionError("a text was encoded again")

    monkeypatch.setattr(token_counts, "_encode", lambda batches, **_: (refuse(b) for b in batches if b.num_rows))
    assert sorted(queries.document_token_counts(spark, sf, cache).collect()) == first
    assert spark.read.parquet(cache).count() == stored > 0


def test_texts_that_the_tokenizer_reads_alike_share_a_count(spark, model_file, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "a▁b"), (3, "a  b")], "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, model_file, str(tmp_path / "cache")).collect()}
    assert counts[1] == counts[2] and len(counts) == 3
    assert spark.read.parquet(str(tmp_path / "cache")).count() == 2
    assert count_tokens(docs.limit(0), model_file, str(tmp_path / "cache")).count() == 0


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_and_their_cache(spark, odd_docs, tmp_path, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=file)
        count = lambda text: len(processor.encode(text))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = count_tokens(odd_docs, file, cache).collect()
        assert len(got) == len(ODD_TEXTS) + 2
        for r in got:
            text = (ODD_TEXTS[r.doc_id] if r.doc_id is not None else "no id") or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.distinct().count() == len({t or "" for t in ODD_TEXTS}) + 1


def test_pieces_equal_the_library_and_decode_to_the_text(spark, sf, odd_docs, model_file):
    """The library gets the same pieces and log scores as a unigram model; equal sums of scores may be cut differently."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    pieces = load_pieces(model_file)
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    for piece, score in zip(model.pieces, pieces.scores):
        piece.score = score
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    docs = read_table(spark, sf, "documents").select("doc_id", "text").where("doc_id < 150").union(odd_docs.select(F.col("doc_id") + 10**9, "text").where("doc_id is not null"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in decode(encode(docs, pieces), pieces).collect():
        want = library.encode(texts[r.doc_id])
        assert r.token_ids == want or abs(pieces.scores[r.token_ids].sum() - pieces.scores[want].sum()) < 0.01
        assert r.text == texts[r.doc_id].replace("▁", " ")


def test_bucket_boundaries_are_the_best_ones():
    lengths, counts = np.array([1, 2, 5, 6, 9, 14, 15]), np.array([5, 1, 7, 2, 2, 9, 1])
    padded = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
    for k in range(1, 8):
        best = min(padded([*some, 15]) for some in itertools.combinations(lengths[:-1], k - 1))
        assert padded(best_boundaries(lengths, counts, k)) == best


def test_batches_are_full_and_hold_every_row(spark, odd_docs):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 900).alias("_n"))
    rows = pack(docs, F.col("_n"), buckets=5, budget=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5000))
    slots, sizes = {}, {}
    for r in rows:
        assert r.pack_padded >= r.pack_length
        if r.pack_length:
            slots.setdefault((r.pack_padded, r.pack_batch), set()).add(r.pack_slot)
            sizes[r.pack_padded] = sizes.get(r.pack_padded, 0) + 1
    for (padded, batch), some in slots.items():
        room = max(1, 1000 // padded)
        assert some == set(range(min(room, sizes[padded] - batch * room)))
    got = pack(odd_docs, word_count(F.col("text"))).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    assert all(r.pack_length == len((r.text or "").split()) for r in got)
    assert pack(odd_docs.limit(0), F.length("text")).count() == 0
    clashing = docs.selectExpr("doc_id", "_n", "'k' AS _key", "'s' AS _shard", "'r' AS `row`", "'b' AS _before")
    assert pack(clashing, F.col("_n")).where("_key = 'k' and _shard = 's' and `row` = 'r' and _before = 'b'").count() == 5000


def test_batches_are_measured_in_tokens(spark, sf, odd_docs, model_file):
    """A long text without spaces is one word but many tokens."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model_file)
    got = corpus_pipeline.pack_batches(spark, odd_docs, sf)
    assert got.columns[: len(odd_docs.columns)] == odd_docs.columns
    rows = got.collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(r.pack_length == len(processor.encode(r.text or "")) for r in rows)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf, "documents").collect()}
    found = queries.document_batches(spark, sf).collect()
    assert len(found) == len(texts)
    assert all(r.pack_length == len(processor.encode(texts[r.doc_id])) for r in found)


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 13 = 0")
    cascade = build_cascade(listed, keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.lists(F.col("key")) != (F.col("key") % 13 == 0)).count() == 0


def test_url_rules(spark):
    cases = {
        "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.org?u=http://c.net/": ("b.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(cases), (0, next(iter(cases)))], "page_id long, url string").withColumn("host", F.lit(1))
    got = judge_urls(pages, queries.URL_RULES).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert tuple(r)[1:] == list(cases.values())[r.page_id]
    assert judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
