"""Language labels for texts and for the stretches of mixed-language text.

Letter trigrams give each word a score in every learned language. The script of
a word's letters narrows the languages that may have it. A Viterbi pass over the
words of a document then labels them so that each change of language costs a
fixed penalty, which leaves long stretches instead of single odd words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.words import text_slices

#: First code point of each range of one script; letters between two ranges belong to the earlier one.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "other Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))
BUCKETS = 1 << 16
UNKNOWN = "und"
SWITCH_PENALTY = 15.0
#: A language is a candidate for words of a script that has at least this share of its letters.
LEAST_SHARE = 0.001


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower-case letter, or 0 if it is none; and its script's number."""
    lower = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower[code] = ord(char.lower()[0])
    script = np.zeros(0x110000, dtype=np.uint8)
    for start, name in SCRIPTS:
        script[start:] = SCRIPT_NAMES.index(name)
    return lower, script


@dataclass
class LetterWords:
    """The words with a letter in some texts: trigram buckets by letter, and sums by word."""

    trigram: np.ndarray
    letter_script: np.ndarray
    first_letter: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def letter_words(texts: pa.Array) -> LetterWords:
    texts = pc.fill_null(texts, "")
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())])
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    lower, script = _letters()
    small = lower[codes]
    gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:] |= gap
    begin = np.flatnonzero(edge[:-1] & ~gap)
    at = np.flatnonzero(small)
    around = np.concatenate([[0], small, [0]]).astype(np.uint64)
    mixed = around[at] * np.uint64(0x9E3779B97F4A7C15) + around[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F) + around[at + 2] * np.uint64(0x165667B19E3779F9)
    trigram = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)
    word = np.searchsorted(begin, at, side="right") - 1
    new = np.flatnonzero(np.diff(word, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    start = at[new]
    return LetterWords(trigram.astype(np.int64), script[codes[at]], new, start, at[last] + 1 if len(at) else at, np.searchsorted(start, offsets))


@dataclass(frozen=True)
class LanguageModel:
    """By language, the log probability of each trigram bucket, and 0 for each script whose words it may have, else minus infinity.

    A script that no language uses leaves all of them as candidates.
    """

    languages: tuple[str, ...]
    trigrams: np.ndarray
    scripts: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts by language over one partition; scripts follow after the trigram buckets."""
    counts: dict[str, np.ndarray] = {}
    width = BUCKETS + len(SCRIPT_NAMES)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, langs = letter_words(part.column("text")), part.column("lang").to_numpy(zero_copy_only=False)
            edges = np.append(words.first_letter, len(words.trigram))[words.first]
            names, which = np.unique(langs.astype(str), return_inverse=True)
            owner = np.repeat(which, np.diff(edges)).astype(np.int64) * width
            total = np.bincount(owner + words.trigram, minlength=width * len(names)) + np.bincount(owner + BUCKETS + words.letter_script, minlength=width * len(names))
            for name, row in zip(names.tolist(), total.reshape(-1, width)):
                counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(row[seen])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (``text, lang``) whose language is not null.

    The driver receives one number for each language and bucket, whatever the size of the corpus.
    """
    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, which = np.unique(counts["lang"].to_numpy().astype(str), return_inverse=True)
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["bucket"].to_numpy(), which] = counts["n"].to_numpy()
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    candidate = share >= LEAST_SHARE
    candidate |= ~candidate.any(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), np.where(candidate, 0, -np.inf).astype(np.float32))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words; documents are followed side by side, longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], first[:-1][order]
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
    origin = np.zeros(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(int(sizes.max(initial=0))):
        active = int(np.searchsorted(-sizes, -step, side="left"))
        now = total[:active]
        best = now.argmax(axis=1)
        moved = now[np.arange(active), best][:, None] - penalty
        switch = moved > now
        origin[starts[:active] + step] = np.where(switch, best[:, None], own)
        total[:active] = np.where(switch, moved, now) + scores[starts[:active] + step]
    labels = np.zeros(len(scores), dtype=np.int64)
    label = total.argmax(axis=1)
    for step in range(int(sizes.max(initial=0)) - 1, -1, -1):
        active = int(np.searchsorted(-sizes, -step, side="left"))
        at = starts[:active] + step
        labels[at] = label[:active]
        label[:active] = origin[at, label[:active]]
    return labels


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def _predict(batches: Iterator[pa.RecordBatch], model, penalty: float) -> Iterator[pa.RecordBatch]:
    model = model.value
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = letter_words(part.column("text"))
            n, languages = part.num_rows, len(model.languages)
            best, score, spans = np.full(n, languages), np.zeros(n), np.zeros(n + 1, dtype=np.int32)
            start = end = label = np.zeros(0, dtype=np.int64)
            if len(words.start) and languages:
                scores = np.add.reduceat(model.trigrams[words.trigram], words.first_letter)
                scores += model.scripts[np.maximum.reduceat(words.letter_script, words.first_letter)]
                labels = best_labels(scores, words.first, penalty)
                sizes = np.diff(words.first)
                doc = np.repeat(np.arange(n), sizes)
                letters = np.bincount(doc * languages + labels, np.diff(np.append(words.first_letter, len(words.trigram))), n * languages).reshape(n, -1)
                full = sizes > 0
                best[full] = letters[full].argmax(axis=1)
                score[full] = letters[full].max(axis=1) / letters[full].sum(axis=1)
                change = np.ones(len(labels), dtype=bool)
                change[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
                head = np.flatnonzero(change)
                tail = np.append(head[1:], len(labels)) - 1
                base = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy())])[doc[head]]
                start, end, label = words.start[head] - base, words.end[tail] - base, labels[head]
                spans = np.searchsorted(head, words.first).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(names[label], pa.string())], fields=list(SPANS.value_type))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(spans), items), *part.columns[2:]],
                ["doc_id", "lang_pred", "score", "spans", *part.schema.names[2:]],
            )


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, whole: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score, spans``, one row for every row of ``docs`` (``doc_id, text``).

    ``spans`` are the labelled stretches with their first and last character
    (``end`` is exclusive). ``lang_pred`` is the language with the most letters
    in them and ``score`` its share of all letters. A text that is null or has
    no letter is ``und`` with score 0. Repeated rows are labelled each for
    itself. Other columns are ignored; with ``whole`` the struct ``row`` has all
    columns of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row)
    kind = StructType.fromDDL("doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    return texts.mapInArrow(partial(_predict, model=shared, penalty=penalty), StructType([*kind, *texts.schema[2:]]))
