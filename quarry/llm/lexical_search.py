"""Ranked search for the documents that best match the terms of given texts.

Documents are searched in shards, each of them small enough for one task. A
shard holds one list per query term with the documents that contain it, by
falling impact. A query reads its lists from the top; every document met is
looked up in all of them, which also shows where it stands in each. The best
position of a list is the end of the stretch that has been seen without a gap.
No unseen document can score more than the impacts that follow the best
positions together, so a query ends as soon as that sum is below its last
wanted score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import Words, split_words, text_slices
from quarry.session import stored

#: Query terms, with one for each query that holds them, that are shipped to the tasks at once.
QUERY_TERMS = 500_000
#: Entries in the lists of one shard.
SHARD = 2_000_000
#: Entries that a query reads from each list before it first compares; doubled from then on.
READ = 64

#: Letters and digits, with A-Z lower-cased, and all bytes of other characters; anything else is a gap.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], dtype=np.uint8)


def split_terms(texts: pa.Array) -> Words:
    """The terms of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_TERM_BYTES[raw])))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_terms(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(words.doc_of_word())), pa.array(words.hashes().view(np.int64))], ["item_id", "term"])


def _entries(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and an entry (text, number of the term, times) for each query term that a text holds."""
    words = split_terms(texts)
    hashes = words.hashes().view(np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    keys, times = np.unique(words.doc_of_word()[hit] * len(terms) + at[hit], return_counts=True)
    return words.counts(), keys // len(terms), keys % len(terms), times


def _count(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    """How many texts hold each query term; -1 stands for any term at all, -2 for all terms with repeats."""
    terms = terms.value
    held = np.zeros(len(terms), dtype=np.int64)
    some = total = 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            sizes, _, term, _ = _entries(part.column("text"), terms)
            held += np.bincount(term, minlength=len(terms))
            some, total = some + int((sizes > 0).sum()), total + int(sizes.sum())
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))), pa.array(np.concatenate([[total, some], held]))], ["number", "n"])


@dataclass(frozen=True)
class Queries:
    """Queries as runs of ``term`` numbers with repeats ``times``, and what the whole corpus says about the terms."""

    ids: pa.Array
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    length: int


class Shard:
    """Impact lists over some documents: entries by document, and where each stands in the list of its term."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.ids, self.term, self.impact = ids, term, impact
        self.first = np.searchsorted(doc, np.arange(len(ids) + 1))
        order = np.lexsort((-impact, term))
        self.listed_doc, self.listed_impact = doc[order], impact[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.lists = np.searchsorted(term[order], np.arange(terms + 1))

    def _look_up(self, docs: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of documents, and their positions in the lists of the query."""
        sizes = self.first[docs + 1] - self.first[docs]
        before = np.cumsum(sizes) - sizes
        at = np.repeat(self.first[docs] - before, sizes) + np.arange(sizes.sum())
        times = repeats[self.term[at]]
        return np.add.reduceat(times * self.impact[at], before), self.place[at[times > 0]]

    def search(self, term: np.ndarray, times: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with scores of at least ``least`` and above 0, ties by id."""
        repeats = np.zeros(len(self.lists) - 1, dtype=np.int64)
        repeats[term] = times
        best, end = self.lists[term].copy(), self.lists[term + 1]
        seen, met = np.zeros(len(self.place) + 1, dtype=bool), np.zeros(len(self.ids), dtype=bool)
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        read = READ
        while (best < end).any():
            kth = max(least, int(scores[-1])) if len(scores) == k else least
            if int((times * np.where(best < end, self.listed_impact[np.minimum(best, len(self.place) - 1)], 0)).sum()) < kth:
                break
            new = np.unique(np.concatenate([self.listed_doc[a : min(a + read, b)] for a, b in zip(best, end)]))
            new = new[~met[new]]
            met[new] = True
            if len(new):
                found, places = self._look_up(new, repeats)
                seen[places] = True
                docs, scores = np.concatenate([docs, new]), np.concatenate([scores, found])
                order = np.lexsort((self.ids[docs], -scores))[:k]
                docs, scores = docs[order], scores[order]
            for i, (a, b) in enumerate(zip(best, end)):
                gap = int(np.argmin(seen[a:b])) if a < b else 0
                best[i] = b if a < b and seen[a + gap] else a + gap
            read *= 2
        good = scores >= max(least, 1)
        return self.ids[docs[good]], scores[good]


def _search(batches: Iterator[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query in each shard; a shard knows the last wanted scores of those before it."""
    q: Queries = queries.value
    least = np.zeros(len(q.ids), dtype=np.int64)
    held: list[tuple[np.ndarray, ...]] = []

    def answer() -> pa.RecordBatch:
        sizes = [len(part[0]) for part in held]
        ids, doc, term, impact = (np.concatenate(x) for x in zip(*((i, d + before, t, s) for (i, d, t, s), before in zip(held, np.cumsum(sizes) - sizes))))
        shard, item, docs, scores = Shard(ids, doc, term, impact, len(q.terms)), [], [], []
        for i, (a, b) in enumerate(zip(q.first, q.first[1:])):
            found, score = shard.search(q.term[a:b], q.times[a:b], k, int(least[i]))
            if len(score) == k:
                least[i] = score[-1]
            item, docs, scores = [*item, np.full(len(found), i)], [*docs, found], [*scores, score]
        return pa.RecordBatch.from_arrays([q.ids.take(pa.array(np.concatenate(item))), pa.array(np.concatenate(docs)), pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            sizes, doc, term, times = _entries(part.column("text"), q.terms)
            long = 100 - 25 + 25 * sizes * q.documents // q.length
            impact = q.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * long[doc]))
            some = impact > 0
            held.append((part.column("doc_id").to_numpy(), doc[some], term[some], impact[some]))
            if sum(len(x[1]) for x in held) >= SHARD:
                yield answer()
                held = []
    if held:
        yield answer()


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    share = docs.sparkSession.sparkContext.broadcast
    kind = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    table = items.toArrow().combine_chunks().sort_by("item_id")
    if not len(table):
        return docs.sparkSession.createDataFrame([], kind)
    ids, hashes = table["item_id"].combine_chunks(), table["term"].to_numpy()
    terms, term = np.unique(hashes, return_inverse=True)
    one = ids.dictionary_encode(null_encoding="encode")
    first = np.append(np.unique(one.indices.to_numpy(), return_index=True)[1], len(ids))

    counts = docs.mapInArrow(partial(_count, terms=share(terms)), "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    counts = dict(counts.toArrow().select(["number", "n"]).to_pandas().itertuples(index=False, name=None))
    documents, length = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], dtype=np.int64)
    queries = Queries(one.dictionary, first, term, table["times"].to_numpy(), terms, weights, documents, max(length, 1))
    return docs.where("doc_id is not null").mapInArrow(partial(_search, queries=share(queries), k=k), kind)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best, among those with a score above 0.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. Terms are runs
    of letters, digits and non-ASCII characters; only A-Z are lower-cased. A term
    weighs more the fewer documents hold it, and counts more the more often it
    occurs in a document, measured by the document's length. Equal scores rank by
    ``doc_id``.

    Equal items count once; different texts of one ``item_id`` are one query. A
    null or empty text has no terms: as a document it matches nothing, as an item
    it has no rows. Documents without an id count in the statistics, but are not
    returned; rows that repeat an id are ranked each for itself. Other columns
    are ignored. Terms are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = f"item_id {items.schema['item_id'].dataType.simpleString()}, term long"
    terms = items.select("item_id", "text").distinct().mapInArrow(_item_terms, kind).groupBy("item_id", "term").agg(F.count("*").alias("times"))
    terms = stored(terms, "query-terms")
    blocks = terms.count() // QUERY_TERMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (_search_block(docs, terms.where(block == b), k) for b in range(blocks)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
