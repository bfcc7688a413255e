"""How five document filters interact in every order in which they can be applied.

Four filters judge a text by itself. The fifth removes copies, and finds them
with compressed tries: texts go to partitions by ranges of their first
characters, each partition inserts them into a trie whose terminals hold the
smallest id of a text, and a traversal tells which documents have a larger one.
Every input partition first does the same with its own texts, so that a text
which makes up a third of the corpus is sent once per partition.

A document is then only a mask of the filters that it fails. The counts of the
32 masks give the result of each of the 120 orders without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words, text_slices
from quarry.session import stored

FILTERS = "ABCDE"
SHORT, VARIED, CAPITALS = 100, 80, 10
COPY = 1 << FILTERS.index("E")
#: Characters by which texts are dealt to partitions; a hash of the text divides those that agree in all of them.
PREFIX = 64
#: Bytes of different texts that one trie holds.
TRIE = 32 << 20

_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER_START = (np.arange(256) & 0xC0) != 0x80


def failed_alone(texts: pa.Array) -> np.ndarray:
    """A mask per text of the filters that it fails by itself.

    Bit 0: under 100 words. Bit 1: under 80 per cent different words. Bit 2: over
    10 per cent capitals A-Z. Bit 3: a symbol of ``#$%&*|``.
    """
    words, n = split_words(texts), len(texts)
    hashes, owner, count = words.hashes(), words.doc_of_word(), words.counts()
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    different = np.bincount(owner[order][new], minlength=n)

    def per_text(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[words.data])])
        return np.diff(total[words.text_offsets])

    failed = [count < SHORT, 100 * different < VARIED * count, 100 * per_text(_CAPITAL) > CAPITALS * per_text(_LETTER_START), per_text(_SYMBOL) > 0]
    return sum(f.astype(np.int64) << i for i, f in enumerate(failed))


@dataclass
class Node:
    """A node of a compressed trie: the bytes that lead to it and what follows, by first byte.

    Where a text ends, ``least`` is its smallest id and ``rows`` counts the rows with that id, by what is known of them.
    """

    label: bytes
    after: dict[int, "Node"] = field(default_factory=dict)
    least: int | None = None
    rows: dict[tuple, int] = field(default_factory=dict)

    def claim(self, id_: int, row: tuple, n: int = 1) -> list[tuple[int, tuple, int]]:
        """Enter rows of this text; returned are those that turn out to have a smaller id before them."""
        if self.least is not None and id_ > self.least:
            return [(id_, row, n)]
        beaten = []
        if self.least is None or id_ < self.least:
            beaten = [(self.least, *entry) for entry in self.rows.items()]
            self.least, self.rows = id_, {}
        self.rows[row] = self.rows.get(row, 0) + n
        return beaten


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed trie over whole texts; ``size`` counts the bytes of its labels."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes) -> Node:
        """The node where the text ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.after.get(text[at])
            if child is None:
                child = node.after[text[at]] = Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                same = _common(child.label, text[at : at + len(child.label)])
                upper = node.after[text[at]] = Node(child.label[:same], {child.label[same]: child})
                child.label, child = child.label[same:], upper
            node, at = child, at + len(child.label)
        return node

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with the node where it ends."""
        open_ = [(b"", self.root)]
        while open_:
            before, node = open_.pop()
            text = before + node.label
            if node.least is not None:
                yield text, node
            open_.extend((text, child) for child in node.after.values())


def _masks(found: list[tuple[int | None, tuple, int]], copy: int = 0, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """Rows as a batch; ``copy`` is added to their masks, and rows that are not decided yet have their text."""
    columns = [
        pa.array([i for i, _, _ in found], pa.int64()), pa.array([part for _, (part, _), _ in found], pa.string()),
        pa.array([mask | copy for _, (_, mask), _ in found], pa.int64()), pa.array([n for _, _, n in found], pa.int64()),
    ]
    text = pa.nulls(len(found), pa.string()) if texts is None else pa.array(texts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([*columns, text], ["doc_id", "part", "mask", "n", "text"])


def _left(trie: Trie, keep_text: bool) -> Iterator[pa.RecordBatch]:
    """The rows with the smallest id of each text, a few MB at a time."""
    found, texts, size = [], [], 0
    for text, node in trie.texts():
        found += [(node.least, *entry) for entry in node.rows.items()]
        texts += [text] * len(node.rows)
        size += len(text) + 100
        if size > 4 << 20:
            yield _masks(found, texts=texts if keep_text else None)
            found, texts, size = [], [], 0
    yield _masks(found, texts=texts if keep_text else None)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of this part of the corpus; those with the smallest id of their text here are not decided yet and keep it."""
    trie = Trie()
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
            known = zip(part.column("part").to_pylist(), failed_alone(part.column("text")).tolist())
            without, copies = [], []
            for text, id_, row in zip(texts, part.column("doc_id").to_pylist(), known):
                if id_ is None:
                    without.append((id_, row, 1))
                else:
                    copies += trie.insert(text).claim(id_, row)
            yield _masks(without)
            yield _masks(copies, COPY)
            if trie.size > TRIE:
                yield from _left(trie, keep_text=True)
                trie = Trie()
    yield from _left(trie, keep_text=True)


def _flag_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide all rows of a range of texts. They come sorted by prefix and hash, so that no text is divided between tries."""
    trie, last = Trie(), None
    for batch in batches:
        for part in text_slices(batch, "text"):
            copies = []
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for text, key, id_, name, mask, n in zip(texts, *(part.column(c).to_pylist() for c in ("hash", "doc_id", "part", "mask", "n"))):
                if trie.size > TRIE and key != last:
                    yield from _left(trie, keep_text=False)
                    trie = Trie()
                copies += trie.insert(text).claim(id_, (name, mask), n)
                last = key
            yield _masks(copies, COPY)
    yield from _left(trie, keep_text=False)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask, n``: the filters that the rows of ``docs`` (``doc_id, text, lang``) fail; ``n`` counts equal rows.

    Bits 0 to 3 are those of ``failed_alone``; bit 4 is set when a row with a
    smaller id has exactly the same text. ``part`` is the language. A null text is
    empty, a null language an empty string. A row without an id is no copy and
    has none. Rows that repeat an id are judged each for itself. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("part"))
    kind = "doc_id long, part string, mask long, n long, text string"
    first = stored(rows.mapInArrow(_first_copies, kind), "first-copies")
    keys = {"prefix": F.substring("text", 1, PREFIX), "hash": F.xxhash64("text")}
    dealt = first.where("text is not null").withColumns(keys).repartitionByRange("prefix", "hash").sortWithinPartitions("prefix", "hash")
    flagged = dealt.drop("prefix").mapInArrow(_flag_copies, kind)
    return flagged.unionByName(first.where("text is null")).drop("text")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step`` and what the filter of that step does there, for each language and all 120 orders.

    ``kept`` and ``removed`` count documents after and in the step; ``redundant``
    fail its filter but were removed before; ``unique_fails`` fail no other
    filter; ``good_lost`` and ``toxic_lost`` are those removed that ``labels``
    (``doc_id, quality, toxic``) marks; ``shapley`` sums the filter's removals over
    all orders. Several labels of one document count as one. Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(c) for c in ("quality", "toxic")))
    masks = failed_filters(docs).groupBy("doc_id", "part", "mask").agg(F.sum("n").alias("n")).join(marks, "doc_id", "left")
    masks = masks.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("n")).alias(c) for c in ("quality", "toxic")))

    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = masks.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bit = lambda letter: F.pow(F.lit(2), F.ascii(letter) - ord(FILTERS[0])).cast("long")
    before = F.aggregate(F.split(F.expr("substring(filter_order, 1, step - 1)"), ""), F.lit(0).cast("long"), lambda m, x: m + F.when(x == "", 0).otherwise(bit(x)))
    steps = steps.withColumns({"own": bit(F.expr("substring(filter_order, step, 1)")), "before": before})
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    stays = F.col("mask").bitwiseAND(F.col("before")) == 0
    # Each of a document's failed filters removes it in an equal share of the orders.
    share = F.lit(120) / F.greatest(F.bit_count("mask"), F.lit(1))
    counted = {
        "kept": (stays & ~fails, F.col("n")), "removed": (stays & fails, F.col("n")), "redundant": (~stays & fails, F.col("n")),
        "unique_fails": (F.col("mask") == F.col("own"), F.col("n")), "good_lost": (stays & fails, F.col("quality")),
        "toxic_lost": (stays & fails, F.col("toxic")), "shapley": (fails, F.col("n") * share.cast("long")),
    }
    return steps.groupBy("part", "filter_order", "step").agg(*(F.sum(F.when(some, value).otherwise(0)).cast("long").alias(name) for name, (some, value) in counted.items()))
