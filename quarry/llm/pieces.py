"""Unigram encoding of whole texts into the pieces of a sentencepiece model, and back.

The pieces stand in a double-array trie. Of all ways to cut a text into pieces
the one with the highest sum of log scores wins (Viterbi). Characters without a
piece become byte pieces. Spaces are written as the marker U+2581, and decoding
turns markers into spaces and bytes into characters again.

No piece holds a marker after another character, so the best cut of a text is
the best cut of each stretch that begins with its spaces. Each distinct stretch
of a batch is solved once, all of them side by side in NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words, text_slices

MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """A piece list as a double-array trie over bytes, in which a marker is one space byte."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    text: np.ndarray
    text_offsets: np.ndarray
    byte_ids: np.ndarray
    longest: int
    add_prefix: bool


def _double_array(entries: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, piece``: state s goes to ``base[s] + byte`` if ``check`` there is s; ``piece`` is the entry that ends in a state."""
    tree: dict = {}
    for key, value in entries.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    size = 4 * sum(map(len, entries)) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    queue = [(0, tree)]
    tried = [1] * 257  # by number of children, where the last such node found room
    for state, node in queue:
        piece[state] = node.get(-1, -1)
        children = sorted(b for b in node if b >= 0)
        if not children:
            continue
        start = tried[len(children)]
        while any(used[start + b] for b in children):
            start += 1
        base[state] = tried[len(children)] = start
        for byte in children:
            used[start + byte] = 1
            check[start + byte] = state
            queue.append((start + byte, node[byte]))
    end = max(i for i, u in enumerate(used) if u) + 257
    return base[:end], check[:end], piece[:end]


def load_pieces(model_file: str) -> Pieces:
    """Read a sentencepiece model.

    A unigram model stores log probabilities. A BPE model stores the order of
    its merges instead; its pieces get the log probability that Zipf's law
    gives to their rank.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    ranked = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    entries, texts, scores, byte_ids = {}, [], [], np.full(256, -1, np.int32)
    for i, p in enumerate(model.pieces):
        text = p.piece.replace(MARKER, " ").encode()
        if p.type == kinds.BYTE:
            text = bytes([int(p.piece[3:5], 16)])
            byte_ids[text[0]] = i
        elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
            entries[text] = i
            if b" " in text.lstrip(b" "):
                raise ValueError(f"piece {p.piece!r} crosses a word boundary")
        else:
            text = b""
        texts.append(text)
        scores.append(-math.log(2 - p.score) if ranked else p.score)
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces to fall back on")
    joined = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return Pieces(*_double_array(entries), np.array(scores), joined, offsets, byte_ids, max(map(len, entries)), model.normalizer_spec.add_dummy_prefix)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _best_cuts(data: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each stretch ``data[first[i]:first[i + 1]]``, and where each stretch's ids begin."""
    n, sizes = len(data), np.diff(first)
    floor = pieces.scores.min() - UNKNOWN_PENALTY
    score = np.full((n + 1, pieces.longest), -np.inf, dtype=np.float32)
    found = np.full((n + 1, pieces.longest), -1, dtype=np.int32)
    begin = (data & 0xC0) != 0x80
    stop = np.repeat(first[1:], sizes)
    at = np.flatnonzero(begin)
    state = np.zeros(len(at), dtype=np.int64)
    char_end = np.append(at[1:], n)
    known = np.zeros(n + 1, dtype=bool)
    for step in range(pieces.longest):
        inside = at + step < stop[at]
        at, state, char_end = at[inside], state[inside], char_end[inside]
        following = pieces.base[state] + data[at + step]
        inside = (pieces.base[state] > 0) & (pieces.check[following] == state)
        at, state, char_end = at[inside], following[inside], char_end[inside]
        ids = pieces.piece[state]
        ends = ids >= 0
        score[at[ends] + step + 1, step], found[at[ends] + step + 1, step] = pieces.scores[ids[ends]], ids[ends]
        known[at[ends & (at + step + 1 == char_end)]] = True
    lone = np.flatnonzero(begin & ~known[:n])
    if len(lone):
        width = np.minimum(np.append(np.flatnonzero(begin), n)[np.searchsorted(np.flatnonzero(begin), lone) + 1], stop[lone]) - lone
        score[lone + width, width - 1] = floor

    order = np.argsort(-sizes, kind="stable")
    starts, sizes_down = first[:-1][order], sizes[order]
    total, back = np.full(n + 1 + len(first), -np.inf), np.zeros(n + 1, dtype=np.int16)
    total[first[:-1] + np.arange(len(sizes))] = 0
    backward = np.arange(pieces.longest)
    for place in range(1, int(sizes.max(initial=0)) + 1):
        active = int(np.searchsorted(-sizes_down, -place, side="right"))
        end = starts[:active] + place
        reach = min(place, pieces.longest)
        slot = end + order[:active]
        options = total[slot[:, None] - 1 - backward[:reach]] + score[end, :reach]
        best = reach - 1 - options[:, ::-1].argmax(axis=1)
        total[slot] = options[np.arange(active), best]
        back[end] = best + 1

    is_end = np.zeros(n + 1, dtype=bool)
    at, low = first[1:][sizes > 0], first[:-1][sizes > 0]
    while len(at):
        is_end[at] = True
        at = at - back[at]
        at, low = at[at > low], low[at > low]
    ends = np.flatnonzero(is_end)
    width = back[ends].astype(np.int64)
    ids = found[ends, width - 1]
    count = np.where(ids >= 0, 1, width)
    result = np.repeat(ids, count)
    spelled = np.repeat(ids < 0, count)
    result[spelled] = pieces.byte_ids[data[gather(ends - width, width)[np.repeat(ids < 0, width)]]]
    where = np.concatenate([[0], np.cumsum(count)])
    return result, where[np.searchsorted(ends, first, side="right")]


def encode_texts(texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's ids begin."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
    if pieces.add_prefix:
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
    words = split_words(texts)
    data, offsets = words.data, words.text_offsets
    space = data == 32
    start = np.zeros(len(data) + 1, dtype=bool)
    start[1:-1] = space[1:] & ~space[:-1]
    start[offsets] = True
    first = np.flatnonzero(start)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts, ends = first[:-1], first[1:]
    _, some, which = np.unique(words.hash_ranges(starts, ends), return_index=True, return_inverse=True)
    sizes = ends[some] - starts[some]
    ids, places = _best_cuts(data[gather(starts[some], sizes)], np.concatenate([[0], np.cumsum(sizes)]), pieces)
    counts = np.diff(places)[which]
    total = np.concatenate([[0], np.cumsum(counts)])
    return ids[gather(places[:-1][which], counts)], total[np.searchsorted(first, offsets)]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> list[str]:
    """The text of each range of ids; bytes that form no character become U+FFFD."""
    sizes = np.diff(pieces.text_offsets)[ids]
    data = pieces.text[gather(pieces.text_offsets[ids], sizes)].tobytes()
    at = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
    texts = [data[a:b].decode(errors="replace") for a, b in zip(at, at[1:])]
    return [t.removeprefix(" ") for t in texts] if pieces.add_prefix else texts


def _encode(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, offsets = encode_texts(part.column("text"), pieces.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], ["doc_id", "token_ids"]
            )


def _decode(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            column = part.column("token_ids").fill_null([])
            ids, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("token_ids"), pa.array(decode_ids(ids, offsets - offsets[0], pieces.value))], ["doc_id", "token_ids", "text"])


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (``doc_id, text``).

    A null or empty text has no ids. Repeated rows are encoded each for itself,
    and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_encode, pieces=shared), "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, token_ids, text`` for every row of ``encoded`` (``doc_id, token_ids``); null ids give an empty text.

    A marker character in the original text comes back as a space; all other text comes back unchanged.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids")
    return rows.mapInArrow(partial(_decode, pieces=shared), "doc_id long, token_ids array<int>, text string")
