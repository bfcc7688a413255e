"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its distinct five-word shingles. Documents with
equal sets form one class, and one of each class takes part in the join:

1. Every document follows several chosen paths, each given by a few minwise tokens of
   its set. Documents whose paths end in the same node are compared by all their minwise
   tokens: small nodes as a whole, large ones in parts that share some pivots. This
   groups the documents that may be similar.
2. In a large node whose documents are not all in one group yet, the others are
   compared with the whole node. Where they are many, the paths first branch and go on
   by further tokens, and the nodes that they then end in are compared.
3. Full shingle sets are compared inside each group, and only these comparisons
   make links. A large group is again compared in parts with pivots first; then
   each document outside its largest component is compared with all others.

At the default settings a pair at the threshold shares a node in all but about one
of 10**7 cases, and agrees in enough minwise tokens to reach the full sets in all but
about one of 10**6. No step emits the pairs of a group: each part reports at most one
row per document, the smallest one that it is linked with. Documents that are known to
be connected are not compared again, so a large group of near copies costs in proportion
to its size. So do documents that only have a passage in common: few of them agree in
all tokens of a path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import across_components, connected_components, local_components, still_apart, whole_groups, with_pivots
from quarry.llm.words import mix, shingles, split_words, text_slices
from quarry.session import stored

TOKENS = 96
PATHS = 20
#: Tokens by which a path goes on at once.
STEPS = 3
#: Ways on from a crowded node, and how often a path may go on.
BRANCHES = 3
DEPTH = 4
LEAF = 200
PIVOTS = 20
#: How far the share of equal minwise tokens may be below the threshold.
SLACK = 0.2
#: Documents outside a node's largest group above which its paths go on before they are compared.
MANY = 5 * LEAF


def _minwise(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in text_slices(batch, "text"):
            values, first = shingles(split_words(part.column("text")), size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            tokens = np.zeros((part.num_rows, TOKENS), dtype=np.uint32)
            keys = np.zeros((2, part.num_rows), dtype=np.uint64)
            if len(full):
                for i, factor in enumerate(factors):
                    tokens[full, i] = np.minimum.reduceat(((values * factor) >> np.uint64(32)).astype(np.uint32), first[full])
                keys[0, full] = np.add.reduceat(values, first[full])
                keys[1, full] = np.add.reduceat(mix(values + np.uint64(1)), first[full])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in keys),
                 pa.FixedSizeListArray.from_arrays(pa.array(tokens.view(np.int32).ravel()), TOKENS).cast(pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "k1", "k2", "tokens"],
            )


def _matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _star(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Each linked id with the smallest one that its links lead to; an id may stand in several places."""
    label = local_components(len(ids), *np.nonzero(linked & (ids[:, None] != ids[None, :])))
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    pairs = np.unique(np.stack([ids, lowest[label]], axis=1)[ids != lowest[label]], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _alike_tokens(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, ["node", "part"]):
        tokens = _matrix(group["tokens"], TOKENS, np.int32)
        same = np.stack([(tokens == row).sum(1) for row in tokens])
        yield _star(group["component"].to_numpy(), same >= least * TOKENS)


def _alike_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, ["family", "part"]):
        sets = group["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = seen > 1
        place = np.cumsum(shared) - 1
        owner, column = owner[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sizes), len(sizes)))
        step = max(1, (8 << 20) // len(sizes))
        for start in range(0, int(shared.sum()), step):
            a, b = np.searchsorted(column, [start, start + step])
            has = np.zeros((len(sizes), min(step, int(shared.sum()) - start)), dtype=np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        union = sizes[:, None] + sizes[None, :] - common
        yield _star(group["component"].to_numpy(), 100 * common >= percent * union)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            values, first = shingles(split_words(part.column("text")), size)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("family"), sets], ["doc", "family", "shingles"])


def _first_nodes(reps: DataFrame) -> DataFrame:
    """``node, doc``: the nodes in which the paths of several documents end."""
    ends = [F.xxhash64(F.lit(i), *(F.col("tokens")[i * STEPS + k] for k in range(STEPS))) for i in range(PATHS)]
    nodes = reps.select(F.explode(F.array(*ends)).alias("node"), "doc")
    return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node", "left_semi")


def _next_nodes(level: DataFrame, reps: DataFrame) -> DataFrame:
    """``node, doc, component`` after all paths of ``level`` have branched and gone on; a node chooses the tokens that count."""
    ends = []
    for i in range(BRANCHES):
        places = [F.pmod(F.xxhash64("node", F.lit(i), F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(STEPS)]
        ends.append(F.xxhash64("node", F.lit(i), *(F.get("tokens", at) for at in places)))
    return level.join(reps.select("doc", "tokens"), "doc").select(F.explode(F.array(*ends)).alias("node"), "doc", "component")


def _leaves(level: DataFrame, reps: DataFrame) -> DataFrame:
    """``node, doc, component``: the nodes of ``level`` that hold several components, or those that their paths lead on to.

    Paths go on from nodes with more than MANY documents outside their largest component, up to DEPTH times.
    """
    leaves = None
    for depth in range(DEPTH + 1):
        sizes = level.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg((F.sum("n") - F.max("n")).alias("others"))
        sized = stored(level.join(sizes.where("others > 0"), "node"), "nodes")
        crowded = sized.where(F.col("others") > MANY)
        last = depth == DEPTH or crowded.isEmpty()
        done = (sized if last else sized.where(F.col("others") <= MANY)).select("node", "doc", "component")
        leaves = done if leaves is None else leaves.union(done)
        if last:
            break
        level = _next_nodes(crowded, reps)
    return leaves


def _linked(parts: DataFrame, group: str, contents: DataFrame, compare) -> DataFrame:
    """The links ``a, b`` that ``compare`` finds between the components in each part of each group."""
    rows = parts.select(group, "part", "doc", "component").join(contents, "doc").repartition(group, "part").sortWithinPartitions(group, "part")
    return stored(rows.mapInArrow(compare, "a long, b long"), "links")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``id, component`` after more links ``a, b`` between them or with documents that had none."""
    if links.isEmpty():
        return found
    merged = stored(connected_components(links), "merged")
    moved = found.join(merged.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left")
    new = merged.join(found.select("id"), "id", "left_anti")
    return stored(moved.select("id", F.coalesce("to", "component").alias("component")).unionByName(new), "joined")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row for every row of ``docs`` (``doc_id, text``).

    Documents are linked when the shared part of their shingle sets is at least
    ``percent`` per cent of the union; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks it. Words are compared without regard to
    the case of A-Z. A text with no words, or null, links with nothing; neither
    does a row whose id is null. Rows that repeat an id share its component.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = "doc_id long, n_shingles long, k1 long, k2 long, tokens array<int>"
    marked = stored(texts.mapInArrow(partial(_minwise, size=size), kind), "minwise")

    usable = marked.where("n_shingles > 0 and doc_id is not null")
    reps = usable.groupBy("k1", "k2").agg(F.min("doc_id").alias("doc"), F.any_value("tokens").alias("tokens"))
    reps = stored(reps, "classes")

    tokens, alike = reps.select("doc", "tokens"), partial(_alike_tokens, least=percent / 100 - SLACK)
    nodes = stored(_first_nodes(reps), "first-nodes")
    parts = with_pivots(nodes, "node", "doc", LEAF, PIVOTS).withColumn("component", F.col("doc"))
    family = stored(connected_components(_linked(parts, "node", tokens, alike)), "families")
    large = still_apart(nodes, "node", family, more_than=LEAF)
    if not large.isEmpty():
        family = _joined(family, _linked(across_components(_leaves(large, reps), "node", LEAF), "node", tokens, alike))
    family = family.select(F.col("id").alias("doc"), F.col("component").alias("family"))

    chosen = texts.join(family, F.col("doc_id") == F.col("doc")).select("doc", "family", "text")
    sets = stored(chosen.mapInArrow(partial(_sets, size=size), "doc long, family long, shingles array<long>"), "shingles")
    members, contents, alike = sets.select("family", "doc"), sets.select("doc", "shingles"), partial(_alike_sets, percent=percent)
    parts = with_pivots(members, "family", "doc", LEAF, PIVOTS).withColumn("component", F.col("doc"))
    found = stored(connected_components(_linked(parts, "family", contents, alike)), "linked")
    large = still_apart(members, "family", found, more_than=LEAF)
    if not large.isEmpty():
        found = _joined(found, _linked(across_components(large, "family", LEAF), "family", contents, alike))
    found = found.withColumnRenamed("id", "doc")
    found = stored(reps.select("k1", "k2", "doc").join(found, "doc", "left").select("k1", "k2", F.coalesce("component", "doc").alias("component")), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return marked.drop("tokens").join(found, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
