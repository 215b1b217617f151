"""Near-duplicate documents, found with a forest of sorted MinHash signatures.

Documents with the same set of word shingles count as one. Each tree of the
forest sorts them by its own part of their signatures, so that the neighbours
with the longest common prefix lie side by side; where many share a prefix, the
order's deeper values part them. Neighbours whose signatures agree enough form
loose groups. Links within a group are then settled on the full sets: all
members are compared with a pivot, and only those outside the pivot's component
with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.words import column_words, few_rows, mixed, runs_of
from lineforge.operators.graphs import connected_components
from lineforge.operators.joins import join_bounded
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.scratch import materialize

#: Words in a shingle.
SHINGLE = 5
#: Least share, in percent, of common shingles in all shingles of two linked documents.
PERCENT = 75
TREES, DEPTH = 16, 8
VALUES = TREES * DEPTH
#: Equal signature values that bring two documents into one loose group; linked ones have 96 of 128 on average.
LOOSE = 76
#: Neighbours in a sorted order that are compared together.
TOGETHER = 1024
#: Members of a group, on average, that are compared with all others in the first round, and the growth of that number.
FIRST_ROUND, GROWTH = 64, 16
#: Shingles, on average, in a part of a group that one task compares others with.
BLOCK = 1 << 19
_random = np.random.Generator(np.random.PCG64(5))
_FACTORS = _random.integers(0, 2**32, VALUES, np.uint64).astype(np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, VALUES, np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Index of each text that has words, and the sorted hashes of its distinct shingles."""
    for part in column_words(texts, fold=True):
        shingles = runs_of(part.hashes, SHINGLE)
        for i in range(len(part.bounds) - 1):
            first, last = int(part.bounds[i]), int(part.bounds[i + 1])
            if last - first >= SHINGLE:
                found = np.sort(shingles[first : last - SHINGLE + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield part.first + i, found[keep]
            elif last > first:
                yield part.first + i, runs_of(part.hashes[first:last], last - first)


def _node(shingles: np.ndarray) -> int:
    """One number that stands for a set."""
    return int((mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each set, one row of 32-bit numbers per set."""
    out = np.empty((len(sets), VALUES), np.uint32)
    at = 0
    while at < len(sets):
        to, size = at, 0
        while to < len(sets) and (to == at or size + len(sets[to]) <= 1 << 15):
            size += len(sets[to])
            to += 1
        short = (np.concatenate(sets[at:to]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[at : to - 1])])
        for j in range(VALUES):
            out[at:to, j] = np.minimum.reduceat(short * _FACTORS[j] + _TERMS[j], starts)
        at = to
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        n = batch.num_rows
        sizes, nodes, signatures = np.zeros(n, np.int64), np.zeros(n, np.int64), [None] * n
        at, sets = [], []
        for i, found in shingle_sets(batch.column("text")):
            sizes[i], nodes[i] = len(found), _node(found)
            at.append(i)
            sets.append(found)
        for i, values in zip(at, _signatures(sets), strict=True):
            signatures[i] = values.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(nodes, mask=sizes == 0), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "node", "signature"],
        )


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once per tree, with the first three values of the tree's order and the rest of them."""
    for batch in few_rows(batches):
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES).astype(np.int64)
        short = [row.tobytes() for row in values.astype(np.uint8)]
        for tree in range(TREES):
            order = values[:, tree * DEPTH : (tree + 1) * DEPTH]
            near = sum((order[:, j] & 0x1FFFFF) << (42 - 21 * j) for j in range(3))
            deep = sum((order[:, 3 + j] & 0xFFF) << (48 - 12 * j) for j in range(DEPTH - 3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), tree, np.int32)), pa.array(near), pa.array(deep), batch.column("node"), batch.column("n_shingles"), pa.array(short, pa.binary())],
                ["tree", "near", "deep", "node", "size", "short"],
            )


def _stars(nodes: np.ndarray, sizes: np.ndarray, short: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that join rows with similar signatures and sizes, as stars around central rows."""
    left = np.arange(len(nodes))
    if len(left) > 8:
        # Begin with the row that agrees most with the most common value of each column.
        common = np.array([np.bincount(column).argmax() for column in short.T], np.uint8)
        left = np.roll(left, -int((short == common).sum(axis=1).argmax()))
    waiting: list[int] = []
    while len(left):
        centre = waiting.pop() if waiting else left[0]
        left = left[left != centre]
        alike = (short[left] == short[centre]).sum(axis=1) >= LOOSE
        alike &= 100 * np.minimum(sizes[left], sizes[centre]) >= PERCENT * np.maximum(sizes[left], sizes[centre])
        for other in left[alike]:
            yield int(nodes[centre]), int(nodes[other])
        waiting += left[alike].tolist()
        left = left[~alike]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose edges between rows with a common prefix, read in sorted order."""
    held: list[tuple] = []

    def joined(rows: list[tuple]) -> pa.RecordBatch | None:
        edges = []
        cut = [0, *(i for i in range(1, len(rows)) if rows[i][0] != rows[i - 1][0]), len(rows)]
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            if b - a > 1:
                _, nodes, sizes, short = zip(*rows[a:b], strict=True)
                edges += _stars(np.array(nodes), np.array(sizes), np.frombuffer(b"".join(short), np.uint8).reshape(-1, VALUES))
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"]) if edges else None

    for batch in batches:
        keys = zip(batch.column("tree").to_pylist(), batch.column("near").to_pylist(), strict=True)
        for row in zip(keys, *(batch.column(c).to_pylist() for c in ("node", "size", "short")), strict=True):
            if len(held) >= TOGETHER:
                begun = next(i for i, known in enumerate(held) if known[0] == held[-1][0])
                # Finished prefixes are handed on first; one that then still goes on keeps its first row, which links the parts.
                goes_on = held[-1][0] == row[0]
                done, held = (held[:begun], held[begun:]) if goes_on and begun else (held, held[:1] if goes_on else [])
                if out := joined(done):
                    yield out
            held.append(row)
    if held and (out := joined(held)):
        yield out


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        found = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array([_node(s) for _, s in found], pa.int64()), pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64()))], ["node", "shingles"]
        )


class _Block:
    """Some members of a group, whose sets one other set after the other is compared with."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray]) -> None:
        self.nodes, self.sizes = np.array(nodes), np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.component = np.arange(len(nodes))

    def links(self, shingles: np.ndarray) -> np.ndarray:
        """Members that the set is linked with; of those that earlier sets have joined, one."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        shared = np.zeros(len(self.known), np.int32)
        shared[at[self.known[at] == shingles]] = 1
        common = np.add.reduceat(shared[self.codes], self.starts, dtype=np.int64)
        linked = np.flatnonzero(100 * common >= PERCENT * (self.sizes + len(shingles) - common))
        joined, first = np.unique(self.component[linked], return_index=True)
        if len(joined) > 1:
            self.component[np.isin(self.component, joined)] = joined[0]
        return self.nodes[linked[first]]


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of seekers with members, read block by block, a block's members first."""
    place, nodes, sets, block = None, [], [], None
    for batch in few_rows(batches):
        starts, ends = [], []
        bounds = batch.column("shingles").offsets.to_numpy()
        values = batch.column("shingles").values.to_numpy()
        rows = zip(*(batch.column(c).to_pylist() for c in ("group", "block", "seeks", "node")), bounds[:-1], bounds[1:], strict=True)
        for group, number, seeks, node, a, b in rows:
            if (group, number) != place:
                place, nodes, sets, block = (group, number), [], [], None
            if not seeks:
                nodes.append(node)
                sets.append(values[a:b])
            elif nodes:
                block = block or _Block(nodes, sets)
                found = block.links(values[a:b])
                starts.append(np.full(len(found), node))
                ends.append(found)
        if starts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side), pa.int64()) for side in (starts, ends)], ["a", "b"])


def _compared(members: DataFrame, seekers: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join each of ``seekers`` with the members of its group that it is linked with."""
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    rows = members.select("group", "block", F.lit(False).alias("seeks"), "node", "shingles").unionByName(
        seekers.select("group", everywhere, F.lit(True).alias("seeks"), "node", "shingles")
    )
    return rows.repartition("group", "block").sortWithinPartitions("group", "block", "seeks").mapInArrow(_block_links, "a long, b long")


def _exact_links(full: DataFrame) -> DataFrame:
    """Links that join all members of each group (``group``, ``node``, ``pivot``, ``shingles``) that are connected.

    A large group is dealt over blocks of like size, so that its comparisons are
    spread over many tasks.
    """
    blocks = F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks")
    sizes = materialize(full.groupBy("group").agg(blocks), "group-blocks")
    members = join_bounded(full, sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = materialize(members, "blocks")
    links = materialize(_compared(members, members.where("node = pivot")), "links")
    apart = members.select("group", "node", "pivot").where("node != pivot").join(links.select(F.col("b").alias("node")), "node", "left_anti")
    apart = materialize(apart, "apart")
    per_round = FIRST_ROUND
    while not apart.isEmpty():
        # Only what is still outside the pivot's component has links to look for.
        # A hash draws about per_round members of each group, or all of a smaller one, without ranking a large group in one task.
        sizes = materialize(apart.groupBy("group").count(), "group-sizes")
        drawn = F.pmod(F.xxhash64("node"), F.lit(2**31)) / 2**31 * F.col("count") < per_round
        dealt = apart.join(sizes, "group").withColumn("drawn", drawn)
        seekers = members.join(dealt.where("drawn").select("node"), "node", "left_semi")
        found = _compared(members.join(sizes, "group", "left_semi"), seekers)
        links = materialize(links.unionByName(found), "links")
        later = dealt.where("not drawn").select("group", "node", "pivot")
        if later.isEmpty():
            break
        per_round *= GROWTH
        roots = connected_components(links)
        outside = later.join(roots, "node", "left").join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
        apart = materialize(outside.where("root is null or pivot_root is null or root != pivot_root").select("group", "node", "pivot"), "apart")
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents (``doc_id``, ``text``) linked by common five-word shingles.

    Case of A-Z is ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether it has that id). A text of fewer than five
    words is one shingle; a null or empty one has none and is linked with
    nothing. Null ids are passed over where a smallest id is sought.
    """
    texts = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    sketches = materialize(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, node long, signature binary"), "sketches")
    sets = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    sets = materialize(sets, "distinct-sets")
    rows = sets.select("node", "n_shingles", "signature").mapInArrow(_tree_rows, "tree int, near long, deep long, node long, size long, short binary")
    ordered = rows.repartitionByRange("tree", "near", "deep").sortWithinPartitions("tree", "near", "deep", "node")
    loose = materialize(ordered.mapInArrow(_neighbours, "a long, b long"), "loose-edges")

    groups = connected_components(loose).withColumnRenamed("root", "group")
    centres = loose.groupBy(F.col("a").alias("node")).count().join(groups, "node").groupBy("group").agg(F.max_by("node", F.struct("count", "node")).alias("pivot"))
    members = materialize(groups.join(centres, "group").join(sets.select("node", "doc_id"), "node"), "group-members")
    wanted = materialize(members.select("doc_id").distinct(), "group-documents")
    full = texts.join(wanted, F.col("text").isNotNull() & texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text").mapInArrow(_full_sets, "node long, shingles array<long>")
    full = materialize(full.join(members.select("node", "group", "pivot"), "node").dropDuplicates(["node"]), "full-sets")

    roots = connected_components(_exact_links(full))
    smallest = sets.select("node", "doc_id").join(roots, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = materialize(roots.join(smallest, "root").select("node", "component_id"), "linked")
    named = sets.select("node", "doc_id").join(linked, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "node").join(materialize(named, "components"), "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
