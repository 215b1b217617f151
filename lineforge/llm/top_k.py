"""Exact top-k search by inner product, with sorted lists read in step.

Vectors lie in blocks. Each block has one list per dimension, sorted by value;
a query reads the lists from the end that its sign favours. What has been read
of a vector bounds its score from below and above (no single vector is looked
up while reading); once no vector outside the best k can still qualify, the
remaining candidates' scores are settled exactly. Queries meet blocks in
blocks, and only each block's best k go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.partitioning import ensure_parallelism, target_parallelism
from lineforge.operators.scratch import materialize

BLOCK = 4096
QUERY_BLOCK = 512
#: Shares of the sorted lists after which the bounds are compared.
DEPTHS = (0.125, 0.5)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (``vec_id``, ``vector``) gathered into blocks of at most ``size``, as they lie in their partitions."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lists = part.column("vector")
                widths = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(lists), int(widths.max(initial=0))), np.int64)
                matrix[np.arange(matrix.shape[1]) < widths[:, None]] = lists.flatten().to_numpy()
                ids = part.column("vec_id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), pa.array([matrix.tobytes()]), pa.array([matrix.shape[1]], pa.int32())],
                    ["ids", "matrix", "width"],
                )

    return rows.mapInArrow(gather, "ids binary, matrix binary, width int")


class Lists:
    """The sorted lists of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.largest = int(np.abs(vectors).max(initial=0))
        self.sorted = np.sort(self.vectors, axis=0)
        self.place = np.empty(self.vectors.shape, np.int32)
        np.put_along_axis(self.place, np.argsort(self.vectors, axis=0, kind="stable"), np.arange(len(ids), dtype=np.int32)[:, None], axis=0)

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Query number, ids and scores of its best ``k`` vectors, other than the one with its own id."""
        n, dims = self.vectors.shape
        reach = dims * (self.largest + 1) * (int(np.abs(queries).max(initial=0)) + 1)
        # The smallest type in which every sum is exact.
        kind = np.float32 if reach < 2**23 else np.float64 if reach < 2**52 else np.int64 if reach < 2**62 else object
        vectors, queries = self.vectors.astype(kind), queries.astype(kind)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        alive = np.ones((len(queries), n), bool)
        alive &= own[:, None] != self.ids[None, :]
        for share in DEPTHS if n > 4 * k else ():
            depth = int(n * share)
            high, low = self.place >= n - depth, self.place < depth
            # Unread entries lie between the next value to read and the far end of the list.
            next_high, next_low = self.sorted[n - depth - 1].astype(kind), self.sorted[depth].astype(kind)
            far_low, far_high = self.sorted[0].astype(kind), self.sorted[-1].astype(kind)
            upper = up @ np.where(high, vectors, next_high).T + down @ np.where(low, vectors, next_low).T
            lower = up @ np.where(high, vectors, far_low).T + down @ np.where(low, vectors, far_high).T
            lower[~alive] = -reach
            qualified = np.partition(lower, n - k, axis=1)[:, n - k]
            alive &= upper >= qualified[:, None]
            if alive.sum() <= 2 * k * len(queries):
                break
        for q, left in enumerate(alive):
            left = np.flatnonzero(left)
            scores = vectors[left] @ queries[q] if len(left) < n // 4 else None
            if scores is None:
                yield from self._rest(queries[q:], alive[q:], vectors, q, k)
                return
            yield q, *self._first(left, scores, k)

    def _rest(self, queries: np.ndarray, alive: np.ndarray, vectors: np.ndarray, at: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Settle many candidates of many queries at once."""
        for q, (scores, left) in enumerate(zip(queries @ vectors.T, alive, strict=True), at):
            left = np.flatnonzero(left)
            yield q, *self._first(left, scores[left], k)

    def _first(self, left: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(left) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= least
            left, scores = left[keep], scores[keep]
        order = np.argsort(-scores, kind="stable")[:k]
        return self.ids[left[order]], scores[order].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); ``is_query`` marks
    the queries. A vector is no candidate of the query with its own id. Shorter
    vectors count as if filled up with zeros. Rows with a null id, or a null or
    incomplete vector, take no part; of rows with the same id the greatest
    vector counts. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    whole = materialize(whole.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    candidates = materialize(_blocks(ensure_parallelism(whole, "vec_id"), BLOCK), "vector-blocks")
    queries = _blocks(whole.where(is_query).coalesce(max(1, target_parallelism(whole) // 2)), QUERY_BLOCK)
    # Every query block meets every candidate block: candidates are dealt into lanes, queries copied to each lane.
    lanes = 4 * target_parallelism(vectors)
    dealt = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    copied = queries.select(
        F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.col("width").alias("query_width"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lists = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row].as_py()
                width = max(value("width"), value("query_width"))
                ids, wanted = np.frombuffer(value("ids"), np.int64), np.frombuffer(value("query_ids"), np.int64)
                fill = lambda name, n, has: np.pad(np.frombuffer(value(name), np.int64).reshape(n, has), ((0, 0), (0, width - has)))
                if known != (key := (value("ids"), width)):
                    known, lists = key, Lists(ids, fill("matrix", len(ids), value("width")))
                found = list(lists.best(fill("queries", len(wanted), value("query_width")), wanted, k))
                sizes = [len(f[1]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(wanted[[f[0] for f in found]], sizes)),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = dealt.join(copied, "lane").mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, steps: int = 64) -> Column:
    """Each component times ``steps``, rounded down; null if a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(steps) * x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, scaled)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product of quantised components."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(rows.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0)
