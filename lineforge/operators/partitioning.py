"""Keeping a scan as parallel as the cluster.

A file with one Parquet row group (or one unsplittable compressed file) is read
by a single task, and everything fused into that stage (parsing, tokenising,
partial aggregation) runs there too. When a scan yields fewer partitions than
the cluster's default parallelism it is spread with one shuffle; hashing on
the columns a later step groups by lets that step reuse the partitioning. A
scan that already has enough partitions is left alone, so on large inputs
this adds nothing.

A shuffle, in turn, gets more partitions than the session plans when its rows
are many, so that what one task sorts or compares stays the same size however
large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts or compares after a shuffle.
ROWS_PER_PARTITION = 1_000_000


def target_parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def ensure_parallelism(df: DataFrame, *cols: str) -> DataFrame:
    """``df``, hash-spread on ``cols`` over the default parallelism if it has fewer partitions.

    Hashing a key is deterministic by itself; a round-robin spread would first
    sort every input partition to make retries repeatable, which is a full sort
    inside the narrow scan.
    """
    if not cols:
        raise ValueError("spreading needs at least one column to hash")
    target = target_parallelism(df)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *cols)


def planned_partitions(spark: SparkSession) -> int:
    """Partitions that the session's settings give a shuffle at most."""
    planned = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return max(int(planned or 0), int(spark.conf.get("spark.sql.shuffle.partitions")))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows``: the planned ones, or more if these would get too many rows each."""
    return max(planned_partitions(spark), -(-rows // ROWS_PER_PARTITION))


def own_partitions(spark: SparkSession, rows: int) -> int | None:
    """Partitions to ask for by number in a shuffle of ``rows``, or None if the session's plan serves as well.

    Adaptive execution merges planned partitions by their bytes, down to the
    default parallelism, but leaves those that were asked for by number.
    """
    parts = partitions_for(spark, rows)
    merged = rows > ROWS_PER_PARTITION * max(1, spark.sparkContext.defaultParallelism)
    return parts if merged or parts > planned_partitions(spark) else None


def spread_many(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """``df``, hash-spread on ``cols`` if one task could otherwise get too many of its ``rows`` (at most)."""
    parts = own_partitions(df.sparkSession, rows)
    return df.repartition(parts, *cols) if parts else df
