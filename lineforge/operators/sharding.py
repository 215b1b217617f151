"""Sharding by key: the shard column and sorted, key-sharded text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lineforge.functions.buckets import bucket_of
from lineforge.operators.ordering import SortKey, asc, ordered
from lineforge.sources.textfiles import write_partitioned_lines


def bucket_by_key(df: DataFrame, key: str, n: int, name: str = "bucket") -> DataFrame:
    """``df`` with ``name`` = the shard of ``key`` among ``n`` (see ``bucket_of``)."""
    return df.withColumn(name, bucket_of(key, n))


def write_sorted_buckets(
    df: DataFrame,
    key: str,
    order: Sequence[SortKey],
    n: int,
    text: Column,
    path: str,
    distinct_on: Sequence[str] | None = None,
) -> None:
    """Write ``text`` lines into ``<path>/bucket=<b>/``, each shard in ``order``.

    Each key lands in exactly one shard. The rows are range-sorted on
    ``(bucket, *order)``, so a shard that holds a hot key is still written by
    several tasks; its part files, taken in name order, are in ``order``.
    Shards without rows write nothing.
    """
    rows = ordered(bucket_by_key(df, key, n), [asc("bucket"), *order], distinct_on, stage_input=True)
    write_partitioned_lines(rows, ["bucket"], text, path)
