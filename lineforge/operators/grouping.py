"""Grouping operators: counts, ordered value lists, first row per key.

All of them aggregate with Spark's two-phase (map-side partial, then final)
aggregation, so a key that holds a large share of the rows is combined inside
every input task before the shuffle. Ordered lists are built from
pre-aggregated ``(value, count)`` runs in value segments, so sorting a hot
key's values is spread over many tasks; only the final concatenation of the
already sorted segments happens per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

_SEG = "__segment"
_CNT = "__count"
_RUNS = "__runs"
_PARTS = "__parts"
_TOTAL = "__total"

# Elements that Spark's arrays can hold.
MAX_VALUES = 2**31 - 1 - 15


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "cnt") -> DataFrame:
    """One row per distinct key: the key columns and ``name`` = number of rows."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def _segment_bits(df: DataFrame, value: str) -> int:
    dtype = df.schema[value].dataType
    if isinstance(dtype, IntegerType):
        return 24
    if isinstance(dtype, LongType):
        return 56
    raise TypeError(f"ordered value lists need an int or bigint column, got {dtype}")


def group_ordered_values(
    df: DataFrame, key: str, value: str, name: str = "vals", descending: bool = True
) -> DataFrame:
    """One row per ``key``: all its ``value``s as one sorted array, duplicates kept.

    Steps: count each ``(key, value)`` (partial aggregation collapses repeats),
    build the sorted run list of each ``(key, segment)`` where the segment is the
    value's top 8 bits (so one key's values are sorted by up to 256 tasks), then
    put the segments of each key in order and repeat each value by its count.
    The final array of a key holds one element per row; a key with more than
    ``MAX_VALUES`` rows fails with its name and number of rows before that.
    """
    bits = _segment_bits(df, value)
    runs = (
        df.groupBy(key, value)
        .agg(F.count(F.lit(1)).alias(_CNT))
        .withColumn(_SEG, F.shiftright(F.col(value), bits))
    )
    segments = runs.groupBy(key, _SEG).agg(
        F.sort_array(F.collect_list(F.struct(value, _CNT)), asc=not descending).alias(_RUNS), F.sum(_CNT).alias(_TOTAL)
    )
    grouped = segments.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(_SEG, _RUNS)), asc=not descending).alias(_PARTS), F.sum(_TOTAL).alias(_TOTAL)
    )
    in_order = F.flatten(F.transform(_PARTS, lambda p: p[_RUNS]))
    values = F.flatten(F.transform(in_order, lambda r: F.array_repeat(r[value], r[_CNT].cast("int"))))
    message = F.format_string(f"{key} %s has %d values, more than an array holds; sort them instead", F.col(key).cast("string"), _TOTAL)
    return grouped.select(key, F.when(F.col(_TOTAL) > MAX_VALUES, F.raise_error(message)).otherwise(values).alias(name))


def flatten_groups(df: DataFrame, key: str, vals: str, value: str = "value") -> DataFrame:
    """One row per element of each ``vals`` array: ``key``, 0-based ``idx``, ``value``."""
    return df.select(key, F.posexplode(vals).alias("idx", value))


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``keep`` columns of the row least by ``order``.

    ``order`` columns compare ascending, strings by bytes; list enough columns
    to make the choice unique. This is a plain aggregation of ``min(struct)``,
    partially combined before the shuffle.
    """
    fields = list(dict.fromkeys([*order, *keep]))
    best = F.min(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])
