"""Approximate counts with Spark's own sketches: distinct values and frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the number of HyperLogLog buckets; about 0.4% standard error.
LOG_BUCKETS = 16


def distinct_estimate(df: DataFrame, col: str, name: str = "estimate") -> DataFrame:
    """One row with the estimated number of distinct non-null values of ``col``; 0 for none."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(LOG_BUCKETS)))
    return df.agg(F.coalesce(sketch, F.lit(0)).cast("double").alias(name))


def frequent_items(df: DataFrame, col: str, phi: float, eps: float) -> DataFrame:
    """Values with at least a ``phi`` share of all rows: ``col``, ``cnt_est``.

    No value with less than a ``phi - eps`` share is reported, and an estimate
    is off by at most ``eps`` times the number of rows.
    """
    # The sketch's error is 3.5 rows in as many as it tracks, less than half of eps here.
    tracked = min(1_000_000, math.ceil(8 / eps))
    most = min(tracked, math.ceil(1 / (phi - eps)) + 1)
    values = df.where(F.col(col).isNotNull())
    top = values.agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count("*").alias("total"))
    found = top.select("total", F.explode("top").alias("found"))
    return found.where(F.col("found.count") >= (phi - eps / 2) * F.col("total")).select(
        F.col("found.item").alias(col), F.col("found.count").alias("cnt_est")
    )
