"""Grouping jobs over the typed score and pair records.

Each job first reduces the folder to one row per valid ``(file_id, offset)``
carrying only the columns it needs, then aggregates with partial (map-side)
aggregation. None of them gathers a key's rows in one task except where the
result itself is one row per key holding all values (the ordered lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators import grouping, sharding
from lineforge.operators.joins import join_bounded
from lineforge.operators.ordering import asc, desc, with_position
from lineforge.operators.scratch import materialize
from lineforge.plans.records import (
    LOCATION,
    valid_pairs,
    valid_pairs_undeduplicated,
    valid_scores,
    valid_scores_undeduplicated,
)
from lineforge.plans.sorting import LOCATION_KEYS
from lineforge.sources.landing import LandingZone

# Default shard counts for the shard reports.
BUCKET_SHARDS = 3
SIZE_SHARDS = 4


def count_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid score lines per label: label, lines."""
    return grouping.count_by_key(valid_scores(LandingZone(spark, tables_dir), "label"), "label", "lines")


def count_by_k1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines per first key: k1, lines."""
    return grouping.count_by_key(valid_pairs(LandingZone(spark, tables_dir), "k1"), "k1", "lines")


def count_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines per (k1, k2) value pair: k1, k2, lines."""
    return grouping.count_by_key(valid_pairs(LandingZone(spark, tables_dir), "k1", "k2"), ["k1", "k2"], "lines")


def group_ordered_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first key's second keys in one descending list: k1, vals."""
    rows = valid_pairs(LandingZone(spark, tables_dir), "k1", "k2")
    return grouping.group_ordered_values(rows, "k1", "k2", "vals")


def nums_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's numbers in one descending list: label, nums."""
    rows = valid_scores(LandingZone(spark, tables_dir), "label", "num")
    return grouping.group_ordered_values(rows, "label", "num", "nums")


def average_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's typical number: label, cnt, mean, median.

    Sums are exact decimals, since they can exceed 64 bits. Medians come from
    positions in one global sort, so a label with very many lines is spread.
    """
    rows = valid_scores_undeduplicated(LandingZone(spark, tables_dir), "label", "num")
    order = [asc("label"), asc("num"), *LOCATION_KEYS]
    placed = with_position(rows, order, distinct_on=LOCATION, within=["label"], stage_input=True)
    exact = F.sum(F.col("num").cast("decimal(28,0)")).cast("double")
    totals = placed.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"), (exact / F.count(F.lit(1))).alias("mean"))
    middle = join_bounded(placed, totals, "label").where("pos in ((cnt + 1) div 2, cnt div 2 + 1)")
    return middle.groupBy("label").agg(
        F.first("cnt").alias("cnt"), F.first("mean").alias("mean"), (exact / F.count(F.lit(1))).alias("median")
    )


def _twice_median(placed: DataFrame, value: str) -> DataFrame:
    """label and ``twice``, two times the median of ``value``, from rows with their position within the label."""
    counts = placed.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    middle = join_bounded(placed, counts, "label").where("pos in ((cnt + 1) div 2, cnt div 2 + 1)")
    # An odd number of lines has one middle, which counts twice.
    twice = F.sum(F.col(value).cast("decimal(22,0)")) * F.when(F.count(F.lit(1)) == 1, 2).otherwise(1)
    return middle.groupBy("label").agg(twice.cast("decimal(24,0)").alias("twice"))


def score_outliers(spark: SparkSession, tables_dir: str, times: int = 10) -> DataFrame:
    """Valid score lines far from what is usual for their label: file_id, offset, label, num, median, spread.

    ``spread`` is the median distance from the label's median; a line is listed
    if its distance is more than ``times`` that. Distances are kept as exact
    multiples of a half, since they can exceed 64 bits. Both medians come from
    positions in a global sort, so a label with very many lines is spread.
    """
    rows = valid_scores_undeduplicated(LandingZone(spark, tables_dir), "label", "num")
    order = [asc("label"), asc("num"), *LOCATION_KEYS]
    placed = with_position(rows, order, distinct_on=LOCATION, within=["label"], stage_input=True)
    medians = _twice_median(placed, "num").withColumnRenamed("twice", "twice_median")
    distance = F.abs(2 * F.col("num").cast("decimal(20,0)") - F.col("twice_median")).cast("decimal(22,0)")
    apart = join_bounded(placed.drop("pos"), materialize(medians, "medians"), "label").withColumn("distance", distance)
    by_distance = with_position(apart, [asc("label"), asc("distance"), *LOCATION_KEYS], within=["label"], stage_input=True)
    spreads = materialize(_twice_median(by_distance, "distance"), "spreads")
    far = join_bounded(by_distance, spreads, "label").where(2 * F.col("distance") > times * F.col("twice"))
    median, spread = F.col("twice_median").cast("double") / 2, F.col("twice").cast("double") / 4
    return far.select("file_id", "offset", "label", "num", median.alias("median"), spread.alias("spread"))


def flatten_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid pair line: k1 as decimal text, idx within k1 (k2 descending), value.

    The index comes from the global secondary-sort positions, restarted per
    ``k1``, so no task sorts a whole key group.
    """
    rows = valid_pairs_undeduplicated(LandingZone(spark, tables_dir), "k1", "k2")
    keys = [asc("k1"), desc("k2"), *LOCATION_KEYS]
    placed = with_position(rows, keys, distinct_on=LOCATION, within=["k1"], name="__pos", stage_input=True)
    return placed.select(
        F.col("k1").cast("string").alias("k1"),
        (F.col("__pos") - 1).cast("int").alias("idx"),
        F.col("k2").alias("value"),
    )


def bucket_by_key(spark: SparkSession, tables_dir: str, n: int = BUCKET_SHARDS) -> DataFrame:
    """Valid pair lines tagged with the shard of k1: file_id, offset, k1, k2, bucket."""
    return sharding.bucket_by_key(valid_pairs(LandingZone(spark, tables_dir), "k1", "k2"), "k1", n)


def bucket_sizes(spark: SparkSession, tables_dir: str, n: int = SIZE_SHARDS) -> DataFrame:
    """Valid lines and distinct first keys per shard: bucket, lines, keys."""
    rows = sharding.bucket_by_key(valid_pairs(LandingZone(spark, tables_dir), "k1"), "k1", n)
    per_key = rows.groupBy("bucket", "k1").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("bucket").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("keys")
    )


def first_row_per_k1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first key, the valid line with the least k2, then least bytes: k1, line."""
    rows = valid_pairs_undeduplicated(LandingZone(spark, tables_dir), "line", "k1", "k2")
    return grouping.first_row_per_key(rows, ["k1"], order=["k2", "line"], keep=["line"])


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (k1, k2) value pair, its least valid line by bytes: k1, k2, line."""
    rows = valid_pairs_undeduplicated(LandingZone(spark, tables_dir), "line", "k1", "k2")
    return grouping.first_row_per_key(rows, ["k1", "k2"], order=["line"], keep=["line"])


def max_num_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the greatest number among its valid lines: label, num."""
    # Repeated rows cannot change a maximum, so they are not dropped first.
    rows = valid_scores_undeduplicated(LandingZone(spark, tables_dir), "label", "num")
    return rows.groupBy("label").agg(F.max("num").alias("num"))
