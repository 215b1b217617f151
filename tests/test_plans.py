"""Plan shapes: no Python in the hot path, no single-partition windows, one shuffle per sort."""

from __future__ import annotations

import pytest

from lineforge.operators.ingest import ingest_int_pairs, ingest_label_numbers
from lineforge.operators.ordering import asc, desc, ordered
from lineforge.plans import grouping, ingest, sorting, wordcount
from lineforge.plans.records import LOCATION, valid_pairs_undeduplicated
from lineforge.sources.landing import LandingZone

ROW_LEVEL_QUERIES = {
    "word_count_documents_counts": lambda spark, d: wordcount.word_counts(
        wordcount.documents_words(wordcount.read_documents(spark, d))
    ),
    "ingest_pair_lines": ingest.ingest_pair_lines,
    "reject_summary": ingest.reject_summary,
    "count_by_k1": grouping.count_by_k1,
    "group_ordered_values": grouping.group_ordered_values,
    "first_row_per_k1": grouping.first_row_per_k1,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL_QUERIES))
def test_no_python_and_no_single_partition(spark, small_tables, name):
    plan = _plan(ROW_LEVEL_QUERIES[name](spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_sort_with_repeats_is_one_range_exchange(spark, tables):
    rows = valid_pairs_undeduplicated(LandingZone(spark, tables), "k1", "k2")
    sorted_rows = ordered(rows, [asc("k1"), desc("k2"), asc("file_id"), asc("offset")], distinct_on=LOCATION)
    plan = sorted_rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("rangepartitioning") == 1
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == plan.count("rangepartitioning") + plan.count(
        "hashpartitioning"
    )


def test_parse_filter_stays_after_the_spread(spark, tables):
    rows = valid_pairs_undeduplicated(LandingZone(spark, tables), "k1", "k2")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scan_line = [line for line in plan.splitlines() if "FileScan" in line and "pair_lines" in line]
    assert scan_line and "RLIKE" not in scan_line[0]


def test_strict_ingestion_fails_in_the_plan(spark):
    # Made-up lines: one valid, one with two spaces before the number.
    lines = spark.createDataFrame([("a 1",), ("b  2",)], "line string")
    with pytest.raises(Exception, match="malformed line"):
        ingest_label_numbers(lines).collect()
    good = spark.createDataFrame([("a 1",), (" -7 x",)], "line string")
    assert sorted(tuple(r) for r in ingest_label_numbers(good).collect()) == [(-7, ""), (1, "a")]
    pairs = spark.createDataFrame([("1 2 rest",), ("+3 04",)], "line string")
    assert sorted(tuple(r) for r in ingest_int_pairs(pairs).collect()) == [(1, 2), (3, 4)]


def test_sorting_module_exports_presets():
    assert [k.name for k in sorting.secondary_order()] == ["k1", "k2"]
    assert sorting.secondary_order()[1].descending


def test_token_trace_does_not_shuffle_texts(spark, small_tables):
    plan = _plan(wordcount.token_trace_documents(spark, small_tables))
    assert "Window" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert all("doc_id" in line and "REPARTITION_BY_NUM" in line for line in exchanges)


def test_hot_key_spreads_over_range_partitions(spark):
    from pyspark.sql import functions as F

    # Made-up pairs: a third of all rows share k1 = 7 (and only a few k2 values).
    n = 30000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") % 1000).cast("int")).alias("k1"),
        (F.col("id") % 5).cast("int").alias("k2"),
        F.lit(1).cast("long").alias("file_id"),
        F.col("id").alias("offset"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_rows = ordered(rows, [asc("k1"), desc("k2"), asc("file_id"), asc("offset")], distinct_on=LOCATION)
        sizes = [r["count"] for r in sorted_rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == n
    assert max(sizes) < n / 4
