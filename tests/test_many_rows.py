"""Jobs whose rows are too many for the planned partitions spread them over more."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lineforge.operators import ordering, partitioning
from lineforge.plans import grouping, records, sorting
from lineforge.sources.landing import LandingZone
from tests.helpers import spark_rows
from tests.zone import write_zone

SORTS = [
    sorting.secondary_sort,
    sorting.secondary_sort_sharded,
    sorting.sort_lines_numeric,
    sorting.sort_lines_numeric_sharded,
]
COUNTS = [
    grouping.count_by_k1,
    grouping.bucket_sizes,
]


@pytest.fixture()
def pairs(scratch) -> str:
    """A zone with 240 made-up pair lines in one current file, a third of them with the same first key."""
    root = write_zone(scratch / "zone")
    lines = [f"{7 if i % 3 == 0 else i % 40} {i * 37 % 101}" for i in range(240)]
    table = pa.table({"file_id": [22] * 240, "offset": list(range(240)), "line": lines})
    pq.write_table(table, scratch / "zone" / "pair_lines.parquet")
    return root


def _planned(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", SORTS)
def test_sorts_spread_many_rows(spark, pairs, monkeypatch, job):
    expected = spark_rows(job(spark, pairs))
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    result = job(spark, pairs)
    assert len([f for f in result.inputFiles() if "lineforge-sorted-" in f]) > 2 * _planned(spark)
    assert spark_rows(result) == expected


def test_positions_of_many_groups_spread_many_rows(spark, pairs, monkeypatch):
    expected = spark_rows(grouping.flatten_groups(spark, pairs))
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(ordering, "has_at_most", lambda df: False)
    result = grouping.flatten_groups(spark, pairs)
    assert result.rdd.getNumPartitions() > 2 * _planned(spark)
    assert spark_rows(result) == expected


def test_positions_of_many_groups_with_nulls(spark, monkeypatch):
    monkeypatch.setattr(ordering, "has_at_most", lambda df: False)
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", 4), ("b", 3)], "g string, v int")
    placed = ordering.with_position(rows, [ordering.asc("g"), ordering.asc("v")], within=["g"])
    assert {(r.g, r.v, r.pos) for r in placed.collect()} == {(None, 1, 1), (None, 2, 2), ("a", 4, 1), ("a", 5, 2), ("b", 3, 1)}


@pytest.mark.parametrize("job", COUNTS)
def test_counts_spread_many_rows(spark, pairs, monkeypatch, capsys, job):
    expected = spark_rows(job(spark, pairs))
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    result = job(spark, pairs)
    result.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out.split("Scan parquet")[0]
    assert records.valid_pairs(LandingZone(spark, pairs), "k1").rdd.getNumPartitions() == 24
    assert spark_rows(result) == expected


def test_planned_partitions_are_not_merged_for_many_rows(spark, pairs, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    planned = _planned(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for job in (sorting.secondary_sort_sharded, sorting.sort_lines_numeric_sharded):
            assert len([f for f in job(spark, pairs).inputFiles() if "lineforge-sorted-" in f]) > 20
        assert records.valid_pairs(LandingZone(spark, pairs), "k1").rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", str(planned))
