"""Sort jobs: by value, secondary sort, numeric line sort, and sharded exports.

* sort by value: label-number lines become ``(num, label)``, number descending,
  label ascending;
* secondary sort: integer pairs, ``k1`` ascending and ``k2`` descending;
* numeric line sort: whole lines ordered by their two integers ascending, then
  by the line's bytes; text, signs and trailing fields are kept.

Each sort is one range exchange. Repeated ``(file_id, offset)`` rows are
dropped inside the range partitions, and ``(file_id, offset)`` close every
sort key so that the range boundaries can split any hot value (the pairs
folder's most common ``k1`` holds about a tenth of all lines). The parsed sort
input is staged once: the range sampling pass does not scan and parse the text
a second time, and the number of rows decides over how many tasks the sort is
spread.

Query functions return the rows with ``pos``; ``export_*`` functions write
text folders (globally ordered part files, or one sub-folder per shard) plus a
Parquet quarantine of malformed lines. ``*_strict`` functions refuse to run if
any line is malformed and name one such line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.ingest import parse_int_pairs, parse_label_numbers, require_all_valid, valid
from lineforge.operators.ordering import SortKey, asc, desc, ordered, with_position
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.sharding import bucket_by_key, write_sorted_buckets
from lineforge.plans.records import (
    LOCATION,
    pair_records,
    pair_rejects,
    score_records,
    score_rejects,
    valid_pairs_undeduplicated,
    valid_scores_undeduplicated,
)
from lineforge.sources.landing import LandingZone
from lineforge.sources.textfiles import key_value_text, write_key_value, write_lines

LOCATION_KEYS = [asc("file_id"), asc("offset")]


def by_value_order(*tie_breakers: SortKey) -> list[SortKey]:
    """Number descending, then label ascending by bytes."""
    return [desc("num"), asc("label"), *tie_breakers]


def secondary_order(*tie_breakers: SortKey) -> list[SortKey]:
    """k1 ascending, then k2 descending."""
    return [asc("k1"), desc("k2"), *tie_breakers]


def numeric_line_order(*tie_breakers: SortKey) -> list[SortKey]:
    """k1 ascending, k2 ascending, then the line's bytes ascending."""
    return [asc("k1"), asc("k2"), asc("line"), *tie_breakers]


# Default shard counts of the sharded jobs.
SHARDS = 4


def _located(zone: LandingZone, kind: str, *cols: str) -> DataFrame:
    if kind == "scores":
        return valid_scores_undeduplicated(zone, *cols)
    return valid_pairs_undeduplicated(zone, *cols)


def _positions(
    rows: DataFrame, keys: Sequence[SortKey], out: Sequence[str], within: Sequence[str] | None = None
) -> DataFrame:
    keys = [*keys, *LOCATION_KEYS]
    return with_position(rows, keys, distinct_on=LOCATION, within=within, stage_input=True).select(*out, "pos")


# Sorts of already-parsed rows, usable with any source of records.


def sort_by_value_rows(records: DataFrame, tie_breakers: Sequence[SortKey] = ()) -> DataFrame:
    """num, label, pos for ``records`` holding ``num`` and ``label``; duplicates kept."""
    return with_position(records, by_value_order(*tie_breakers)).select("num", "label", "pos")


def secondary_sort_rows(records: DataFrame, tie_breakers: Sequence[SortKey] = ()) -> DataFrame:
    """k1, k2, pos for ``records`` holding ``k1`` and ``k2``; duplicates kept."""
    return with_position(records, secondary_order(*tie_breakers)).select("k1", "k2", "pos")


def sort_lines_numeric_rows(records: DataFrame, tie_breakers: Sequence[SortKey] = ()) -> DataFrame:
    """line, pos for ``records`` holding ``line``, ``k1`` and ``k2``; duplicates kept."""
    return with_position(records, numeric_line_order(*tie_breakers)).select("line", "pos")


# Sorts of a plain column of text lines (no file or offset): the lines are
# numbered as read, spread if the scan is narrow, parsed, and malformed ones
# dropped. The number closes the sort key so that a hot repeated line can still
# be split across range partitions; being assigned before the spread, it also
# keeps the parsing filters from being pushed into a narrow scan.

_SEQ = "__seq"


def _numbered(lines: DataFrame, line: str) -> DataFrame:
    numbered = lines.select(F.col(line).alias("line"), F.monotonically_increasing_id().alias(_SEQ))
    return ensure_parallelism(numbered, _SEQ)


def sort_by_value_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """num, label, pos for a column of label-number lines; malformed lines dropped."""
    rows = valid(parse_label_numbers(_numbered(lines, line))).select("num", "label", _SEQ)
    return sort_by_value_rows(rows, [asc(_SEQ)])


def secondary_sort_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """k1, k2, pos for a column of integer-pair lines; malformed lines dropped."""
    rows = valid(parse_int_pairs(_numbered(lines, line))).select("k1", "k2", _SEQ)
    return secondary_sort_rows(rows, [asc(_SEQ)])


def sort_lines_numeric_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """line, pos for a column of integer-pair lines; malformed lines dropped."""
    rows = valid(parse_int_pairs(_numbered(lines, line))).select("line", "k1", "k2", _SEQ)
    return sort_lines_numeric_rows(rows, [asc(_SEQ)])


# Jobs over the landing zone.


def sort_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid score lines as num, label with ``pos`` (num descending, label ascending)."""
    rows = _located(LandingZone(spark, tables_dir), "scores", "num", "label")
    return _positions(rows, by_value_order(), ["num", "label"])


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines as k1, k2 with ``pos`` (k1 ascending, k2 descending)."""
    rows = _located(LandingZone(spark, tables_dir), "pairs", "k1", "k2")
    return _positions(rows, secondary_order(), ["k1", "k2"])


def sort_lines_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines unchanged with ``pos`` (k1, k2 ascending, then line bytes)."""
    rows = _located(LandingZone(spark, tables_dir), "pairs", "line", "k1", "k2")
    return _positions(rows, numeric_line_order(), ["line"])


def secondary_sort_sharded(spark: SparkSession, tables_dir: str, n: int = SHARDS) -> DataFrame:
    """bucket, k1, k2, pos: the secondary sort split into ``n`` shards by k1."""
    rows = bucket_by_key(_located(LandingZone(spark, tables_dir), "pairs", "k1", "k2"), "k1", n)
    return _positions(rows, [asc("bucket"), *secondary_order()], ["bucket", "k1", "k2"], within=["bucket"])


def sort_lines_numeric_sharded(spark: SparkSession, tables_dir: str, n: int = SHARDS) -> DataFrame:
    """bucket, line, pos: the numeric line sort split into ``n`` shards by k1."""
    rows = bucket_by_key(_located(LandingZone(spark, tables_dir), "pairs", "line", "k1", "k2"), "k1", n)
    return _positions(rows, [asc("bucket"), *numeric_line_order()], ["bucket", "line"], within=["bucket"])


def sort_by_value_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`sort_by_value`, but any malformed score line fails the run."""
    require_all_valid(score_records(LandingZone(spark, tables_dir)), LOCATION)
    return sort_by_value(spark, tables_dir)


def secondary_sort_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`secondary_sort`, but any malformed pair line fails the run."""
    require_all_valid(pair_records(LandingZone(spark, tables_dir)), LOCATION)
    return secondary_sort(spark, tables_dir)


def sort_lines_numeric_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`sort_lines_numeric`, but any malformed pair line fails the run."""
    require_all_valid(pair_records(LandingZone(spark, tables_dir)), LOCATION)
    return sort_lines_numeric(spark, tables_dir)


# Text exports.


def _sorted(rows: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    return ordered(rows, [*keys, *LOCATION_KEYS], distinct_on=LOCATION, stage_input=True)


def export_sort_by_value(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write ``num<TAB>label`` lines, number descending, after the quarantine."""
    zone = LandingZone(spark, tables_dir)
    if strict:
        require_all_valid(score_records(zone), LOCATION)
    score_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)
    rows = _sorted(_located(zone, "scores", "num", "label"), by_value_order())
    write_key_value(rows, "num", "label", output_path)


def export_secondary_sort(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write ``k1<TAB>k2`` lines in secondary-sort order, after the quarantine."""
    zone = LandingZone(spark, tables_dir)
    if strict:
        require_all_valid(pair_records(zone), LOCATION)
    pair_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)
    rows = _sorted(_located(zone, "pairs", "k1", "k2"), secondary_order())
    write_key_value(rows, "k1", "k2", output_path)


def export_sort_lines_numeric(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write the valid pair lines unchanged in numeric order, after the quarantine."""
    zone = LandingZone(spark, tables_dir)
    if strict:
        require_all_valid(pair_records(zone), LOCATION)
    pair_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)
    rows = _sorted(_located(zone, "pairs", "line", "k1", "k2"), numeric_line_order())
    write_lines(rows, "line", output_path)


def export_secondary_sort_sharded(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, n: int = SHARDS
) -> None:
    """Write ``bucket=<b>/`` folders of ``k1<TAB>k2`` lines, each in secondary-sort order."""
    zone = LandingZone(spark, tables_dir)
    pair_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)
    rows = _located(zone, "pairs", "k1", "k2")
    order = [*secondary_order(), *LOCATION_KEYS]
    write_sorted_buckets(rows, "k1", order, n, key_value_text("k1", "k2"), output_path, distinct_on=LOCATION)


def export_sort_lines_numeric_sharded(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, n: int = SHARDS
) -> None:
    """Write ``bucket=<b>/`` folders of the valid pair lines, each in numeric order."""
    zone = LandingZone(spark, tables_dir)
    pair_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)
    rows = _located(zone, "pairs", "line", "k1", "k2")
    order = [*numeric_line_order(), *LOCATION_KEYS]
    write_sorted_buckets(rows, "k1", order, n, F.col("line"), output_path, distinct_on=LOCATION)
