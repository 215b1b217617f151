"""The text jobs from text files to text files.

Each job reads a file or folder with Spark's text source (hidden ``_``/``.``
files skipped, ``.gz`` decompressed), runs the same operators as the
landing-zone jobs and writes a new output folder whose part files, taken in
name order, hold one global order. Malformed records either fail the run
before anything is written, naming the file and byte offset, or, when a
quarantine path is given, are written there (file, byte offset, line, reason)
while the run goes on.

Rows are numbered as read (``monotonically_increasing_id``); the number serves
as the last sort key, so identical lines still spread over range partitions.
Byte offsets need a slower reader, which only the quarantine uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.grouping import count_by_key
from lineforge.operators.ingest import parse_int_pairs, parse_label_numbers, rejected, require_all_valid, valid
from lineforge.operators.ordering import SortKey, asc, ordered, with_position
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.sharding import write_sorted_buckets
from lineforge.operators.text import words
from lineforge.plans.sorting import SHARDS, by_value_order, numeric_line_order, secondary_order
from lineforge.plans.wordcount import WORD_ORDER
from lineforge.sources.textfiles import key_value_text, located_lines, read_lines, write_key_value, write_lines

_ROW = "row"
_PLACE = ["file", "byte_offset"]


def numbered_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """row, line for every line under ``input_path``; row numbers are unique."""
    lines = read_lines(spark, input_path).select(F.monotonically_increasing_id().alias(_ROW), F.col("value").alias("line"))
    return ensure_parallelism(lines, _ROW)


def rejected_lines(spark: SparkSession, input_path: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """file, byte_offset, line, reason of every malformed line under ``input_path``; ``parse`` gives the record format."""
    return rejected(parse(located_lines(spark, input_path))).select(*_PLACE, "line", "reason")


def quarantine_files(spark: SparkSession, folders: dict[str, str], quarantine_path: str) -> None:
    """Check folders of text files and write their malformed lines, without sorting anything.

    ``folders`` has the path of label-number files under ``scores`` and of
    integer-pair files under ``pairs``. The new Parquet folder has one sub-folder
    per dataset, with file, byte_offset, line and reason.
    """
    formats = {"scores": parse_label_numbers, "pairs": parse_int_pairs}
    for dataset, path in folders.items():
        bad = rejected_lines(spark, path, formats[dataset])
        bad.write.mode("errorifexists").parquet(f"{quarantine_path.rstrip('/')}/dataset={dataset}")


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``word<TAB>count`` lines for all words under ``input_path``, words descending."""
    counts = count_by_key(words(numbered_lines(spark, input_path), "line"), "word", "cnt")
    write_key_value(ordered(counts, WORD_ORDER), "word", "cnt", output_path)


def _valid_records(
    spark: SparkSession,
    input_path: str,
    parse: Callable[[DataFrame], DataFrame],
    cols: list[str],
    quarantine_path: str | None,
) -> DataFrame:
    """``cols`` and row number of the valid lines; the others fail the run or are written to the quarantine."""
    parsed = parse(numbered_lines(spark, input_path))
    if quarantine_path is not None:
        rejected_lines(spark, input_path, parse).write.mode("errorifexists").parquet(quarantine_path)
    elif not rejected(parsed).isEmpty():
        require_all_valid(parse(located_lines(spark, input_path)), _PLACE)
    return valid(parsed).select(*cols, _ROW)


def _sorted_records(
    spark: SparkSession,
    input_path: str,
    parse: Callable[[DataFrame], DataFrame],
    keys: list[SortKey],
    cols: list[str],
    quarantine_path: str | None,
) -> DataFrame:
    return ordered(_valid_records(spark, input_path, parse, cols, quarantine_path), [*keys, asc(_ROW)])


def sort_by_value_files(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None
) -> None:
    """Write ``num<TAB>label`` for every label-number line, number descending."""
    rows = _sorted_records(spark, input_path, parse_label_numbers, by_value_order(), ["num", "label"], quarantine_path)
    write_key_value(rows, "num", "label", output_path)


def secondary_sort_files(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None
) -> None:
    """Write ``k1<TAB>k2`` for every integer-pair line, k1 ascending, k2 descending."""
    rows = _sorted_records(spark, input_path, parse_int_pairs, secondary_order(), ["k1", "k2"], quarantine_path)
    write_key_value(rows, "k1", "k2", output_path)


def sort_lines_numeric_files(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None
) -> None:
    """Write every integer-pair line unchanged, by k1, k2 ascending, then bytes."""
    rows = _sorted_records(
        spark, input_path, parse_int_pairs, numeric_line_order(), ["line", "k1", "k2"], quarantine_path
    )
    write_lines(rows, F.col("line"), output_path)


def secondary_sort_files_sharded(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None, n: int = SHARDS
) -> None:
    """Write ``bucket=<b>/`` folders of ``k1<TAB>k2`` lines, each key in one of ``n`` shards, in secondary-sort order."""
    rows = _valid_records(spark, input_path, parse_int_pairs, ["k1", "k2"], quarantine_path)
    write_sorted_buckets(rows, "k1", [*secondary_order(), asc(_ROW)], n, key_value_text("k1", "k2"), output_path)


def sort_lines_numeric_files_sharded(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None, n: int = SHARDS
) -> None:
    """Write ``bucket=<b>/`` folders of unchanged integer-pair lines, each key in one of ``n`` shards, in numeric order."""
    rows = _valid_records(spark, input_path, parse_int_pairs, ["line", "k1", "k2"], quarantine_path)
    order = [*numeric_line_order(), asc(_ROW)]
    write_sorted_buckets(rows, "k1", order, n, F.col("line"), output_path)


def shard_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """bucket, line, pos of sharded output as it was written: ``pos`` counts a shard's lines from 1."""
    shard = F.regexp_extract("file", "/bucket=([0-9]+)/", 1).cast("int")
    lines = located_lines(spark, f"{output_path.rstrip('/')}/bucket=*").withColumn("bucket", shard)
    # Part files taken in name order hold the shard's order.
    return with_position(lines, [asc("bucket"), *map(asc, _PLACE)], within=["bucket"]).select("bucket", "line", "pos")
