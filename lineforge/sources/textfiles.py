"""Plain text files in and out: one record per line, no header, no quoting.

Readers use Spark's text source, which splits at LF, CR and CRLF, keeps blank
lines, decompresses ``.gz`` and skips files whose names start with ``_`` or
``.``. Writers emit ``key<TAB>value`` or bare lines and refuse to write into an
existing folder. Nulls are rejected instead of being skipped silently, as
``concat_ws`` would do.

A sorted frame written with these writers produces part files whose name order
is the sort order, one part per partition of the sorted frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files, or splits of large ones, that a task reads when there are many, and tasks for each core at least.
FILES_PER_TASK, TASKS_PER_CORE = 16, 4


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as ``value: string``."""
    return spark.read.text(path)


def located_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``byte_offset`` and ``line`` for every line of the files that ``path`` names.

    Offsets count the uncompressed bytes before a line, line ends (LF, CR or CRLF)
    and a byte order mark included; the mark itself is not part of the first line.
    Hadoop's line reader supplies them, so large plain files are still read in
    splits. Every line passes through Python: use :func:`read_lines` where the
    place of a line doesn't matter.
    """
    sc = spark.sparkContext
    kind = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
    lines = sc.newAPIHadoopFile(path, kind, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    # The reader's types are known; checking each row against the schema would cost more than reading it.
    rows = spark.createDataFrame(lines, "byte_offset long, line string", verifySchema=False)
    located = rows.select(F.input_file_name().alias("file"), "byte_offset", "line")
    # Each file is a partition of its own, however small: a task takes several, so that many files don't mean as many tasks.
    files = lines.getNumPartitions()
    tasks = max(TASKS_PER_CORE * sc.defaultParallelism, files // FILES_PER_TASK)
    return located.coalesce(tasks) if tasks < files else located


def _checked_text(col: Column, what: str) -> Column:
    text = col.cast("string")
    return F.when(text.isNull(), F.raise_error(F.lit(f"null {what} cannot be written as text"))).otherwise(text)


def key_value_text(key: Column | str, value: Column | str) -> Column:
    """The ``key<TAB>value`` line for one row; a null key or value is an error."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(_checked_text(k, "key"), F.lit("\t"), _checked_text(v, "value"))


def write_key_value(df: DataFrame, key: Column | str, value: Column | str, path: str) -> None:
    """Write ``key<TAB>value`` lines to a new folder; fails if ``path`` exists."""
    df.select(key_value_text(key, value).alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, col: Column | str, path: str) -> None:
    """Write one column as bare lines to a new folder; fails if ``path`` exists."""
    c = F.col(col) if isinstance(col, str) else col
    df.select(_checked_text(c, "line").alias("value")).write.mode("errorifexists").text(path)


def write_partitioned_lines(
    df: DataFrame, partition_cols: Sequence[str], text: Column, path: str
) -> None:
    """Write ``text`` lines into one sub-folder per value of ``partition_cols``.

    ``df`` should already be ordered with ``partition_cols`` leading, so the
    writer needs no extra sort and each sub-folder's part files, taken in name
    order, keep the frame's order.
    """
    cols = [F.col(c) for c in partition_cols]
    (
        df.select(*cols, _checked_text(text, "line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy(*partition_cols)
        .text(path)
    )
