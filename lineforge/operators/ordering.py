"""Distributed total orders and the positions they give rows.

A sort is described by a list of :class:`SortKey` (column name and direction).
Strings compare by unsigned UTF-8 bytes (Spark's default binary collation), so
``"a"`` sorts after ``"Z"`` and a string after its own prefix.

``ordered`` sorts with one range exchange. When duplicate input rows must be
dropped, the de-duplication runs after the range exchange: rows equal on the
sort keys land in the same range partition, so no second shuffle is needed.
Putting unique columns (such as a line's file and offset) last in the keys
lets the range boundaries split even a single hot value across tasks.

``with_position`` records the order as data: a 1-based ``pos`` column. The
sorted rows are tagged with their partition index and a per-partition row
number, written once to the checkpoint folder, and the partition sizes (one row
per partition) are prefix-summed into offsets. No window without a partition
key and no single-task step is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.joins import has_at_most
from lineforge.operators.partitioning import own_partitions, partitions_for, planned_partitions
from lineforge.operators.scratch import materialize

_PART = "__part"
_ROW = "__row"
_START = "__start"
_RUN = "__run"


@dataclass(frozen=True)
class SortKey:
    """One sort column: ``name`` and whether it sorts descending."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        col = F.col(self.name)
        return col.desc() if self.descending else col.asc()


def asc(name: str) -> SortKey:
    return SortKey(name, False)


def desc(name: str) -> SortKey:
    return SortKey(name, True)


def _columns(keys: Sequence[SortKey]) -> list[Column]:
    return [k.column() for k in keys]


# Part files are numbered with five digits, so up to here their name order is the sort order.
MAX_PARTS = 100_000


def _range_partitioned(df: DataFrame, cols: list[Column], rows: int = 0) -> DataFrame:
    """``df`` range-partitioned on ``cols``, into as many partitions as ``rows`` need and at most ``MAX_PARTS``."""
    own, planned = own_partitions(df.sparkSession, rows), planned_partitions(df.sparkSession)
    parts = min(own or planned, MAX_PARTS)
    return df.repartitionByRange(parts, *cols) if own or parts < planned else df.repartitionByRange(*cols)


def ordered(
    df: DataFrame,
    keys: Sequence[SortKey],
    distinct_on: Sequence[str] | None = None,
    stage_input: bool = False,
) -> DataFrame:
    """``df`` in the total order ``keys``, dropping repeats of ``distinct_on``.

    ``distinct_on`` names columns on which equal rows are copies of one
    another (for example a line's file and offset). The repeats are dropped
    inside the range partitions the sort creates, so the whole operator is a
    single shuffle.

    A range exchange evaluates its input twice: once to sample the key
    boundaries and once to shuffle. With ``stage_input`` the input is first
    written once under the checkpoint folder, so an expensive input (scanning
    and parsing text) is computed only once. Its rows are then known, and many
    of them get more partitions than the session plans.
    """
    rows = 0
    if stage_input:
        df = materialize(df, "sort-input")
        rows = df.count()
    cols = _columns(keys)
    spread = _range_partitioned(df, cols, rows)
    if distinct_on:
        spread = spread.dropDuplicates(list(dict.fromkeys([k.name for k in keys] + list(distinct_on))))
    return spread.sortWithinPartitions(*cols)


def with_position(
    df: DataFrame,
    keys: Sequence[SortKey],
    *,
    distinct_on: Sequence[str] | None = None,
    within: Sequence[str] | None = None,
    name: str = "pos",
    stage_input: bool = False,
) -> DataFrame:
    """Rows of ``df`` with ``name`` = 1-based position in the order ``keys``.

    With ``within``, positions restart at 1 for each value of those columns;
    they must lead ``keys`` so that each group is contiguous. The returned
    frame reads the materialised sorted rows; its own row order is unspecified,
    the position column carries the order.
    """
    sorted_df = ordered(df, keys, distinct_on, stage_input)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    )
    stored = materialize(tagged, "sorted")
    # Rows of one partition and group are numbered without gaps, so their first number and the rows before them suffice.
    group = list(within or [])
    runs = stored.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("count"), F.min(_ROW).alias("first"))
    before = F.sum("count").over(Window.partitionBy(*group).orderBy(_PART)) - F.col("count")
    renamed = [f"__of_{c}" for c in (_PART, *group)]
    starts = runs.select(*[F.col(c).alias(r) for c, r in zip((_PART, *group), renamed, strict=True)], (before - F.col("first") + 1).alias(_START))
    if group:
        starts = materialize(starts, "positions")
        if not has_at_most(starts):
            return _numbered(stored, starts, [_PART, *group], renamed, name)
    starts = F.broadcast(starts)
    # Null-safe, so that rows whose group value is null keep their positions too.
    same = stored[_PART] == starts[renamed[0]]
    for column, other in zip(group, renamed[1:], strict=True):
        same &= stored[column].eqNullSafe(starts[other])
    placed = stored.join(starts, same)
    return placed.withColumn(name, (F.col(_ROW) + F.col(_START)).cast("long")).drop(_PART, _ROW, _START, *renamed)


def _numbered(stored: DataFrame, starts: DataFrame, columns: list[str], renamed: list[str], name: str) -> DataFrame:
    """Positions from more ``starts`` than may be broadcast: both sides are dealt over as many partitions as the rows need."""
    parts = partitions_for(stored.sparkSession, stored.count())
    # A struct is equal to another that has nulls in the same places.
    rows = stored.withColumn(_RUN, F.struct(*columns)).repartition(parts, _RUN)
    run = F.struct(*[F.col(r).alias(c) for c, r in zip(columns, renamed, strict=True)])
    placed = rows.join(starts.select(run.alias(_RUN), _START).repartition(parts, _RUN), _RUN)
    return placed.withColumn(name, (F.col(_ROW) + F.col(_START)).cast("long")).drop(_PART, _ROW, _START, _RUN)
