"""An append-only table store with commit records, for incremental jobs.

A store is a folder of Parquet tables. Writes only ever add files: every row
written by one micro-batch attempt carries that attempt's id, and the attempt
becomes visible by appending a row to the ``commits`` table last. Readers see
only rows of committed attempts. An attempt that dies before its commit record
leaves files nobody reads; a replayed micro-batch writes under a new attempt
id. Nothing is ever deleted or overwritten, so a stop at any moment leaves the
store consistent.

Compaction is append-only too: a snapshot of a table as of committed batch
``N`` is written under a new attempt and then recorded in ``snapshots``. From
then on readers take the latest recorded snapshot plus the rows of batches
after ``N``; the older files are no longer read and can be removed by the
storage's own retention.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lineforge.operators.joins import bounded_broadcast

BATCH = "batch_id"
ATTEMPT = "attempt"

_COMMITS = "commits"
_COMMIT_SCHEMA = StructType([StructField(BATCH, LongType(), False), StructField(ATTEMPT, StringType(), False)])
_SNAPSHOTS = "snapshots"
_SNAPSHOT_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField(BATCH, LongType(), False),
        StructField(ATTEMPT, StringType(), False),
    ]
)
_SNAPSHOT_SUFFIX = "__snapshot"


def new_attempt() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class TableStore:
    """Append-only tables under ``root``; ``schemas`` maps table name to schema."""

    root: str
    schemas: dict[str, StructType]

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _stored_schema(self, table: str) -> StructType:
        if table == _COMMITS:
            return _COMMIT_SCHEMA
        if table == _SNAPSHOTS:
            return _SNAPSHOT_SCHEMA
        base = self.schemas[table.removesuffix(_SNAPSHOT_SUFFIX)]
        return StructType([*base.fields, StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())])

    def create(self, spark: SparkSession) -> None:
        """Create any missing table as an empty Parquet folder; existing ones are kept."""
        snapshots = [f"{t}{_SNAPSHOT_SUFFIX}" for t in self.schemas]
        for table in [*self.schemas, *snapshots, _COMMITS, _SNAPSHOTS]:
            spark.createDataFrame([], self._stored_schema(table)).write.mode("ignore").parquet(self.path(table))

    def committed_attempts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(self.path(_COMMITS)).select(ATTEMPT).distinct()

    def latest_batch(self, spark: SparkSession) -> int | None:
        """The greatest committed batch id, or None for an empty store."""
        row = spark.read.schema(_COMMIT_SCHEMA).parquet(self.path(_COMMITS)).agg(F.max(BATCH)).first()
        return None if row is None else row[0]

    def next_batch(self, spark: SparkSession) -> int:
        """Number of the next commit. The store counts by itself: a stream's numbers restart with its checkpoint."""
        latest = self.latest_batch(spark)
        return 0 if latest is None else latest + 1

    def _snapshot(self, spark: SparkSession, table: str, up_to: int | None) -> tuple[int, str] | None:
        records = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(self.path(_SNAPSHOTS)).where(F.col("table") == table)
        if up_to is not None:
            records = records.where(F.col(BATCH) <= up_to)
        best = records.orderBy(F.col(BATCH).desc(), F.col(ATTEMPT).desc()).limit(1).collect()
        return (best[0][BATCH], best[0][ATTEMPT]) if best else None

    def read(self, spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
        """Rows of ``table`` from committed attempts (of batches up to ``up_to``).

        Uses the latest snapshot within ``up_to`` plus the rows of later batches.
        The result has the table's own columns only.
        """
        rows = spark.read.schema(self._stored_schema(table)).parquet(self.path(table))
        if up_to is not None:
            rows = rows.where(F.col(BATCH) <= up_to)
        snapshot = self._snapshot(spark, table, up_to)
        if snapshot is not None:
            rows = rows.where(F.col(BATCH) > snapshot[0])
        committed = bounded_broadcast(self.committed_attempts(spark))
        current = rows.join(committed, ATTEMPT, "left_semi").drop(BATCH, ATTEMPT)
        if snapshot is None:
            return current
        stored = spark.read.schema(self._stored_schema(table)).parquet(self.path(table + _SNAPSHOT_SUFFIX))
        base = stored.where((F.col(BATCH) == snapshot[0]) & (F.col(ATTEMPT) == snapshot[1])).drop(BATCH, ATTEMPT)
        return base.unionByName(current)

    def write_snapshot(self, spark: SparkSession, table: str, df: DataFrame, batch_id: int) -> None:
        """Record ``df`` as the content of ``table`` as of committed batch ``batch_id``."""
        attempt = new_attempt()
        self.append(table + _SNAPSHOT_SUFFIX, df, batch_id, attempt)
        record = spark.createDataFrame([(table, int(batch_id), attempt)], _SNAPSHOT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.path(_SNAPSHOTS))

    def append(self, table: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        names = [f.name for f in self.schemas[table.removesuffix(_SNAPSHOT_SUFFIX)].fields]
        tagged = df.select(*names).withColumns({BATCH: F.lit(batch_id).cast("long"), ATTEMPT: F.lit(attempt)})
        tagged.write.mode("append").parquet(self.path(table))

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        record = spark.createDataFrame([(int(batch_id), attempt)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.path(_COMMITS))
