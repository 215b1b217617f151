"""Incremental jobs driven by a stream of landings.

The input is a streaming DataFrame of landing-log rows (``file_id``,
``dataset``, ``path``, ``landed_at``, ...), for example
:func:`landing_log_stream` over a folder the landing process appends Parquet
files to. Each micro-batch is handled with batch DataFrame operations inside
``foreachBatch``; the lines of the newly landed files are read from the lines
table of the landing zone.

Exactly-once rests on two things. Structured Streaming's checkpoint records
which input files were consumed, so a restart resumes after the last finished
micro-batch. And each micro-batch only applies landings that no committed
attempt has applied yet (an anti-join against the store's landing log), so a
micro-batch that is replayed after a stop cannot apply a landing twice.

Lines may reach the lines table after their landing's log row. A landing that has
no lines yet is noted as waiting, and every later micro-batch, or
:meth:`catch_up` when no landing follows, takes its lines once they are there.
The lines of one landing must be appended in one write.

Which landing of a path is current is always decided by the greatest
``(landed_at, file_id)`` among the landings applied so far, so landings that
arrive late or out of order give the same final tables.

Jobs:

* :class:`IncrementalIngest` keeps the typed table of a scores or pairs folder:
  every landing's parsed lines are stored once, and the table view keeps the
  rows of each path's current landing (so a new landing replaces its path's
  rows); malformed lines go to a quarantine table with their reason.
* :class:`WordCountMerge` keeps word counts of the corpus folder: a landing adds
  its counts and takes back the counts of the landing it replaces.
* :class:`WordCountStream` keeps running word counts over every visible corpus
  landing, replaced ones included; nothing is taken back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lineforge.operators.grouping import count_by_key
from lineforge.operators.ingest import parse_int_pairs, parse_label_numbers, rejected, valid
from lineforge.operators.joins import bounded_broadcast
from lineforge.operators.scratch import materialize
from lineforge.operators.text import tokenize, words
from lineforge.sources.landing import LandingZone, is_hidden
from lineforge.streaming.store import TableStore, new_attempt

LANDING_LOG_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("dataset", StringType()),
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("codec", StringType()),
    ]
)

_APPLIED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

_ARRIVALS_SCHEMA = StructType([*_APPLIED_SCHEMA.fields, StructField("arrived", BooleanType())])

_QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
        StructField("field", StringType()),
        StructField("reason", StringType()),
    ]
)

_DELTA_SCHEMA = StructType([StructField("word", StringType()), StructField("delta", LongType())])

_ROW_SCHEMAS = {
    "scores": StructType(
        [
            StructField("file_id", LongType()),
            StructField("offset", LongType()),
            StructField("num", LongType()),
            StructField("label", StringType()),
        ]
    ),
    "pairs": StructType(
        [
            StructField("file_id", LongType()),
            StructField("offset", LongType()),
            StructField("k1", IntegerType()),
            StructField("k2", IntegerType()),
        ]
    ),
}


# Most landing ids per micro-batch that are pushed to the lines scan as a filter.
FILTER_IDS = 10_000


def landing_log_stream(spark: SparkSession, log_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landing rows from Parquet files added to ``log_dir``."""
    reader = spark.readStream.schema(LANDING_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(log_dir)


def _current_per_path(applied: DataFrame) -> DataFrame:
    """file_id and path of each path's greatest (landed_at, file_id) landing."""
    best = F.max(F.struct("landed_at", "file_id")).alias("__best")
    return applied.groupBy("path").agg(best).select(F.col("__best.file_id").alias("file_id"), "path")


def _ids(fresh: DataFrame, waiting: DataFrame) -> DataFrame:
    return fresh.select("file_id").unionByName(waiting.select("file_id"))


@dataclass
class _LandingJob:
    """Shared plumbing: a landing zone, one dataset, and a store."""

    zone_root: str
    store_root: str
    dataset: str
    tables: dict[str, StructType] = field(default_factory=dict)

    def store(self) -> TableStore:
        return TableStore(self.store_root, {"applied": _APPLIED_SCHEMA, "arrivals": _ARRIVALS_SCHEMA, **self.tables})

    def fresh_landings(self, batch: DataFrame) -> DataFrame:
        """Visible landings of the dataset in ``batch`` that were never applied."""
        spark = batch.sparkSession
        applied = self.store().read(spark, "applied").select("file_id")
        return (
            batch.where((F.col("dataset") == self.dataset) & ~is_hidden("path"))
            .select("file_id", "path", "landed_at", "size_bytes")
            .dropDuplicates(["file_id"])
            .join(applied, "file_id", "left_anti")
        )

    def waiting_landings(self, spark: SparkSession) -> DataFrame:
        """Applied landings whose lines were not there yet."""
        arrivals = self.store().read(spark, "arrivals").groupBy("file_id", "path", "landed_at")
        return arrivals.agg(F.max("arrived").alias("arrived")).where(~F.col("arrived")).drop("arrived")

    def arrivals(self, lines: DataFrame, fresh: DataFrame, waiting: DataFrame) -> DataFrame:
        """What changes about waiting: fresh landings without lines, and waiting ones that have some now."""
        expected = fresh.where(F.coalesce("size_bytes", F.lit(1)) > 0).drop("size_bytes")
        landings = expected.withColumn("waited", F.lit(False)).unionByName(waiting.withColumn("waited", F.lit(True)))
        present = self.lines_of(lines.select("file_id"), landings).withColumn("arrived", F.lit(True))
        known = landings.join(present, "file_id", "left").withColumn("arrived", F.coalesce("arrived", F.lit(False)))
        return known.where(F.col("waited") == F.col("arrived"))

    def lines_of(self, lines: DataFrame, file_ids: DataFrame) -> DataFrame:
        """Distinct rows of ``lines`` that belong to the given landings.

        A micro-batch usually brings few landings; up to ``FILTER_IDS`` of them
        are passed as an ``IN`` filter, which reaches the Parquet scan and skips
        row groups of other files. More ids are matched with a semi-join.
        """
        ids = [r.file_id for r in file_ids.select("file_id").distinct().limit(FILTER_IDS + 1).collect()]
        if len(ids) <= FILTER_IDS:
            return lines.where(F.col("file_id").isin(ids)).dropDuplicates()
        return lines.join(bounded_broadcast(file_ids.select("file_id")), "file_id", "left_semi").dropDuplicates()

    def apply(self, lines: DataFrame, fresh: DataFrame, waiting: DataFrame, batch_id: int, attempt: str) -> None:
        raise NotImplementedError

    def catch_up(self, spark: SparkSession) -> None:
        """Take lines that came after their landing, without a new landing."""
        self.handle(spark.createDataFrame([], LANDING_LOG_SCHEMA))

    def handle(self, batch: DataFrame, stream_batch: int = 0) -> None:
        """Apply one micro-batch; the store numbers it, whatever number the stream gives it."""
        spark = batch.sparkSession
        store = self.store()
        store.create(spark)
        batch_id = store.next_batch(spark)
        attempt = new_attempt()
        # Written, not cached: a cache keeps every planned partition of a small result, and each write of it as many files.
        fresh = materialize(self.fresh_landings(batch), "fresh-landings")
        waiting = self.waiting_landings(spark)
        # Listed once, so that every step of this batch sees the same files.
        lines = LandingZone(spark, self.zone_root).lines(self.dataset).select("file_id", "offset", "line")
        self.apply(lines, fresh, waiting, batch_id, attempt)
        store.append("arrivals", self.arrivals(lines, fresh, waiting), batch_id, attempt)
        store.append("applied", fresh, batch_id, attempt)
        store.commit(spark, batch_id, attempt)

    def start(
        self,
        landings: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over ``landings``; the caller awaits or stops it."""
        self.store().create(landings.sparkSession)
        writer = landings.writeStream.foreachBatch(self.handle).option("checkpointLocation", checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


@dataclass
class IncrementalIngest(_LandingJob):
    """Typed table and quarantine of a scores or pairs folder, kept current."""

    def __post_init__(self) -> None:
        if self.dataset not in _ROW_SCHEMAS:
            raise ValueError(f"incremental ingestion handles {sorted(_ROW_SCHEMAS)}, not {self.dataset!r}")
        self.tables = {"rows": _ROW_SCHEMAS[self.dataset], "quarantine": _QUARANTINE_SCHEMA}

    def apply(self, lines: DataFrame, fresh: DataFrame, waiting: DataFrame, batch_id: int, attempt: str) -> None:
        lines = self.lines_of(lines, _ids(fresh, waiting))
        if self.dataset == "scores":
            parsed = parse_label_numbers(lines).withColumn("field", F.lit(None).cast("string"))
        else:
            parsed = parse_int_pairs(lines)
        parsed = materialize(parsed, "parsed-lines")
        store = self.store()
        store.append("rows", valid(parsed), batch_id, attempt)
        store.append("quarantine", rejected(parsed), batch_id, attempt)

    def _current(self, spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
        store = self.store()
        current = _current_per_path(store.read(spark, "applied", up_to)).select("file_id")
        return store.read(spark, table, up_to).join(bounded_broadcast(current), "file_id", "left_semi")

    def table(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """The typed rows of each path's current landing."""
        return self._current(spark, "rows", up_to)

    def quarantine(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """Malformed lines of each path's current landing, with their reason."""
        return self._current(spark, "quarantine", up_to)

    def compact(self, spark: SparkSession) -> None:
        """Snapshot the current rows and quarantine, so superseded rows are no longer read."""
        store = self.store()
        latest = store.latest_batch(spark)
        if latest is None:
            return
        store.write_snapshot(spark, "rows", self.table(spark, latest), latest)
        store.write_snapshot(spark, "quarantine", self.quarantine(spark, latest), latest)


def _counts_of(lines: DataFrame) -> DataFrame:
    """file_id, word, cnt for distinct lines."""
    tokens = tokenize(lines, "line", keep=["file_id"])
    return tokens.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("cnt"))


@dataclass
class WordCountStream(_LandingJob):
    """Running word counts of every visible corpus landing, each counted once."""

    dataset: str = "corpus"

    def __post_init__(self) -> None:
        self.tables = {"deltas": _DELTA_SCHEMA}

    def apply(self, lines: DataFrame, fresh: DataFrame, waiting: DataFrame, batch_id: int, attempt: str) -> None:
        # Nothing is taken back per file here, so words are counted at once over all new files.
        found = words(self.lines_of(lines, _ids(fresh, waiting)), "line")
        deltas = count_by_key(found, "word", "delta")
        self.store().append("deltas", deltas, batch_id, attempt)

    def table(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """word, cnt over all landings applied so far (or up to batch ``up_to``)."""
        deltas = self.store().read(spark, "deltas", up_to)
        return deltas.groupBy("word").agg(F.sum("delta").cast("long").alias("cnt")).where(F.col("cnt") > 0)

    def compact(self, spark: SparkSession) -> None:
        """Fold all deltas so far into one snapshot row per word."""
        store = self.store()
        latest = store.latest_batch(spark)
        if latest is None:
            return
        folded = self.table(spark, latest).select("word", F.col("cnt").alias("delta"))
        store.write_snapshot(spark, "deltas", folded, latest)


@dataclass
class WordCountMerge(WordCountStream):
    """Word counts of the corpus folder's current files, merged landing by landing."""

    def apply(self, lines: DataFrame, fresh: DataFrame, waiting: DataFrame, batch_id: int, attempt: str) -> None:
        store = self.store()
        applied = store.read(lines.sparkSession, "applied").select("file_id", "path", "landed_at")
        fresh = fresh.select("file_id", "path", "landed_at")
        before = _current_per_path(applied).withColumnRenamed("file_id", "before")
        touched = fresh.unionByName(waiting).select("path").distinct()
        candidates = applied.join(touched, "path", "left_semi").unionByName(fresh)
        after = _current_per_path(candidates).withColumnRenamed("file_id", "after")
        # A waiting landing has added nothing yet: its words are never taken back, and added when it is still current.
        uncounted = waiting.select("file_id")
        changes = after.join(before, "path", "left")
        replaced = F.col("before").isNull() | (F.col("before") != F.col("after"))
        added = changes.where(replaced).select(F.col("after").alias("file_id")).unionByName(
            changes.where(~replaced).select(F.col("after").alias("file_id")).join(uncounted, "file_id", "left_semi")
        )
        removed = changes.where(replaced & F.col("before").isNotNull()).select(F.col("before").alias("file_id"))
        signs = added.withColumn("sign", F.lit(1)).unionByName(
            removed.join(uncounted, "file_id", "left_anti").withColumn("sign", F.lit(-1))
        )
        signs = materialize(signs, "signs")
        counts = _counts_of(self.lines_of(lines, signs))
        deltas = (
            counts.join(bounded_broadcast(signs), "file_id")
            .groupBy("word")
            .agg(F.sum(F.col("cnt") * F.col("sign")).cast("long").alias("delta"))
            .where(F.col("delta") != 0)
        )
        store.append("deltas", deltas, batch_id, attempt)
