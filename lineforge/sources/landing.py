"""The landing zone: a log of file landings and the raw lines of landed files.

Files land in dataset folders (``corpus``, ``scores``, ``pairs``). The landing
log has one row per landing (``file_id``, ``dataset``, ``path``, ``landed_at``,
``modified_at``, ``codec``, ...); each lines table holds the lines of landed
files as ``(file_id, offset, line)``, offsets counting bytes.

Rules every reader applies:

* a file whose name (text after the last ``/``) starts with ``_`` or ``.`` is
  hidden and never read;
* a path can land repeatedly; its current landing has the greatest
  ``landed_at``, ties going to the greater ``file_id``; earlier landings are
  superseded;
* the log may repeat a landing row, and a lines table may repeat a line row;
  rows equal on ``file_id`` (respectively ``file_id, offset``) are copies.

The per-path catalog is an aggregation with map-side combining, never a
window, so a path with very many landings does not burden one task. Lines are
matched to current landings with a join whose landing side is broadcast only
after its size is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.joins import bounded_broadcast
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.text import once_each

# Dataset folder name and the table holding the lines of its files.
LINES_TABLES = {"corpus": "corpus_lines", "scores": "score_lines", "pairs": "pair_lines"}

LANDINGS_TABLE = "landed_files"

HIDDEN = "hidden"
SUPERSEDED = "superseded"


@dataclass(frozen=True)
class LandingZone:
    """The landing log and lines tables, stored as ``<root>/<table>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def landings(self) -> DataFrame:
        return self.table(LANDINGS_TABLE)

    def count_lines(self, dataset: str) -> int:
        """Rows in the lines table of ``dataset``, copies included; Parquet knows them without a scan."""
        return self.table(LINES_TABLES[dataset]).count()

    def lines(self, dataset: str) -> DataFrame:
        """The lines table of ``dataset``.

        If the table scans into fewer partitions than the cluster's parallelism,
        it is spread by ``(file_id, offset)`` and its repeated rows are dropped
        on that partitioning at once (no further shuffle). The de-duplication
        also keeps later line filters above the spread, so parsing runs in
        parallel instead of inside the narrow scan.
        """
        table, spread = self._spread(dataset)
        return spread or table

    def distinct_lines(self, dataset: str) -> DataFrame:
        """The lines table of ``dataset``, each ``(file_id, offset)`` once."""
        table, spread = self._spread(dataset)
        return spread or once_each(table, ["file_id", "offset"])

    def _spread(self, dataset: str) -> tuple[DataFrame, DataFrame | None]:
        """The lines table and, if its scan is narrow, the same spread and without copies."""
        if dataset not in LINES_TABLES:
            raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(LINES_TABLES)}")
        table = self.table(LINES_TABLES[dataset])
        spread = ensure_parallelism(table, "file_id", "offset")
        # Keyed on (file_id, offset) only, so ``line`` is an aggregate output and
        # filters on it cannot be pushed below the spread into the narrow scan.
        return table, None if spread is table else spread.dropDuplicates(["file_id", "offset"])


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of ``path``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_hidden(path: Column | str) -> Column:
    """True when the file name of ``path`` starts with ``_`` or ``.``."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


_CURRENT = "__current"


def current_files(landings: DataFrame, dataset: str | None = None) -> DataFrame:
    """One row per visible path: its current landing and number of versions.

    Columns: dataset, path, file_id, landed_at, modified_at, codec, versions.
    """
    visible = landings.where(~is_hidden("path"))
    if dataset is not None:
        visible = visible.where(F.col("dataset") == dataset)
    per_path = visible.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id", "dataset", "modified_at", "codec")).alias(_CURRENT),
        F.count_distinct("file_id").alias("versions"),
    )
    return per_path.select(
        F.col(f"{_CURRENT}.dataset").alias("dataset"),
        "path",
        F.col(f"{_CURRENT}.file_id").alias("file_id"),
        F.col(f"{_CURRENT}.landed_at").alias("landed_at"),
        F.col(f"{_CURRENT}.modified_at").alias("modified_at"),
        F.col(f"{_CURRENT}.codec").alias("codec"),
        F.col("versions").cast("long").alias("versions"),
    )


def skipped_landings(landings: DataFrame) -> DataFrame:
    """Every landing a folder reader skips, with ``why`` = hidden or superseded.

    Columns: dataset, path, file_id, landed_at, why.
    """
    distinct = landings.select("dataset", "path", "file_id", "landed_at").dropDuplicates(["file_id"])
    hidden = distinct.where(is_hidden("path")).withColumn("why", F.lit(HIDDEN))
    visible = distinct.where(~is_hidden("path"))
    current = visible.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("__current_id")
    )
    superseded = (
        visible.join(bounded_broadcast(current), "path")
        .where(F.col("file_id") != F.col("__current_id"))
        .drop("__current_id")
        .withColumn("why", F.lit(SUPERSEDED))
    )
    return hidden.unionByName(superseded).select("dataset", "path", "file_id", "landed_at", "why")


def current_lines(zone: LandingZone, dataset: str, with_path: bool = False) -> DataFrame:
    """Lines of the current, visible landings of ``dataset``, repeats not yet dropped.

    Columns: ``file_id, offset, line`` and, with ``with_path``, ``path`` first.
    """
    return _of_current_files(zone, dataset, zone.lines(dataset), with_path)


def folder_lines(zone: LandingZone, dataset: str, with_path: bool = True) -> DataFrame:
    """What a line reader over the dataset folder returns, each line once: [path,] file_id, offset, line."""
    return _of_current_files(zone, dataset, zone.distinct_lines(dataset), with_path)


def _of_current_files(zone: LandingZone, dataset: str, lines: DataFrame, with_path: bool) -> DataFrame:
    files = current_files(zone.landings(), dataset).select("file_id", "path")
    lines = lines.select("file_id", "offset", "line")
    if with_path:
        return lines.join(bounded_broadcast(files), "file_id").select("path", "file_id", "offset", "line")
    return lines.join(bounded_broadcast(files.select("file_id")), "file_id", "left_semi")
