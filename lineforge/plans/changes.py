"""What replacing files changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.joins import bounded_broadcast
from lineforge.operators.text import weighted_lines
from lineforge.sources.landing import LINES_TABLES, LandingZone, is_hidden


def replacements(landings: DataFrame) -> DataFrame:
    """Landings that replace an earlier one of their path: dataset, path, file_id, previous_file_id."""
    versions = landings.where(~is_hidden("path")).dropDuplicates(["file_id"])
    earlier = F.lag("file_id").over(Window.partitionBy("path").orderBy("landed_at", "file_id"))
    found = versions.select("dataset", "path", "file_id", earlier.alias("previous_file_id"))
    return found.where(F.col("previous_file_id").isNotNull())


def replaced_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a replacing file has more or less often than the version before it.

    Columns: dataset, path, file_id, previous_file_id, line, before, after. Moved
    lines are no change; null lines equal each other.
    """
    zone = LandingZone(spark, tables_dir)
    replaced = replacements(zone.landings())
    # Each version is read once, as the later side of its own landing and the earlier side of the next one.
    later = replaced.select("dataset", "file_id", F.col("file_id").alias("landing"), F.lit(0).alias("old"), F.lit(1).alias("new"))
    earlier = replaced.select("dataset", F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("landing"), F.lit(1).alias("old"), F.lit(0).alias("new"))
    sides = bounded_broadcast(later.unionByName(earlier))
    changes = []
    for dataset in LINES_TABLES:
        own = sides.where(F.col("dataset") == dataset).drop("dataset")
        lines = weighted_lines(zone.lines(dataset).select("file_id", "offset", "line"), ["file_id", "offset"])
        counts = lines.join(own, "file_id").groupBy("landing", "line").agg(
            F.sum(F.col("weight") * F.col("old")).alias("before"), F.sum(F.col("weight") * F.col("new")).alias("after")
        )
        changes.append(counts.where("before != after"))
    changed = reduce(DataFrame.unionByName, changes).withColumnRenamed("landing", "file_id")
    return changed.join(bounded_broadcast(replaced), "file_id").select(
        "dataset", "path", "file_id", "previous_file_id", "line", "before", "after"
    )
