"""Queries over the landing log itself and the files it makes current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.tokens import token_count
from lineforge.operators.joins import has_at_most
from lineforge.sources import landing
from lineforge.sources.landing import LandingZone


def current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visible path's current landing and its number of versions."""
    return landing.current_files(LandingZone(spark, tables_dir).landings())


def skipped_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings that folder readers skip, and why (hidden or superseded)."""
    return landing.skipped_landings(LandingZone(spark, tables_dir).landings())


def folder_lines(spark: SparkSession, tables_dir: str, dataset: str = "corpus") -> DataFrame:
    """Lines of one dataset folder as a line reader returns them: path, file_id, offset, line."""
    return landing.folder_lines(LandingZone(spark, tables_dir), dataset)


def token_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and tokens of every current corpus file, empty files included."""
    zone = LandingZone(spark, tables_dir)
    files = landing.current_files(zone.landings(), "corpus").select("path", "file_id")
    lines = landing.folder_lines(zone, "corpus", with_path=False)
    sizes = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(token_count("line")).alias("tokens"))
    # sizes has at most one row per current file, so the file count bounds it.
    per_file = F.broadcast(sizes) if has_at_most(files) else sizes
    joined = files.join(per_file, "file_id", "left")
    return joined.select(
        "path",
        "file_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
    )


# A landing counts as late when its file was modified more than this long before it landed.
LATE_AFTER_SECONDS = 24 * 3600


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: landings, late landings and the largest delay in seconds.

    Columns: dataset, landings (distinct file_id), late (landed more than a day
    after modification), max_delay_seconds (landed_at - modified_at, in whole seconds). Hidden
    and superseded landings are included: the report is about arrivals.
    """
    landings = LandingZone(spark, tables_dir).landings().select("dataset", "file_id", "landed_at", "modified_at")
    delay = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    per_landing = landings.dropDuplicates(["file_id"]).select("dataset", delay.alias("delay"))
    return per_landing.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS * 1_000_000, True)).alias("late"),
        F.floor(F.max("delay") / 1_000_000).alias("max_delay_seconds"),
    )
