"""Strict ingestion of the scores and pairs folders, and their quarantine.

Each line is parsed once; valid lines form the typed table keyed by
``(file_id, offset)`` and malformed lines form the quarantine with one reason.
The two are complementary: every current line is in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.ingest import PARSED, parse_int_pairs, valid
from lineforge.operators.joins import has_at_most
from lineforge.plans.records import (
    pair_records,
    pair_rejects,
    score_records,
    score_rejects,
    valid_pairs,
    valid_scores,
)
from lineforge.sources.landing import LandingZone, current_files, folder_lines


def ingest_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed score table: file_id, offset, num, label."""
    return valid_scores(LandingZone(spark, tables_dir), "num", "label")


def ingest_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pair table: file_id, offset, k1, k2."""
    return valid_pairs(LandingZone(spark, tables_dir), "k1", "k2")


def derive_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pair lines kept as text with their parsed keys: file_id, offset, line, k1, k2."""
    lines = folder_lines(LandingZone(spark, tables_dir), "pairs", with_path=False)
    return valid(parse_int_pairs(lines)).select("file_id", "offset", "line", "k1", "k2")


def reject_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the scores folder: file_id, offset, line, reason."""
    return score_rejects(LandingZone(spark, tables_dir))


def reject_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the pairs folder: file_id, offset, line, field, reason."""
    return pair_rejects(LandingZone(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines and files per dataset and reason."""
    zone = LandingZone(spark, tables_dir)
    scores = score_rejects(zone).select(F.lit("scores").alias("dataset"), "file_id", "reason")
    pairs = pair_rejects(zone).select(F.lit("pairs").alias("dataset"), "file_id", "reason")
    per_file = scores.unionByName(pairs).groupBy("dataset", "reason", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("dataset", "reason").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("files")
    )


def export_ingested_scores(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the typed score table and its quarantine as new Parquet folders."""
    zone = LandingZone(spark, tables_dir)
    valid_scores(zone, "num", "label").write.mode("errorifexists").parquet(table_path)
    score_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)


def export_ingested_pairs(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the typed pair table and its quarantine as new Parquet folders."""
    zone = LandingZone(spark, tables_dir)
    valid_pairs(zone, "k1", "k2").write.mode("errorifexists").parquet(table_path)
    pair_rejects(zone).write.mode("errorifexists").parquet(quarantine_path)


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and quarantined lines of every current scores and pairs file.

    Columns: dataset, path, file_id, lines, rejected. Empty files report zeros,
    so a producer that sends only broken lines, or nothing, stands out.
    """
    zone = LandingZone(spark, tables_dir)
    per_dataset = []
    for dataset, records in (("scores", score_records), ("pairs", pair_records)):
        files = current_files(zone.landings(), dataset).select("dataset", "path", "file_id")
        parsed = records(zone).select("file_id", "offset", (~F.col(PARSED)).alias("bad")).dropDuplicates()
        sizes = parsed.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.col("bad").cast("long")).alias("rejected")
        )
        per_file = F.broadcast(sizes) if has_at_most(files) else sizes
        per_dataset.append(files.join(per_file, "file_id", "left"))
    rows = per_dataset[0].unionByName(per_dataset[1])
    return rows.select(
        "dataset",
        "path",
        "file_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
