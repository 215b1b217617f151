"""Command-line entry point for the batch jobs.

Run with ``spark-submit`` (or ``python -m lineforge`` for a local session)::

    spark-submit --py-files lineforge.zip lineforge/__main__.py word-count --tables /zone --out /out/wc
    python -m lineforge secondary-sort-files --input /raw/pairs --out /out/ss --quarantine /out/bad

Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit``; the jobs only take paths.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from lineforge.plans import files, ingest, sorting, wordcount
from lineforge.streaming import IncrementalIngest, WordCountMerge, WordCountStream, landing_log_stream


def _zone_jobs() -> dict[str, Callable[[SparkSession, argparse.Namespace], None]]:
    return {
        "word-count": lambda s, a: wordcount.export_word_count(s, a.tables, a.out),
        "word-frequency-rank": lambda s, a: wordcount.export_word_frequency_rank(s, a.tables, a.out),
        "sort-text-desc": lambda s, a: wordcount.export_sort_text_desc(s, a.tables, a.out),
        "sort-by-value": lambda s, a: sorting.export_sort_by_value(s, a.tables, a.out, a.quarantine, a.strict),
        "secondary-sort": lambda s, a: sorting.export_secondary_sort(s, a.tables, a.out, a.quarantine, a.strict),
        "sort-lines-numeric": lambda s, a: sorting.export_sort_lines_numeric(
            s, a.tables, a.out, a.quarantine, a.strict
        ),
        "secondary-sort-sharded": lambda s, a: sorting.export_secondary_sort_sharded(
            s, a.tables, a.out, a.quarantine, a.shards
        ),
        "sort-lines-numeric-sharded": lambda s, a: sorting.export_sort_lines_numeric_sharded(
            s, a.tables, a.out, a.quarantine, a.shards
        ),
        "ingest-scores": lambda s, a: ingest.export_ingested_scores(s, a.tables, a.out, a.quarantine),
        "ingest-pairs": lambda s, a: ingest.export_ingested_pairs(s, a.tables, a.out, a.quarantine),
    }


def _file_jobs() -> dict[str, Callable[[SparkSession, argparse.Namespace], None]]:
    return {
        "word-count-files": lambda s, a: files.word_count_files(s, a.input, a.out),
        "sort-by-value-files": lambda s, a: files.sort_by_value_files(s, a.input, a.out, a.quarantine),
        "secondary-sort-files": lambda s, a: files.secondary_sort_files(s, a.input, a.out, a.quarantine),
        "sort-lines-numeric-files": lambda s, a: files.sort_lines_numeric_files(s, a.input, a.out, a.quarantine),
        "secondary-sort-files-sharded": lambda s, a: files.secondary_sort_files_sharded(
            s, a.input, a.out, a.quarantine, a.shards
        ),
        "sort-lines-numeric-files-sharded": lambda s, a: files.sort_lines_numeric_files_sharded(
            s, a.input, a.out, a.quarantine, a.shards
        ),
    }


def _stream_jobs() -> dict[str, Callable[[argparse.Namespace], object]]:
    return {
        "ingest-scores-incremental": lambda a: IncrementalIngest(a.tables, a.store, "scores"),
        "ingest-pairs-incremental": lambda a: IncrementalIngest(a.tables, a.store, "pairs"),
        "word-count-merge": lambda a: WordCountMerge(a.tables, a.store),
        "word-count-stream": lambda a: WordCountStream(a.tables, a.store),
    }


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _stream_jobs()[args.job](args)
    landings = landing_log_stream(spark, args.landing_log, args.files_per_trigger)
    every = None if args.every == "available-now" else args.every
    query = job.start(landings, args.checkpoint, available_now=every is None, processing_time=every)
    query.awaitTermination()
    job.catch_up(spark)
    if args.compact:
        job.compact(spark)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="lineforge", description="Run a lineforge batch job.")
    jobs = top.add_subparsers(dest="job", required=True)
    for name in _zone_jobs():
        job = jobs.add_parser(name, help=f"{name} over a landing zone")
        job.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        job.add_argument("--out", required=True, help="new output folder")
        job.add_argument("--quarantine", help="new folder for malformed lines")
        job.add_argument("--strict", action="store_true", help="fail on any malformed line")
        job.add_argument("--shards", type=int, default=sorting.SHARDS, help="number of shards")
    for name in _file_jobs():
        job = jobs.add_parser(name, help=f"{name} from text files")
        job.add_argument("--input", required=True, help="text file or folder")
        job.add_argument("--out", required=True, help="new output folder")
        job.add_argument("--quarantine", help="new folder for malformed lines; without it they fail the run")
        job.add_argument("--shards", type=int, default=sorting.SHARDS, help="number of shards")
    for name in _stream_jobs():
        job = jobs.add_parser(name, help=f"{name}: keep a table current as files land")
        job.add_argument("--tables", required=True, help="folder holding the lines tables")
        job.add_argument("--landing-log", required=True, help="folder the landing log's Parquet files are added to")
        job.add_argument("--store", required=True, help="folder of the job's append-only store")
        job.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
        job.add_argument("--files-per-trigger", type=int, help="landing-log files per micro-batch")
        job.add_argument("--every", default="available-now", help="trigger interval, or available-now")
        job.add_argument("--compact", action="store_true", help="snapshot the table when the run ends")
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    needs_quarantine = {"sort-by-value", "secondary-sort", "sort-lines-numeric", "ingest-scores", "ingest-pairs"}
    needs_quarantine |= {name for name in _zone_jobs() if name.endswith("-sharded")}
    if args.job in needs_quarantine and not args.quarantine:
        parser().error(f"{args.job} needs --quarantine")
    # Batch jobs run without the web UI; stage times come from the event log.
    spark = SparkSession.builder.appName(f"lineforge {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.job in _stream_jobs():
        _run_stream(spark, args)
        return
    run = {**_zone_jobs(), **_file_jobs()}[args.job]
    run(spark, args)


if __name__ == "__main__":
    main()
