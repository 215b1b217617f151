"""Landing rules, exports, strict runs and incremental jobs on a small made-up zone."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lineforge.operators.ingest import MalformedLineError
from lineforge.plans import grouping, ingest, landing, sorting, wordcount
from lineforge.sources.textfiles import read_lines
from lineforge.streaming import IncrementalIngest, WordCountMerge, WordCountStream, landing_log_stream
from tests.zone import CORPUS, write_zone


@pytest.fixture(scope="module")
def zone(tmp_path_factory) -> str:
    return write_zone(tmp_path_factory.mktemp("zone"))


@pytest.fixture()
def many_files(spark):
    """Keep one output file per sort partition, so name order is exercised."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _part_lines(folder: Path) -> list[str]:
    """Lines of a text output folder, part files taken in name order."""
    out: list[str] = []
    for part in sorted(folder.glob("part-*")):
        text = part.read_text(encoding="utf-8")
        out.extend(text.split("\n")[:-1] if text else [])
    return out


def test_current_files(spark, zone):
    rows = {r.path: (r.file_id, r.versions) for r in landing.current_files(spark, zone).collect()}
    assert rows == {
        "/landing/corpus/a.txt": (3, 2),
        "/landing/corpus/b.txt": (2, 1),
        "/landing/corpus/empty.txt": (5, 1),
        "/landing/scores/s1.txt": (10, 1),
        "/landing/scores/s2.txt": (13, 2),
        "/landing/pairs/p1.txt": (22, 2),
        "/landing/pairs/p2.txt": (21, 1),
    }


def test_skipped_landings(spark, zone):
    rows = {r.file_id: r.why for r in landing.skipped_landings(spark, zone).collect()}
    assert rows == {1: "superseded", 4: "hidden", 11: "hidden", 12: "superseded", 20: "superseded"}


def test_token_count_by_file(spark, zone):
    rows = {r.path: (r.lines, r.tokens) for r in landing.token_count_by_file(spark, zone).collect()}
    assert rows == {
        "/landing/corpus/a.txt": (2, 8),
        "/landing/corpus/b.txt": (5, 8),
        "/landing/corpus/empty.txt": (0, 0),
    }


def _expected_word_counts() -> dict[str, int]:
    counts: dict[str, int] = {}
    for file_id in (2, 3):
        for line in CORPUS[file_id]:
            for word in (line or "").replace("\t", " ").replace("\f", " ").split(" "):
                if word:
                    counts[word] = counts.get(word, 0) + 1
    return counts


def test_word_count_order_and_counts(spark, zone):
    rows = sorted(wordcount.word_count(spark, zone).collect(), key=lambda r: r.pos)
    expected = _expected_word_counts()
    assert {r.word: r.cnt for r in rows} == expected
    assert [r.word for r in rows] == sorted(expected, key=lambda w: w.encode("utf-8"), reverse=True)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))


def test_export_leaves_no_output_if_the_quarantine_exists(spark, zone, scratch):
    (scratch / "quarantine").mkdir()
    with pytest.raises(AnalysisException):
        sorting.export_secondary_sort(spark, zone, str(scratch / "out"), str(scratch / "quarantine"))
    assert not (scratch / "out").exists()


def test_word_count_export_round_trip(spark, zone, scratch, many_files):
    out = scratch / "word_count"
    wordcount.export_word_count(spark, zone, str(out))
    expected = sorted(_expected_word_counts().items(), key=lambda kv: kv[0].encode("utf-8"), reverse=True)
    assert _part_lines(out) == [f"{w}\t{c}" for w, c in expected]
    assert len(list(out.glob("part-*"))) > 1
    with pytest.raises(Exception, match="already exists"):
        wordcount.export_word_count(spark, zone, str(out))


def test_sort_by_value_and_quarantine(spark, zone, scratch, many_files):
    rows = sorted(sorting.sort_by_value(spark, zone).collect(), key=lambda r: r.pos)
    expected = [
        "9223372036854775807\tmax",
        "100\tbob",
        "100\tbob",
        "9\tamy",
        "9\tdee",
        "7\teve",
        "5\t",
        "-3\tcy",
        "-9223372036854775808\tzed",
    ]
    assert [f"{r.num}\t{r.label}" for r in rows] == expected
    out, quarantine = scratch / "by_value", scratch / "quarantine"
    sorting.export_sort_by_value(spark, zone, str(out), str(quarantine))
    assert _part_lines(out) == expected
    rejects = {(r.file_id, r.reason) for r in spark.read.parquet(str(quarantine)).collect()}
    assert rejects == {(10, "missing_field"), (13, "out_of_range"), (13, "null_line")}


def test_reject_summary_adds_up(spark, zone):
    summary = {(r.dataset, r.reason): (r.lines, r.files) for r in ingest.reject_summary(spark, zone).collect()}
    assert summary == {
        ("scores", "missing_field"): (1, 1),
        ("scores", "out_of_range"): (1, 1),
        ("scores", "null_line"): (1, 1),
        ("pairs", "missing_field"): (1, 1),
        ("pairs", "not_integer"): (2, 2),
    }
    assert ingest.reject_pair_lines(spark, zone).count() == 3


def test_pair_jobs(spark, zone, scratch, many_files):
    rows = sorted(sorting.secondary_sort(spark, zone).collect(), key=lambda r: r.pos)
    got = [(r.k1, r.k2) for r in rows]
    assert got == [
        (-2147483648, -2147483648),
        (-1, 0),
        (1, 20),
        (1, 3),
        (1, 3),
        (2, 7),
        (2, 1),
        (10, 5),
        (16909321, 4),
        (2147483647, 0),
    ]
    counts = {r.k1: r.lines for r in grouping.count_by_k1(spark, zone).collect()}
    assert sum(counts.values()) == len(got) and counts[1] == 3
    flat = grouping.flatten_groups(spark, zone).collect()
    ordered_flat = [(int(r.k1), r.value) for r in sorted(flat, key=lambda r: (int(r.k1), r.idx))]
    assert ordered_flat == got
    lines_out = scratch / "numeric"
    sorting.export_sort_lines_numeric(spark, zone, str(lines_out), str(scratch / "q"))
    assert _part_lines(lines_out) == [
        "-2147483648 -2147483648",
        "-1 0",
        "1 3",
        "1 3",
        "1 20",
        "2 1",
        "02 +7 x",
        "10 5",
        "16909321 4",
        "2147483647 0",
    ]


@pytest.mark.parametrize("n", [4, 127])
def test_sharded_export(spark, zone, scratch, many_files, n):
    out = scratch / f"sharded{n}"
    sorting.export_secondary_sort_sharded(spark, zone, str(out), str(scratch / f"q{n}"), n=n)
    buckets = {int(d.name.split("=")[1]): _part_lines(d) for d in sorted(out.glob("bucket=*"))}
    expected_rows = sorted(sorting.secondary_sort_sharded(spark, zone, n=n).collect(), key=lambda r: (r.bucket, r.pos))
    expected: dict[int, list[str]] = {}
    for r in expected_rows:
        expected.setdefault(r.bucket, []).append(f"{r.k1}\t{r.k2}")
    assert buckets == expected
    seen: dict[str, int] = {}
    for bucket, lines in buckets.items():
        for line in lines:
            assert seen.setdefault(line.split("\t")[0], bucket) == bucket
    if n == 127:
        assert set(buckets) == {0, 126} or 0 in buckets


def test_strict_run_names_a_malformed_line(spark, zone):
    with pytest.raises(MalformedLineError, match=r"file_id=\d+, offset=\d+"):
        sorting.secondary_sort_strict(spark, zone)
    with pytest.raises(MalformedLineError):
        sorting.sort_by_value_strict(spark, zone)


def test_read_lines_skips_hidden_files(spark, scratch):
    folder = scratch / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\n\nz\r\n", encoding="utf-8")
    (folder / "_partial.txt").write_text("hidden\n", encoding="utf-8")
    (folder / ".swap").write_text("hidden\n", encoding="utf-8")
    assert sorted(r.value for r in read_lines(spark, str(folder)).collect()) == ["", "x y", "z"]


def _write_log_chunks(spark, zone: str, log_dir: Path, order: list[list[int]]) -> None:
    landings = spark.read.parquet(f"{zone}/landed_files.parquet")
    for ids in order:
        landings.where(landings.file_id.isin(ids)).coalesce(1).write.mode("append").parquet(str(log_dir))


def _run(spark, job, log_dir: Path, checkpoint: Path) -> None:
    query = job.start(landing_log_stream(spark, str(log_dir), files_per_trigger=1), str(checkpoint))
    query.awaitTermination()
    assert query.exception() is None


def test_incremental_ingest_survives_restart_and_disorder(spark, zone, scratch):
    log_dir, checkpoint = scratch / "log", scratch / "checkpoint"
    job = IncrementalIngest(zone, str(scratch / "store"), "pairs")
    # The replacement of p1 (22) arrives before the landing it replaces (20).
    _write_log_chunks(spark, zone, log_dir, [[21, 22]])
    _run(spark, job, log_dir, checkpoint)
    _write_log_chunks(spark, zone, log_dir, [[20], [21]])
    _run(spark, job, log_dir, checkpoint)
    got = sorted(tuple(r) for r in job.table(spark).collect())
    expected = sorted(tuple(r) for r in ingest.ingest_pair_lines(spark, zone).collect())
    assert got == expected
    quarantine = sorted((r.file_id, r.reason) for r in job.quarantine(spark).collect())
    assert quarantine == sorted((r.file_id, r.reason) for r in ingest.reject_pair_lines(spark, zone).collect())


def test_replayed_micro_batch_is_applied_once(spark, zone, scratch):
    job = WordCountStream(zone, str(scratch / "store"))
    job.store().create(spark)
    batch = spark.read.parquet(f"{zone}/landed_files.parquet")
    job.handle(batch, 0)
    job.handle(batch, 0)
    got = {r.word: r.cnt for r in job.table(spark).collect()}
    expected_files = [1, 2, 3]
    expected: dict[str, int] = {}
    for file_id in expected_files:
        for line in CORPUS[file_id]:
            for word in (line or "").replace("\t", " ").replace("\f", " ").split(" "):
                if word:
                    expected[word] = expected.get(word, 0) + 1
    assert got == expected


def test_word_count_merge_takes_back_replaced_versions(spark, zone, scratch):
    log_dir, checkpoint = scratch / "log", scratch / "checkpoint"
    job = WordCountMerge(zone, str(scratch / "store"))
    _write_log_chunks(spark, zone, log_dir, [[1], [2], [3, 4], [5]])
    _run(spark, job, log_dir, checkpoint)
    assert {r.word: r.cnt for r in job.table(spark).collect()} == _expected_word_counts()


def test_compaction_keeps_results(spark, zone, scratch):
    log_dir, checkpoint = scratch / "log", scratch / "checkpoint"
    ingest_job = IncrementalIngest(zone, str(scratch / "pairs_store"), "pairs")
    merge_job = WordCountMerge(zone, str(scratch / "merge_store"))
    merge_log, merge_checkpoint = scratch / "merge_log", scratch / "merge_checkpoint"
    _write_log_chunks(spark, zone, log_dir, [[20, 21]])
    _run(spark, ingest_job, log_dir, checkpoint)
    _write_log_chunks(spark, zone, merge_log, [[1, 2]])
    _run(spark, merge_job, merge_log, merge_checkpoint)
    ingest_job.compact(spark)
    merge_job.compact(spark)
    # Later landings replace a compacted path (p1 by 22, a.txt by 3).
    _write_log_chunks(spark, zone, log_dir, [[22]])
    _run(spark, ingest_job, log_dir, checkpoint)
    _write_log_chunks(spark, zone, merge_log, [[3, 4, 5]])
    _run(spark, merge_job, merge_log, merge_checkpoint)
    got = sorted(tuple(r) for r in ingest_job.table(spark).collect())
    assert got == sorted(tuple(r) for r in ingest.ingest_pair_lines(spark, zone).collect())
    assert {r.word: r.cnt for r in merge_job.table(spark).collect()} == _expected_word_counts()
    ingest_job.compact(spark)
    assert sorted(tuple(r) for r in ingest_job.table(spark).collect()) == got


@pytest.mark.parametrize("dataset", ["scores", "pairs"])
def test_folder_lines_of_other_folders(spark, zone, dataset):
    lines = landing.folder_lines(spark, zone, dataset)
    if dataset == "scores":
        parts = ingest.ingest_score_lines(spark, zone).count() + ingest.reject_score_lines(spark, zone).count()
    else:
        parts = ingest.ingest_pair_lines(spark, zone).count() + ingest.reject_pair_lines(spark, zone).count()
    assert lines.count() == parts
    assert lines.select("file_id", "offset").distinct().count() == parts


@pytest.mark.parametrize("n", [3, 4, 127])
def test_bucket_laws(spark, tables, n):
    sizes = grouping.bucket_sizes(spark, tables, n=n).collect()
    assert sum(r.lines for r in sizes) == ingest.ingest_pair_lines(spark, tables).count()
    assert sum(r.keys for r in sizes) == grouping.count_by_k1(spark, tables).count()
    tagged = grouping.bucket_by_key(spark, tables, n=n)
    spread_keys = tagged.groupBy("k1").agg(F.count_distinct("bucket").alias("buckets"))
    assert spread_keys.where(F.col("buckets") > 1).count() == 0
    if n == 127:
        small = tagged.where("abs(cast(k1 as bigint)) <= 16909320").select("bucket").distinct().collect()
        assert [r.bucket for r in small] in ([0], [])


def test_incremental_job_from_the_command_line(spark, zone, scratch):
    from lineforge.__main__ import main

    log_dir = scratch / "log"
    _write_log_chunks(spark, zone, log_dir, [[10, 11], [12, 13]])
    args = ["--tables", zone, "--landing-log", str(log_dir), "--store", str(scratch / "store"),
            "--checkpoint", str(scratch / "checkpoint"), "--files-per-trigger", "1", "--compact"]
    main(["ingest-scores-incremental", *args])
    job = IncrementalIngest(zone, str(scratch / "store"), "scores")
    got = sorted(tuple(r) for r in job.table(spark).collect())
    assert got == sorted(tuple(r) for r in ingest.ingest_score_lines(spark, zone).collect())


def test_numeric_line_sharded_export(spark, zone, scratch, many_files):
    out = scratch / "numeric_sharded"
    sorting.export_sort_lines_numeric_sharded(spark, zone, str(out), str(scratch / "q"), n=4)
    buckets = {int(d.name.split("=")[1]): _part_lines(d) for d in sorted(out.glob("bucket=*"))}
    rows = sorted(sorting.sort_lines_numeric_sharded(spark, zone, n=4).collect(), key=lambda r: (r.bucket, r.pos))
    expected: dict[int, list[str]] = {}
    for r in rows:
        expected.setdefault(r.bucket, []).append(r.line)
    assert buckets == expected
    assert sum(len(v) for v in buckets.values()) == ingest.ingest_pair_lines(spark, zone).count()
