"""The text jobs from text files to text files."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from lineforge.functions.buckets import bucket_of
from lineforge.operators import ordering
from lineforge.operators.ingest import MalformedLineError
from lineforge.plans import files
from lineforge.sources import textfiles
from lineforge.sources.textfiles import located_lines


def _part_lines(folder: Path) -> list[str]:
    out: list[str] = []
    for part in sorted(folder.glob("part-*")):
        text = part.read_text(encoding="utf-8")
        out.extend(text.split("\n")[:-1] if text else [])
    return out


def _write(folder: Path, name: str, lines: list[str], compress: bool = False) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{x}\n" for x in lines).encode("utf-8")
    if compress:
        (folder / f"{name}.gz").write_bytes(gzip.compress(data))
    else:
        (folder / name).write_bytes(data)


@pytest.fixture()
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_word_count_files(spark, scratch, many_files):
    _write(scratch / "in", "a.txt", ["the quick fox", "The  fox\tfox."])
    _write(scratch / "in", "b.txt", ["", " the end "], compress=True)
    _write(scratch / "in", "_skip.txt", ["ignored words"])
    files.word_count_files(spark, str(scratch / "in"), str(scratch / "out"))
    assert _part_lines(scratch / "out") == ["the\t2", "quick\t1", "fox.\t1", "fox\t2", "end\t1", "The\t1"]


def test_sort_jobs_from_files(spark, scratch, many_files):
    _write(scratch / "labels", "l.txt", ["dee 9 extra", "bob 100", "cy -3", "amy 9", "eve +007", " 5", "bob 100"])
    files.sort_by_value_files(spark, str(scratch / "labels"), str(scratch / "by_value"))
    assert _part_lines(scratch / "by_value") == ["100\tbob", "100\tbob", "9\tamy", "9\tdee", "7\teve", "5\t", "-3\tcy"]
    pairs = ["2 1", "10 5", "1 3", "1 20", "1 3", "-1 0", "02 +7 x"]
    _write(scratch / "pairs", "p.txt", pairs)
    files.secondary_sort_files(spark, str(scratch / "pairs"), str(scratch / "secondary"))
    assert _part_lines(scratch / "secondary") == ["-1\t0", "1\t20", "1\t3", "1\t3", "2\t7", "2\t1", "10\t5"]
    files.sort_lines_numeric_files(spark, str(scratch / "pairs"), str(scratch / "numeric"))
    assert _part_lines(scratch / "numeric") == ["-1 0", "1 3", "1 3", "1 20", "2 1", "02 +7 x", "10 5"]


def test_malformed_file_lines_fail_or_go_to_quarantine(spark, scratch):
    _write(scratch / "pairs", "p.txt", ["1 2", "1  2", "3 4"])
    with pytest.raises(MalformedLineError, match="p.txt"):
        files.secondary_sort_files(spark, str(scratch / "pairs"), str(scratch / "out"))
    assert not (scratch / "out").exists()
    files.secondary_sort_files(spark, str(scratch / "pairs"), str(scratch / "out"), str(scratch / "bad"))
    assert _part_lines(scratch / "out") == ["1\t2", "3\t4"]
    bad = spark.read.parquet(str(scratch / "bad")).collect()
    assert [(r.byte_offset, r.line, r.reason) for r in bad] == [(4, "1  2", "not_integer")]


def test_located_lines(spark, scratch):
    mark = b"\xef\xbb\xbf"
    contents = {
        "ends.txt": mark + b"one\r\ntwo\rthree\n\nfour",
        "packed.txt.gz": mark + "x\r\n\r\r\ny \u00e9\nz\n".encode(),
        "long.txt": b"".join(b"line %d\r\n" % i for i in range(400_000)),
        "empty.txt": b"", "_hidden": b"no\n",
    }
    for name, content in contents.items():
        (scratch / name).write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    found: dict[str, list] = {}
    spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.input.fileinputformat.split.maxsize", "1000000")
    try:
        for row in located_lines(spark, str(scratch)).collect():
            found.setdefault(row.file.rpartition("/")[2], []).append((row.byte_offset, row.line))
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("mapreduce.input.fileinputformat.split.maxsize")
    assert sorted(found["ends.txt"]) == [(0, "one"), (8, "two"), (12, "three"), (18, ""), (19, "four")]
    assert sorted(found["packed.txt.gz"]) == [(0, "x"), (6, ""), (7, ""), (9, "y \u00e9"), (14, "z")]
    long = sorted(found.pop("long.txt"))
    assert len(long) == 400_000
    assert all(contents["long.txt"][offset:].startswith(line.encode() + b"\r\n") for offset, line in long[::997])
    assert found.keys() == {"ends.txt", "packed.txt.gz"}


def test_many_small_files_are_read_in_few_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(textfiles, "TASKS_PER_CORE", 1)
    for i in range(40):
        (scratch / f"{i}.txt").write_text(f"first {i}\n{i}\n")
    lines = located_lines(spark, str(scratch))
    assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    found = {(r.file.rpartition("/")[2], r.byte_offset, r.line) for r in lines.collect()}
    assert found == {row for i in range(40) for row in ((f"{i}.txt", 0, f"first {i}"), (f"{i}.txt", len(f"first {i}") + 1, str(i)))}


def test_command_line(spark, scratch):
    from lineforge.__main__ import main

    _write(scratch / "pairs", "p.txt", ["2 1", "1 3", "bad"])
    main(["secondary-sort-files", "--input", str(scratch / "pairs"), "--out", str(scratch / "out"),
          "--quarantine", str(scratch / "bad")])
    assert _part_lines(scratch / "out") == ["1\t3", "2\t1"]
    with pytest.raises(SystemExit):
        main(["secondary-sort", "--tables", str(scratch), "--out", str(scratch / "x")])


def test_sharded_output_from_files(spark, scratch, many_files):
    lines = [f"{k} {v} x" for k in (5, -3, 7, 7, 12, -2147483648) for v in (9, 10, 1)] + ["bad"]
    _write(scratch / "pairs", "p.txt", lines, compress=True)
    jobs = {files.sort_lines_numeric_files_sharded: (1, "{} {} x"), files.secondary_sort_files_sharded: (-1, "{}\t{}")}
    for job, (direction, form) in jobs.items():
        out = scratch / job.__name__
        job(spark, str(scratch / "pairs"), str(out), str(scratch / f"bad-{job.__name__}"), 3)
        pairs = [(int(x.split()[0]), int(x.split()[1])) for x in lines[:-1]]
        shard = dict(map(tuple, spark.createDataFrame([(k,) for k, _ in set(pairs)], "k int").select("k", bucket_of("k", 3)).collect()))
        want = {b: [form.format(*p) for p in sorted((p for p in pairs if shard[p[0]] == b), key=lambda p: (p[0], direction * p[1]))] for b in shard.values()}
        assert {int(f.name.split("=")[1]): _part_lines(f) for f in out.glob("bucket=*")} == want


def test_name_order_holds_for_any_number_of_partitions(spark, scratch, many_files, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_PARTS", 3)
    _write(scratch / "in", "a.txt", [f"w{i:03}" for i in range(200)])
    files.word_count_files(spark, str(scratch / "in"), str(scratch / "out"))
    assert len(list((scratch / "out").glob("part-*"))) == 3
    assert _part_lines(scratch / "out") == [f"w{i:03}\t1" for i in reversed(range(200))]
