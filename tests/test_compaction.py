"""Incremental tables after compaction, and reports with fixed rows."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineforge.plans import ingest, landing
from lineforge.sources.landing import LandingZone
from lineforge.streaming import IncrementalIngest, WordCountMerge, WordCountStream
from lineforge.streaming.store import TableStore


def test_rows_after_compaction_survive_a_new_checkpoint(spark, small_tables, scratch):
    landings = LandingZone(spark, small_tables).landings()
    half = F.col("file_id") % 2 == 0
    job = IncrementalIngest(small_tables, str(scratch / "store"), "pairs")
    job.handle(landings.where(half), 7)
    job.compact(spark)
    # A stream with a new checkpoint counts its batches from 0 again.
    job.handle(landings.where(~half), 0)
    columns = ["file_id", "offset", "k1", "k2"]
    got = sorted(map(tuple, job.table(spark).select(columns).collect()))
    assert got == sorted(map(tuple, ingest.ingest_pair_lines(spark, small_tables).select(columns).collect()))


def test_a_small_batch_adds_few_files(spark, small_tables, scratch):
    job = IncrementalIngest(small_tables, str(scratch / "store"), "scores")
    job.handle(LandingZone(spark, small_tables).landings())
    assert len([f for f in (scratch / "store" / "applied").glob("part-*.parquet") if pq.read_metadata(f).num_rows]) == 1


LOG = "file_id long, dataset string, path string, size_bytes long, modified_at timestamp, landed_at timestamp, codec string"


@pytest.mark.parametrize("kind", ["pairs", "merge", "stream"])
def test_lines_that_come_after_their_landing_are_taken_once(spark, scratch, kind):
    # Made up for the test: file 2 replaces file 1, file 4 replaces file 3, file 5 is empty.
    dataset, table = ("pairs", "pair_lines") if kind == "pairs" else ("corpus", "corpus_lines")
    zone = str(scratch)

    def land(*files):
        rows = [(i, dataset, f"/landing/{dataset}/{name}", size, None, datetime(2026, 11, i), None) for i, name, size in files]
        return spark.createDataFrame(rows, LOG)

    def add(*file_ids):
        rows = [(i, 4 * n, f"{i} {n}") for i in file_ids for n in range(2)]
        spark.createDataFrame(rows, "file_id long, offset long, line string").write.mode("append").parquet(f"{zone}/{table}.parquet")

    def state():
        columns = ["file_id", "k2"] if kind == "pairs" else ["word", "cnt"]
        return sorted(map(tuple, job.table(spark).select(columns).collect()))

    def expected(*file_ids):
        if kind == "pairs":
            return sorted((i, n) for i in file_ids for n in range(2))
        words = [w for i in file_ids for n in range(2) for w in (str(i), str(n))]
        return sorted((w, words.count(w)) for w in set(words))

    job = {"pairs": lambda s: IncrementalIngest(zone, s, "pairs"), "merge": lambda s: WordCountMerge(zone, s), "stream": lambda s: WordCountStream(zone, s)}[kind](f"{zone}/store")
    replaced = (1, 3) if kind == "stream" else ()
    add(1)
    job.handle(land((1, "a", 8), (3, "b", 8), (5, "c", 0)))
    assert state() == expected(1)
    add(3)
    job.handle(land((2, "a", 8), (4, "b", 8)))
    assert state() == expected(*replaced)
    add(2, 4)
    for _ in range(2):
        job.catch_up(spark)
        assert state() == expected(2, 4, *replaced)
    assert job.waiting_landings(spark).isEmpty()


def test_delays_count_parts_of_a_second(spark, scratch):
    day = datetime(2026, 11, 2, 0, 0, 0, 900_000)
    rows = [
        (1, "pairs", "/landing/pairs/a", 1, datetime(2026, 11, 1, 0, 0, 0, 900_000), day, None),
        (2, "pairs", "/landing/pairs/b", 1, datetime(2026, 11, 1, 0, 0, 0, 899_999), day, None),
    ]
    spark.createDataFrame(rows, LOG).write.parquet(str(scratch / "landed_files.parquet"))
    assert [tuple(r) for r in landing.landing_delays(spark, str(scratch)).collect()] == [("pairs", 2, 1, 86400)]


def test_running_counts_are_shuffled_by_word_alone(spark, small_tables, scratch, monkeypatch, capsys):
    deltas = []
    monkeypatch.setattr(TableStore, "append", lambda self, table, df, *_: deltas.append(df))
    job = WordCountStream(small_tables, str(scratch / "store"))
    zone = LandingZone(spark, small_tables)
    landings = zone.landings().where("dataset = 'corpus'").select("file_id", "path", "landed_at")
    job.apply(zone.lines("corpus"), landings, landings.limit(0), 0, "attempt")
    deltas[0].explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(word#" in plan
    assert not re.search(r"hashpartitioning\(file_id#\d+L, word#", plan)
