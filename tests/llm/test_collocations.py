"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lineforge.llm import collocations as module
from lineforge.llm.collocations import Counters, collocations, document_collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple[str | None, str | None]], least: int, first: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(n)), strict=False))
    out = set()
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        parts = {p[i : i + n]: () for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * frequent[p] >= 80 * known[p[i : i + n]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in parts:
                cuts = [(known[phrase[:k]], known[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    choose = random.Random(3)
    words = ["New", "york", "CITY", "é", "É", "the", "a", "b\x00", "zero\xa0width", "12", "hall"]
    weights = [9, 9, 7, 3, 3, 20, 12, 1, 2, 1, 1]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!"]
    texts = ["".join(w + choose.choice(marks) for w in choose.choices(words, weights, k=choose.randrange(80))) for _ in range(300)]
    return [*((choose.choice(["en", "en", "und", None, "fr"]), t) for t in texts), ("en", None), ("en", ""), ("xx", " .,"), ("en", "new york city hall " * 9000)]


@pytest.mark.parametrize("small", [False, True])
def test_same_as_plain_counts(spark, monkeypatch, rows, small):
    if small:  # many partitions, slices and summaries, and a filter that lets most phrases through
        for name, value in (("PARTITION_BYTES", 5000), ("SLICE_BYTES", 900), ("TOGETHER", 3000), ("FILTER_BITS", 4000)):
            monkeypatch.setattr(module, name, value)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, words int")
    found = collocations(docs, least=5, first=40)
    assert set(map(tuple, found.collect())) == expected(rows, 5, 40)


def test_whole_documents_table(spark, odd_tables):
    rows = duckdb.sql(f"select lang, text from '{odd_tables}/documents.parquet'").fetchall()
    found = document_collocations(spark, odd_tables).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, 30, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_merged_summaries_keep_what_is_frequent():
    random_ = np.random.default_rng(4)
    stream = np.concatenate([random_.integers(0, 50_000, 200_000), np.repeat(np.arange(60_000, 60_040), 30)]).astype(np.uint32)
    random_.shuffle(stream)
    counters = Counters(len(stream) // 30 + 1)
    for part in np.array_split(stream, 50):
        counters.add(*np.unique(part, return_counts=True))
    keys, counts = np.unique(stream, return_counts=True)
    kept = counters.frequent(30)
    assert set(keys[counts >= 30]) <= set(kept)
    assert counters.lost < 30
    assert len(kept) <= counters.capacity


def test_rare_phrases_are_not_taken_for_frequent():
    # A thousand phrases occur ten times each, then three hundred others twenty times.
    steps = [module._packed(np.diff(np.repeat(np.arange(a, b), n), prepend=0)) for a, b, n in ((0, 1000, 10), (2000, 2300, 20))]
    rows = {"part": [0, 0, 0], "mass": [16_000, None, None], "steps": [None, *steps]}
    batch = pa.RecordBatch.from_pydict(rows, pa.schema({"part": pa.int64(), "mass": pa.int64(), "steps": pa.binary()}))
    [found] = module._frequent(4096, 30)(iter([batch]))
    assert not any(found.column("bits")[0].as_py())
