"""Repeated byte strings against a count of every window, and suffix sorting against Python's own sort."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from lineforge.llm import byte_repeats
from lineforge.llm.suffix_sort import sorted_suffixes


def expected(texts: list[str | None], window: int = byte_repeats.WINDOW) -> list[tuple]:
    """n_bytes, n_removed, n_spans and the kept bytes of every text."""
    contents = [(t or "").encode() for t in texts]
    seen = Counter(c[i : i + window] for c in contents for i in range(len(c) - window + 1))
    out = []
    for c in contents:
        gone = bytearray(len(c))
        for i in range(len(c) - window + 1):
            if seen[c[i : i + window]] > 1:
                gone[i : i + window] = b"x" * window
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out.append((len(c), len(c) - gone.count(0), runs, bytes(b for b, x in zip(c, gone, strict=True) if not x)))
    return out


def prose(seed: int, n: int) -> str:
    return "".join(random.Random(seed).choices("abcdeé  \n", k=n))


def odd_texts() -> list[str | None]:
    passage, other = prose(1, 700), prose(2, 450)
    return [
        None, "", "short", prose(3, 399),
        prose(4, 900) + passage + prose(5, 300), passage, prose(6, 10) + passage[100:650] + other + prose(7, 500),
        other + prose(8, 50) + other,  # twice in one text
        "z" * 1200,  # overlaps itself
        "é" * 500, "xé" + "é" * 400,  # cuts may fall inside a character
        prose(9, 800), prose(9, 800), prose(10, 60_000) + passage,
    ]


@pytest.mark.parametrize("frequent", [byte_repeats.FREQUENT, 1])
def test_removes_what_a_count_of_all_windows_removes(spark, monkeypatch, frequent):
    monkeypatch.setattr(byte_repeats, "FREQUENT", frequent)
    texts = odd_texts()
    docs = spark.createDataFrame([Row(id=i, text=t, row="r", low={"k": i}) for i, t in enumerate(texts)], "id int, text string, row string, low map<string,int>")
    rows = sorted(byte_repeats.remove_repeated_bytes(docs).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows] == expected(texts)
    assert [r.low["k"] for r in rows] == list(range(len(texts)))


def test_repeated_rows_and_missing_ids(spark):
    text = prose(1, 500)
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, prose(2, 500))], "doc_id long, text string")
    rows = byte_repeats.remove_repeated_bytes(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed == r.n_bytes) for r in rows) == [("7", True), ("7", True), ("8", False), ("None", True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_repeats.remove_repeated_bytes(docs).collect() == []


def test_whole_documents_table(spark, odd_tables):
    found = byte_repeats.documents_without_repeated_bytes(spark, odd_tables).collect()
    rows = duckdb.sql(f"select doc_id, text from '{odd_tables}/documents.parquet'").fetchall()
    wanted = Counter((i, *e[:3], hashlib.sha256(e[3]).hexdigest()) for (i, _), e in zip(rows, expected([t for _, t in rows]), strict=True))
    assert Counter(map(tuple, found)) == wanted


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"abab" * 12, b"c" * 40]), min_size=1, max_size=40), st.integers(1, 60))
def test_sorted_suffixes(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - depth + 1))
    order, equal = sorted_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    found = [text[i : i + depth] for i in order]
    assert found == sorted(text[i : i + depth] for i in starts)
    assert equal.tolist() == [i > 0 and found[i] == found[i - 1] for i in range(len(found))]
    assert sorted(order.tolist()) == starts.tolist()
