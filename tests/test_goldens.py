"""Worked examples for the operators, on small made-up inputs."""

from __future__ import annotations

import pytest

from lineforge.functions.buckets import bucket_of
from lineforge.operators import grouping
from lineforge.operators.ingest import parse_int_pairs, parse_label_numbers, rejected, valid
from lineforge.operators.ordering import asc, desc, ordered, with_position
from lineforge.operators.text import token_trace, words
from lineforge.plans.sorting import (
    numeric_line_order,
    secondary_order,
    sort_by_value_lines,
    sort_lines_numeric_lines,
    secondary_sort_lines,
)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def _word_count_lines(spark, values):
    counts = grouping.count_by_key(words(_lines(spark, values), "line"), "word", "cnt")
    rows = with_position(counts, [desc("word")]).collect()
    return [f"{r['word']}\t{r['cnt']}" for r in sorted(rows, key=lambda r: r["pos"])]


def test_word_count_keeps_case_and_punctuation(spark):
    lines = ["the quick fox", "The  fox\tfox.", "", " the end "]
    assert _word_count_lines(spark, lines) == ["the\t2", "quick\t1", "fox.\t1", "fox\t2", "end\t1", "The\t1"]


def test_word_count_separators_and_byte_order(spark):
    lines = ["a\u000bb c\fd", "e f ～ \U0001f600 é Z"]
    expected = ["\U0001f600\t1", "～\t1", "é\t1", "e f\t1", "d\t1", "c\t1", "a\u000bb\t1", "Z\t1"]
    assert _word_count_lines(spark, lines) == expected


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("x",)], "line string")
    assert [r.word for r in words(df, "line").collect()] == ["x"]


def test_token_trace_offsets_count_bytes(spark):
    docs = spark.createDataFrame([(1, "é a\n\nb"), (2, None), (3, "x\r\ny")], "doc_id long, text string")
    rows = token_trace(docs, "doc_id", "text", with_line=True).collect()
    got = sorted((r.doc_id, r.line_offset, r.line, r.idx, r.word) for r in rows)
    assert got == [
        (1, 0, "é a", 0, "é"),
        (1, 0, "é a", 1, "a"),
        (1, 6, "b", 0, "b"),
        (3, 0, "x\r", 0, "x"),
        (3, 3, "y", 0, "y"),
    ]


LABELS = ["dee 9 extra", "bob 100", "cy -3", "amy 9", "eve +007", " 5", "max 9223372036854775807", "bob 100"]


def test_sort_by_value(spark):
    rows = sort_by_value_lines(_lines(spark, LABELS)).collect()
    got = [f"{r.num}\t{r.label}" for r in sorted(rows, key=lambda r: r.pos)]
    assert got == [
        "9223372036854775807\tmax",
        "100\tbob",
        "100\tbob",
        "9\tamy",
        "9\tdee",
        "7\teve",
        "5\t",
        "-3\tcy",
    ]


PAIRS = ["2 1", "10 5", "1 3", "1 20", "1 3", "-1 0", "02 +7 x"]


def test_secondary_sort(spark):
    rows = secondary_sort_lines(_lines(spark, PAIRS)).collect()
    got = [f"{r.k1}\t{r.k2}" for r in sorted(rows, key=lambda r: r.pos)]
    assert got == ["-1\t0", "1\t20", "1\t3", "1\t3", "2\t7", "2\t1", "10\t5"]


def test_sort_lines_numeric_keeps_text(spark):
    rows = sort_lines_numeric_lines(_lines(spark, PAIRS)).collect()
    got = [r.line for r in sorted(rows, key=lambda r: r.pos)]
    assert got == ["-1 0", "1 3", "1 3", "1 20", "2 1", "02 +7 x", "10 5"]


def test_group_ordered_values_and_flatten(spark):
    pairs = valid(parse_int_pairs(_lines(spark, PAIRS))).select("k1", "k2")
    grouped = grouping.group_ordered_values(pairs, "k1", "k2", "vals")
    got = sorted((r.k1, r.vals) for r in grouped.collect())
    assert got == [(-1, [0]), (1, [20, 3, 3]), (2, [7, 1]), (10, [5])]
    flat = grouping.flatten_groups(grouped, "k1", "vals").collect()
    assert sorted((r.k1, r.idx, r.value) for r in flat)[:4] == [(-1, 0, 0), (1, 0, 20), (1, 1, 3), (1, 2, 3)]


def test_group_ordered_values_spans_segments(spark):
    values = [-2147483648, -5, 0, 7, 7, 16777216, 2147483647]
    df = spark.createDataFrame([(1, v) for v in values], "k int, v int")
    row = grouping.group_ordered_values(df, "k", "v", "vals").first()
    assert row.vals == sorted(values, reverse=True)


def test_buckets_wrap_in_32_bits(spark):
    keys = [0, 1, 2, -1, -2, 10, 16909320, 16909321, 2147483647, -2147483648]
    df = spark.createDataFrame([(k,) for k in keys], "k1 int")
    got = [r.b for r in df.select(bucket_of("k1", 3).alias("b")).collect()]
    assert got == [0, 1, 2, 1, 2, 1, 0, 0, 1, 2]


def test_sharded_order(spark):
    pairs = valid(parse_int_pairs(_lines(spark, PAIRS))).withColumn("bucket", bucket_of("k1", 3))
    rows = ordered(pairs, [asc("bucket"), *secondary_order()]).collect()
    by_bucket: dict[int, list[str]] = {}
    for r in rows:
        by_bucket.setdefault(r.bucket, []).append(f"{r.k1}\t{r.k2}")
    assert by_bucket == {1: ["-1\t0", "1\t20", "1\t3", "1\t3", "10\t5"], 2: ["2\t7", "2\t1"]}


def test_first_row_per_key(spark):
    pairs = valid(parse_int_pairs(_lines(spark, PAIRS))).select("line", "k1", "k2")
    by_k1 = grouping.first_row_per_key(pairs, ["k1"], order=["k2", "line"], keep=["line"]).collect()
    assert sorted((r.k1, r.line) for r in by_k1) == [(-1, "-1 0"), (1, "1 3"), (2, "2 1"), (10, "10 5")]
    by_pair = grouping.first_row_per_key(pairs, ["k1", "k2"], order=["line"], keep=["line"]).collect()
    got = [r.line for r in sorted(by_pair, key=lambda r: (r.k1, r.k2))]
    assert got == ["-1 0", "1 3", "1 20", "2 1", "02 +7 x", "10 5"]


SCORE_CASES = {
    "": "missing_field",
    "a": "missing_field",
    "a\t5": "missing_field",
    "a ": "not_integer",
    "a  5": "not_integer",
    "a 5\t": "not_integer",
    "a 1.5": "not_integer",
    "a 1e3": "not_integer",
    "a 0x1F": "not_integer",
    "a ٥": "not_integer",
    "a 9223372036854775808": "out_of_range",
    "a -9223372036854775809": "out_of_range",
}

PAIR_CASES = {
    "": ("k2", "missing_field"),
    "1": ("k2", "missing_field"),
    "1 x": ("k2", "not_integer"),
    "x 1": ("k1", "not_integer"),
    " 1 2": ("k1", "not_integer"),
    "1  2": ("k2", "not_integer"),
    "1\t2": ("k2", "missing_field"),
    "1,5 2": ("k1", "not_integer"),
    "2147483648 1": ("k1", "out_of_range"),
    "2147483648 x": ("k1", "out_of_range"),
    "1 -2147483649": ("k2", "out_of_range"),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_score_lines(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(k,) for k in SCORE_CASES] + [(None,)], "line string")
        got = {r.line: r.reason for r in rejected(parse_label_numbers(df)).collect()}
        assert got == {**SCORE_CASES, None: "null_line"}
        good = _lines(spark, ["a 7", "a -0", "a +0009223372036854775807", " 5"])
        assert [r.num for r in valid(parse_label_numbers(good)).collect()] == [7, 0, 9223372036854775807, 5]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_pair_lines(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(k,) for k in PAIR_CASES] + [(None,)], "line string")
        got = {r.line: (r.field, r.reason) for r in rejected(parse_int_pairs(df)).collect()}
        assert got == {**PAIR_CASES, None: (None, "null_line")}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_numeric_line_order_breaks_ties_by_text(spark):
    rows = sort_lines_numeric_lines(_lines(spark, ["2 7 y", "02 +7 x", "2 7"])).collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.pos)] == ["02 +7 x", "2 7", "2 7 y"]
    assert numeric_line_order()[-1].name == "line"


def test_position_restarts_within_groups(spark):
    df = spark.createDataFrame([(b, v) for b in (0, 1) for v in range(5)], "b int, v int")
    rows = with_position(df, [asc("b"), desc("v")], within=["b"]).collect()
    assert sorted((r.b, r.pos, r.v) for r in rows) == sorted((b, 5 - v, v) for b in (0, 1) for v in range(5))


def test_null_sink_values_are_rejected(spark, scratch):
    from lineforge.sources.textfiles import write_key_value

    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    with pytest.raises(Exception, match="null key"):
        write_key_value(df, "k", "v", str(scratch / "out"))


@pytest.mark.parametrize("max_repeated", [None, 0])
def test_weighted_words_count_each_line_once(spark, max_repeated):
    from lineforge.operators.text import tokenize, weighted_lines

    rows = [
        (1, 0, "a b a"),
        (1, 0, "a b a"),
        (1, 0, "a b a"),
        (1, 6, "a b a"),
        (2, 0, "c"),
        (2, 2, None),
        (2, 2, None),
        (3, 0, "d d"),
        (3, 0, "d d"),
    ]
    lines = spark.createDataFrame(rows, "file_id long, offset long, line string")
    weighted = tokenize(weighted_lines(lines, ["file_id", "offset"], max_repeated=max_repeated), "line", keep=["file_id", "weight"])
    counts = weighted.groupBy("file_id", "word").sum("weight").collect()
    got = {(r[0], r[1]): r[2] for r in counts if r[2] != 0}
    assert got == {(1, "a"): 4, (1, "b"): 2, (2, "c"): 1, (3, "d"): 2}


@pytest.mark.parametrize("max_repeated", [None, 0])
def test_weighted_lines_net_out_copies(spark, max_repeated):
    from lineforge.operators.text import weighted_lines

    rows = [(1, 0, "x"), (1, 0, "x"), (1, 2, "x"), (2, 0, None), (2, 0, None), (2, 0, None)]
    lines = spark.createDataFrame(rows, "file_id long, offset long, line string")
    weighted = weighted_lines(lines, ["file_id", "offset"], max_repeated)
    per_file = {r[0]: r[1] for r in weighted.groupBy("file_id").sum("weight").collect()}
    assert per_file == {1: 2, 2: 1}


def test_position_within_groups_with_null_and_empty(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, 5)], "g int, v int")
    rows = with_position(df, [asc("g"), asc("v")], within=["g"]).collect()
    assert sorted((r.g if r.g is not None else -1, r.pos) for r in rows) == [(-1, 1), (-1, 2), (1, 1)]
    empty = spark.createDataFrame([], "g int, v int")
    assert with_position(empty, [asc("g"), asc("v")], within=["g"]).count() == 0
