"""Properties checked on generated inputs against plain-Python versions."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lineforge.functions.buckets import bucket_of
from lineforge.operators import grouping
from lineforge.operators.ordering import asc, desc, with_position
from lineforge.operators.text import split_lines, words
from lineforge.plans.sorting import secondary_sort_lines, sort_lines_numeric_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

int32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
small = st.integers(min_value=-3, max_value=3)
pair_lines = st.lists(
    st.tuples(st.one_of(small, int32), small, st.sampled_from(["", " x", " y z"])).map(
        lambda t: f"{t[0]} {t[1]}{t[2]}"
    ),
    max_size=40,
)
text_lines = st.lists(st.text(alphabet=" \t\n\r\f\u000b\u00a0\u200b abcA\u00e9\U0001f600.", max_size=20), max_size=20)


def _java_bucket(k: int, n: int) -> int:
    w = (k * 127 + 2**31) % 2**32 - 2**31
    return abs(w) % n


@SETTINGS
@given(keys=st.lists(int32, min_size=1, max_size=30), n=st.integers(min_value=1, max_value=200))
def test_bucket_formula(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r.b for r in df.select(bucket_of("k", n).alias("b")).collect()]
    assert got == [_java_bucket(k, n) for k in keys]


@SETTINGS
@given(lines=pair_lines)
def test_secondary_sort_is_an_ordered_permutation(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = sorted(secondary_sort_lines(df).collect(), key=lambda r: r.pos)
    pairs = [(int(x.split(" ")[0]), int(x.split(" ")[1])) for x in lines]
    assert [(r.k1, r.k2) for r in rows] == sorted(pairs, key=lambda p: (p[0], -p[1]))
    assert [r.pos for r in rows] == list(range(1, len(lines) + 1))


@SETTINGS
@given(lines=pair_lines)
def test_numeric_line_sort_keeps_every_line(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.line for r in sorted(sort_lines_numeric_lines(df).collect(), key=lambda r: r.pos)]

    def key(x: str) -> tuple[int, int, bytes]:
        return int(x.split(" ")[0]), int(x.split(" ")[1]), x.encode("utf-8")

    assert got == sorted(lines, key=key)


@SETTINGS
@given(lines=text_lines)
def test_word_counts_add_up(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    counts = {r.word: r.cnt for r in grouping.count_by_key(words(df, "line"), "word", "cnt").collect()}
    expected: dict[str, int] = {}
    for x in lines:
        for sep in "\t\n\r\f":
            x = x.replace(sep, " ")
        for w in x.split(" "):
            if w:
                expected[w] = expected.get(w, 0) + 1
    assert counts == expected


@SETTINGS
@given(values=st.lists(st.tuples(small, int32), max_size=40))
def test_positions_do_not_depend_on_partition_count(spark, values):
    df = spark.createDataFrame(values, "k int, v int")
    results = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = with_position(df.repartition(int(partitions)), [asc("k"), desc("v")]).collect()
        results.append(sorted((r.pos, r.k, r.v) for r in rows))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert [(k, v) for _, k, v in results[0]] == sorted(values, key=lambda t: (t[0], -t[1]))


def _expected_pair(line: str | None) -> tuple[int | None, int | None, str | None, str | None]:
    """k1, k2, field, reason of a pair line under the record rules, in plain Python."""
    if line is None:
        return None, None, None, "null_line"
    if " " not in line:
        return None, None, "k2", "missing_field"
    parts = line.split(" ", 2)
    values = []
    for name, text in (("k1", parts[0]), ("k2", parts[1])):
        body = text[1:] if text[:1] in ("+", "-") else text
        if not body or not all("0" <= c <= "9" for c in body):
            return None, None, name, "not_integer"
        value = int(text)
        if not -(2**31) <= value < 2**31:
            return None, None, name, "out_of_range"
        values.append(value)
    return values[0], values[1], None, None


field_text = st.text(alphabet="+-0123456789 \t.x٥", max_size=12)
odd_lines = st.lists(st.one_of(st.none(), field_text, int32.map(lambda k: f"{k} 99999999999")), max_size=40)


@SETTINGS
@given(lines=odd_lines)
def test_pair_parsing_matches_the_rules(spark, lines):
    from lineforge.operators.ingest import parse_int_pairs

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = parse_int_pairs(df).collect()
    # Values matter only on valid rows; malformed rows carry their field and reason.
    got = {r.i: (r.k1, r.k2, None, None) if r.reason is None else (None, None, r.field, r.reason) for r in rows}
    assert got == {i: _expected_pair(x) for i, x in enumerate(lines)}


def _expected_score(line: str | None) -> tuple[int | None, str | None, str | None]:
    """num, label, reason of a label-number line under the record rules, in plain Python."""
    if line is None:
        return None, None, "null_line"
    if " " not in line:
        return None, None, "missing_field"
    label, number = line.split(" ", 2)[:2]
    body = number[1:] if number[:1] in ("+", "-") else number
    if not body or not all("0" <= c <= "9" for c in body):
        return None, None, "not_integer"
    value = int(number)
    if not -(2**63) <= value < 2**63:
        return None, None, "out_of_range"
    return value, label, None


score_lines = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="ab +-0123456789\t.٥", max_size=14),
        st.integers(min_value=-(2**64), max_value=2**64).map(lambda v: f"x {v}"),
    ),
    max_size=40,
)


@SETTINGS
@given(lines=score_lines)
def test_score_parsing_matches_the_rules(spark, lines):
    from lineforge.operators.ingest import parse_label_numbers

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = parse_label_numbers(df).collect()
    got = {r.i: (r.num, r.label, None) if r.reason is None else (None, None, r.reason) for r in rows}
    assert got == {i: _expected_score(x) for i, x in enumerate(lines)}


repeated_lines = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from(["a b", "b", "a a c", "", None]),
              st.integers(1, 3)),
    max_size=15,
)


@SETTINGS
@given(rows=repeated_lines, bound=st.sampled_from([None, 0]))
def test_weighted_words_equal_distinct_counts(spark, rows, bound):
    from lineforge.operators.text import tokenize, weighted_lines

    # Rows equal on (file_id, offset) must be copies, so the text is derived from the key.
    table = {}
    for file_id, offset, text, _ in rows:
        table.setdefault((file_id, offset), text)
    data = [(f, o, table[(f, o)]) for f, o, _, copies in rows for _ in range(copies)]
    df = spark.createDataFrame(data, "file_id long, offset long, line string")
    weighted = tokenize(weighted_lines(df, ["file_id", "offset"], max_repeated=bound), "line", keep=["weight"])
    got = {r[0]: r[1] for r in weighted.groupBy("word").sum("weight").collect() if r[1]}
    expected: dict[str, int] = {}
    for text in table.values():
        for w in (text or "").split(" "):
            if w:
                expected[w] = expected.get(w, 0) + 1
    assert got == expected


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="a\u00e9\n", max_size=12)), max_size=15))
def test_line_offsets(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = sorted(map(tuple, split_lines(df, "id", "text").collect()))
    want = []
    for i, text in enumerate(texts):
        at = 0
        for line in (text or "").split("\n") if text is not None else []:
            want.append((i, at, line))
            at += len(line.encode()) + 1
    assert found == want


def test_a_key_with_more_values_than_an_array_holds_is_named(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_VALUES", 5)
    rows = spark.createDataFrame([(1, 4)] * 5 + [(2, 4)] * 3, "k int, v int")
    assert {r.k: r.vals for r in grouping.group_ordered_values(rows, "k", "v").collect()} == {1: [4] * 5, 2: [4] * 3}
    with pytest.raises(Exception, match="k 1 has 6 values"):
        grouping.group_ordered_values(rows.unionByName(rows.limit(1)), "k", "v").collect()
