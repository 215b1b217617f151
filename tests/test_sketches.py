"""Approximate queries checked against exact brute-force answers and their bounds."""

from __future__ import annotations

import pytest

from lineforge.operators.sketches import distinct_estimate, frequent_items
from lineforge.plans import wordcount


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_distinct_word_estimate_within_two_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    estimate = wordcount.distinct_word_estimate(spark, tables_dir).first()["words"]
    exact = wordcount.word_count(spark, tables_dir).count()
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_frequent_words_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    phi, eps = wordcount.FREQUENT_PHI, wordcount.FREQUENT_EPS
    exact = {r.word: r.cnt for r in wordcount.word_count(spark, tables_dir).collect()}
    total = sum(exact.values())
    reported = {r.word: r.cnt_est for r in wordcount.frequent_words_approx(spark, tables_dir).collect()}
    for word, cnt in exact.items():
        if cnt >= phi * total:
            assert word in reported
        if cnt < (phi - eps) * total:
            assert word not in reported
    for word, est in reported.items():
        assert abs(est - exact[word]) <= eps * total


def test_frequent_items_of_a_small_stream(spark):
    # Made-up stream: one heavy item, a medium one, and many singletons.
    items = ["h"] * 500 + ["m"] * 120 + [f"s{i}" for i in range(380)]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(4)
    got = {r.w: r.cnt_est for r in frequent_items(df, "w", phi=0.1, eps=0.05).collect()}
    assert set(got) == {"h", "m"}
    assert 500 - 50 <= got["h"] <= 500 and 120 - 50 <= got["m"] <= 120


def test_hll_small_and_empty(spark):
    df = spark.createDataFrame([(str(i % 37),) for i in range(1000)], "w string")
    assert round(distinct_estimate(df, "w").first()[0]) == 37
    assert distinct_estimate(df.limit(0), "w").first()[0] == 0
