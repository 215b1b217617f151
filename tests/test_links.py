"""Groups and ranks of linked ids against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lineforge.operators import graphs
from lineforge.operators.scratch import materialize
from lineforge.plans import ingest, links


def _groups(edges: set[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in near:
        if start not in out:
            seen, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - seen
                seen |= new
                todo += new
            out.update(dict.fromkeys(seen, (min(seen), len(seen))))
    return out


def _ranks(edges: set[tuple[int, int]]) -> dict[int, float]:
    ids = {i for edge in edges for i in edge}
    out = Counter(a for a, _ in edges)
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        lost = sum(r for i, r in rank.items() if i not in out)
        new = dict.fromkeys(ids, 0.15 / len(ids) + 0.85 * lost / len(ids))
        for a, b in edges:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    return rank


# Groups apart from each other: a pair and a loop, a chain numbered in order, a ring with leaves, a star, and the type's limits.
SMALL = {(-1, -2), (-3, -2), (-9, -9)}
SMALL |= {(i, i + 1) for i in range(100, 140)}
SMALL |= {(200 + i, 200 + (i + 1) % 7) for i in range(7)} | {(200 + i, 300 + i) for i in range(7)}
SMALL |= {(400, i) for i in range(401, 440)} | {(403, 400)}
SMALL |= {(-(2**31), 2**31 - 1), (2**31 - 1, 0)}


def test_small_graphs(spark):
    edges = spark.createDataFrame(sorted(SMALL), "a int, b int")
    assert {r.id: (r.group_id, r.size) for r in graphs.linked_groups(edges).collect()} == _groups(SMALL)
    assert {r.id: r.rank for r in graphs.link_ranks(edges).collect()} == pytest.approx(_ranks(SMALL), rel=1e-5)


def test_ids_are_rewritten_once(spark, monkeypatch):
    """However many rounds the groups take, only one table as long as the list of ids is written."""
    draw = random.Random(5)
    hubs = {(i, draw.randrange(i)) for i in range(1, 60)}
    rim = {(draw.randrange(60), i) for i in range(1000, 2000)}
    edges = hubs | rim | {(i, i + 1) for i in range(-100, -20, 2)} | {(-1, -1)}
    written = []

    def counted(df, label="table"):
        table = materialize(df, label)
        written.append(table.count())
        return table

    monkeypatch.setattr(graphs, "materialize", counted)
    got = {r.id: (r.group_id, r.size) for r in graphs.linked_groups(spark.createDataFrame(sorted(edges), "a int, b int")).collect()}
    assert got == _groups(edges)
    assert sum(rows >= 1000 for rows in written) == 1


def test_no_links(spark):
    edges = spark.createDataFrame([], "a int, b int")
    assert graphs.linked_groups(edges).isEmpty() and graphs.link_ranks(edges).isEmpty()


def test_pairs_folder(spark, odd_tables):
    edges = {(r.k1, r.k2) for r in ingest.ingest_pair_lines(spark, odd_tables).collect()}
    assert {r.id: (r.group_id, r.size) for r in links.linked_ids(spark, odd_tables).collect()} == _groups(edges)
    got = {r.id: r.rank for r in links.link_ranks(spark, odd_tables).collect()}
    assert got == pytest.approx(_ranks(edges), rel=1e-5)
    assert sum(got.values()) == pytest.approx(1)
