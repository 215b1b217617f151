"""Reports on words, labels and replaced files against plain Python over the same lines."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from lineforge.operators import partitioning
from lineforge.plans import changes, grouping, ingest, landing, word_relations, wordcount
from tests.zone import write_zone


@pytest.fixture(scope="module", params=["zone", "odd"])
def root(request, tmp_path_factory, odd_tables):
    return write_zone(tmp_path_factory.mktemp("zone")) if request.param == "zone" else odd_tables


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(Path(root) / f"{table}.parquet").to_pylist()


def _versions(root: str) -> dict[str, list[dict]]:
    """Distinct landings of each visible path, oldest first."""
    paths = defaultdict(dict)
    for r in _rows(root, "landed_files"):
        if r["path"].rsplit("/", 1)[-1][:1] not in ("_", "."):
            paths[r["path"]][r["file_id"]] = r
    return {p: sorted(v.values(), key=lambda r: (r["landed_at"], r["file_id"])) for p, v in paths.items()}


def _lines(root: str, table: str) -> dict[int, dict[int, str | None]]:
    files = defaultdict(dict)
    for r in _rows(root, table):
        files[r["file_id"]][r["offset"]] = r["line"]
    return files


def _corpus(root: str) -> list[tuple[str, int, int, list[str]]]:
    """path, file_id, offset and tokens of every current corpus line."""
    lines = _lines(root, "corpus_lines")
    current = [(p, v[-1]["file_id"]) for p, v in _versions(root).items() if v[-1]["dataset"] == "corpus"]
    return [(p, f, o, re.findall(r"[^ \t\n\r\f]+", line or "")) for p, f in current for o, line in lines[f].items()]


def test_word_weights(spark, root):
    counts = Counter((path, w) for path, _, _, tokens in _corpus(root) for w in tokens)
    files = Counter(w for _, w in counts)
    total = len({p for p, _ in counts})
    got = {(r.path, r.word): (r.cnt, r.files, r.weight) for r in word_relations.word_weights_by_file(spark, root).collect()}
    assert got == {k: (n, files[k[1]], pytest.approx(n * math.log(total / files[k[1]]))) for k, n in counts.items()}


def test_next_words(spark, root):
    pairs = Counter(pair for _, _, _, tokens in _corpus(root) for pair in zip(tokens, tokens[1:]))
    starts = Counter()
    for (word, _), n in pairs.items():
        starts[word] += n
    got = Counter(map(tuple, word_relations.next_word_shares(spark, root).collect()))
    assert got == Counter((*p, n, n / starts[p[0]]) for p, n in pairs.items())


def test_word_index(spark, root, tmp_path):
    places = defaultdict(set)
    for path, file_id, offset, tokens in _corpus(root):
        for word in tokens:
            places[word, path, file_id].add(offset)
    got = {(r.word, r.path, r.file_id): r.offsets for r in word_relations.word_index(spark, root).collect()}
    assert got == {k: sorted(v) for k, v in places.items()}
    word_relations.export_word_index(spark, root, str(tmp_path / "index"))
    assert spark.read.parquet(str(tmp_path / "index")).count() == len(places)


def test_replaced_files(spark, root):
    want = Counter()
    lines = {d: _lines(root, t) for d, t in (("corpus", "corpus_lines"), ("scores", "score_lines"), ("pairs", "pair_lines"))}
    for path, versions in _versions(root).items():
        for old, new in zip(versions, versions[1:]):
            before, after = (Counter(lines[new["dataset"]][v["file_id"]].values()) for v in (old, new))
            for line in before.keys() | after.keys():
                if before[line] != after[line]:
                    want[new["dataset"], path, new["file_id"], old["file_id"], line, before[line], after[line]] += 1
    assert want and Counter(map(tuple, changes.replaced_file_changes(spark, root).collect())) == want


def test_averages(spark, root):
    numbers = defaultdict(list)
    for r in ingest.ingest_score_lines(spark, root).collect():
        numbers[r.label].append(r.num)
    got = {r.label: (r.cnt, r.mean, r.median) for r in grouping.average_by_label(spark, root).collect()}
    assert got == {
        label: (len(n), pytest.approx(float(Fraction(sum(n), len(n)))), pytest.approx(float(statistics.median(map(Fraction, n)))))
        for label, n in numbers.items()
    }


def test_score_outliers(spark, root):
    lines = defaultdict(list)
    for r in ingest.ingest_score_lines(spark, root).collect():
        lines[r.label].append(r)
    want = {}
    for label, rows in lines.items():
        median = statistics.median(Fraction(r.num) for r in rows)
        spread = statistics.median(abs(r.num - median) for r in rows)
        want.update({(r.file_id, r.offset): (label, r.num, float(median), float(spread)) for r in rows if abs(r.num - median) > 10 * spread})
    got = {(r.file_id, r.offset): (r.label, r.num, r.median, r.spread) for r in grouping.score_outliers(spark, root).collect()}
    assert got == want


def test_word_trends(spark, root):
    days = {v[-1]["file_id"]: v[-1]["modified_at"].date() for v in _versions(root).values()}
    weeks = defaultdict(Counter)
    for _, file_id, _, tokens in _corpus(root):
        if tokens:
            weeks[days[file_id] - timedelta(days[file_id].weekday())].update(tokens)
    want, before = {}, Counter()
    for week, counts in sorted(weeks.items()):
        for word in counts.keys() | before.keys():
            share = counts[word] / counts.total()
            growth = share / (before[word] / before.total()) if before[word] else None
            want[word, week] = (counts[word], pytest.approx(share), growth if growth is None else pytest.approx(growth))
        before = counts
    got = {(r.word, r.week): (r.cnt, r.share, r.growth) for r in word_relations.word_trends(spark, root).collect()}
    assert got == want


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_corrections(spark):
    random = Random(3)
    words = {"".join(random.choices("ab\u03b4\U00010428", k=random.randint(1, 5))) for _ in range(250)}
    counts = {word: random.choice([1, 2, 5, 20, 20, 300]) for word in words} | {"z" * 3000: 1, "z" * 2999: 10}
    want = set()
    for word, n in counts.items():
        near = [(-m, other.encode(), other) for other, m in counts.items() if _one_edit(word, other)]
        if len(word) >= 3 and near and -min(near)[0] >= 10 * n:
            want.add((word, n, min(near)[2], -min(near)[0]))
    frame = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    assert len(want) > 20 and {tuple(r) for r in word_relations.corrections(frame).collect()} == want


def test_spelled_words(spark):
    lines = spark.createDataFrame([("\u039f\u03a3 \u03bf\u03c3, don't e\u0301!",), (None,), ("DON \u0130x 12",)], "line string")
    got = {r.word: r.cnt for r in word_relations.spelling_counts(lines).collect()}
    assert got == {"\u03bf\u03c3": 2, "don": 2, "t": 1, "e\u0301": 1, "ix": 1}


@pytest.mark.parametrize(
    "job",
    [landing.folder_lines, landing.token_count_by_file, wordcount.tokenize_corpus, wordcount.word_count_by_file, ingest.derive_line_keys],
)
def test_tables_of_many_files_give_the_same_rows(spark, root, monkeypatch, job):
    narrow = Counter(map(tuple, job(spark, root).collect()))
    # As on a table with at least as many partitions as the cluster has cores.
    monkeypatch.setattr(partitioning, "target_parallelism", lambda df: 1)
    assert narrow and Counter(map(tuple, job(spark, root).collect())) == narrow
