"""A small landing zone written to a test folder.

All file names, paths and lines here are made up for the tests. The zone holds
the awkward cases: a hidden file, a path that lands twice (the replacement
landing has an older modification time), two landings with the same
``landed_at``, an empty file, a repeated log row, repeated line rows, a null
line and malformed lines.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, tzinfo=UTC)


# (file_id, dataset, path, landed_at, modified_at, codec)
LANDINGS = [
    (1, "corpus", "/landing/corpus/a.txt", _ts(1), _ts(1), None),
    (2, "corpus", "/landing/corpus/b.txt", _ts(2), _ts(2), "gzip"),
    (3, "corpus", "/landing/corpus/a.txt", _ts(3), _ts(1), None),
    (4, "corpus", "/landing/corpus/.a.txt.swp", _ts(3), _ts(3), None),
    (5, "corpus", "/landing/corpus/empty.txt", _ts(4), _ts(4), None),
    (10, "scores", "/landing/scores/s1.txt", _ts(1), _ts(1), None),
    (11, "scores", "/landing/scores/_tmp.txt", _ts(2), _ts(2), None),
    (12, "scores", "/landing/scores/s2.txt", _ts(5), _ts(5), None),
    (13, "scores", "/landing/scores/s2.txt", _ts(5), _ts(5), None),
    (20, "pairs", "/landing/pairs/p1.txt", _ts(1), _ts(1), None),
    (21, "pairs", "/landing/pairs/p2.txt", _ts(2), _ts(2), None),
    (22, "pairs", "/landing/pairs/p1.txt", _ts(6), _ts(6), None),
    (21, "pairs", "/landing/pairs/p2.txt", _ts(2), _ts(2), None),
]

CORPUS = {
    1: ["old text replaced"],
    2: ["the quick fox", "The  fox\tfox.", "", " the end ", None],
    3: ["a\u000bb c\fd", "e f ～ \U0001F600 é Z"],
    4: ["hidden words"],
}

SCORES = {
    10: ["dee 9 extra", "bob 100", "cy -3", "amy 9", "eve +007", " 5", "max 9223372036854775807", "bob 100", "bad"],
    11: ["hidden 1"],
    12: ["superseded 1"],
    13: ["zed -9223372036854775808", "a 9223372036854775808", None],
}

PAIRS = {
    20: ["99 99"],
    21: ["2 1", "10 5", "1 3", "1 20", "1 3", "-1 0", "02 +7 x", "1", "x 1"],
    22: ["16909321 4", "-2147483648 -2147483648", "2147483647 0", " 1 2"],
}

# Rows repeated in the lines tables (same file_id and offset): file_id, index.
REPEATED = {"corpus": [(2, 0)], "scores": [(10, 1)], "pairs": [(21, 0)]}


def _lines_table(files: dict[int, list[str | None]], repeats: list[tuple[int, int]]) -> pa.Table:
    rows = []
    for file_id, lines in files.items():
        offset = 0
        for i, line in enumerate(lines):
            rows.append((file_id, offset, line))
            if (file_id, i) in repeats:
                rows.append((file_id, offset, line))
            offset += len((line or "").encode("utf-8")) + 1
    return pa.table(
        {
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "offset": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
        }
    )


def write_zone(root: Path) -> str:
    """Write the zone's tables as ``<root>/<table>.parquet``; returns ``root``."""
    root.mkdir(parents=True, exist_ok=True)
    landings = pa.table(
        {
            "file_id": pa.array([r[0] for r in LANDINGS], pa.int64()),
            "dataset": pa.array([r[1] for r in LANDINGS], pa.string()),
            "path": pa.array([r[2] for r in LANDINGS], pa.string()),
            "size_bytes": pa.array([100] * len(LANDINGS), pa.int64()),
            "modified_at": pa.array([r[4] for r in LANDINGS], pa.timestamp("us", tz="UTC")),
            "landed_at": pa.array([r[3] for r in LANDINGS], pa.timestamp("us", tz="UTC")),
            "codec": pa.array([r[5] for r in LANDINGS], pa.string()),
        }
    )
    pq.write_table(landings, root / "landed_files.parquet")
    pq.write_table(_lines_table(CORPUS, REPEATED["corpus"]), root / "corpus_lines.parquet")
    pq.write_table(_lines_table(SCORES, REPEATED["scores"]), root / "score_lines.parquet")
    pq.write_table(_lines_table(PAIRS, REPEATED["pairs"]), root / "pair_lines.parquet")
    return str(root)
