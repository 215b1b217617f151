"""A prefix that very many signatures share is compared in bounded parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lineforge.llm import near_duplicates


def test_hot_prefix_after_others_is_cut_into_linked_parts(monkeypatch):
    near = np.concatenate([[1, 1, 2], np.full(20_000, 3), [4, 4]])
    short = bytes(near_duplicates.VALUES)
    rows = pa.record_batch(
        {
            "tree": np.zeros(len(near), np.int32),
            "near": near,
            "node": np.arange(len(near)),
            "size": np.full(len(near), 9),
            "short": pa.array([short] * len(near), pa.binary()),
        }
    )
    sizes, stars = [], near_duplicates._stars
    monkeypatch.setattr(near_duplicates, "_stars", lambda nodes, *rest: sizes.append(len(nodes)) or stars(nodes, *rest))
    edges = [edge for batch in near_duplicates._neighbours(iter([rows])) for edge in zip(*(c.to_pylist() for c in batch.columns))]
    assert max(sizes) <= near_duplicates.TOGETHER
    root = list(range(len(near)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in edges:
        root[find(a)] = find(b)
    assert len({(find(i), int(n)) for i, n in enumerate(near)}) == len({find(i) for i in range(len(near))}) == 4
