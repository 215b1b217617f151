"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

Words are runs of bytes other than space, tab, LF, VT, FF and CR. A word's hash
is a difference of prefix sums, so a batch takes a fixed number of array
operations whatever the lengths of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is taken alone.
SLICE_BYTES = 1 << 19
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_CODES = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task derives from a batch at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Words(NamedTuple):
    """Words of texts ``first`` .. ``first + len(bounds) - 2`` of a column; text i has words bounds[i]:bounds[i+1]."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(of: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0], have = 1, 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(of, have, 2**64))
        have += more
    return out


_tables = {"up": _powers(_BASE, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def _table(name: str, n: int) -> np.ndarray:
    if len(_tables[name]) < n:
        _tables[name] = _powers(_BASE if name == "up" else _INVERSE, max(n, SLICE_BYTES + 1))
    return _tables[name]


def column_words(texts: pa.Array, fold: bool) -> Iterator[Words]:
    """Words of a string column in slices; ``fold`` treats A-Z as a-z. Null texts have no words."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        data, starts = everything[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        space = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[starts] = True
        before = np.concatenate([[True], space])
        after = np.concatenate([space, [True]])
        begins = np.flatnonzero(~space & (before[:-1] | edge[:-1]))
        ends = np.flatnonzero(~space & (after[1:] | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _CODES)[data] * _table("up", len(data) + 1)[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[begins]) * _table("down", len(data) + 1)[begins])
        yield Words(at, np.searchsorted(begins, starts), hashes, begins, ends, data)
        at = to


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; none for fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * np.uint64(0xFF51AFD7ED558CCD) + hashes[j : j + count]
    return mixed(out)
