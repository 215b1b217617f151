"""Deep-shallow sorting of suffixes with numpy, for many suffixes with long common prefixes.

A multikey quicksort orders the suffixes by their first bytes, eight bytes being
one key. Suffixes that agree so far form groups, and blind tries order these.
The tries of all groups grow together, by one path per group and round: every
suffix is compared once with the group's leader and hangs where it leaves the
leader's path. Those that leave at the same place with the same byte form a
group for the next round.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the quicksort looks at.
SHALLOW = 24


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, zeros behind the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i : i + len(text)]
    return out


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each place belongs to."""
    new = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _shared(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, which share ``depth`` bytes; ``most`` if longer."""
    out = np.empty(len(a), np.int64)
    left, a, b = np.arange(len(a)), a + depth, b + depth
    stop = a + most - depth
    while len(left):
        differ = words[a] ^ words[b]
        going_on = (differ == 0) & (a + 8 < stop)
        if not going_on.all():
            done = ~going_on
            # Leading zero bytes of the difference are bytes in common.
            same = sum((differ[done] < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
            out[left[done]] = np.minimum(a[done] + same - stop[done] + most, most)
            left, a, b, stop = left[going_on], a[going_on], b[going_on], stop[going_on]
        a, b = a + 8, b + 8
    return out


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` ordered by the ``depth`` bytes of ``text`` from each on, and whether each equals the one before.

    All starts need ``depth`` bytes behind them. Equal suffixes stay together in no particular order.
    """
    words = _words(np.concatenate([text, np.zeros(8, np.uint8)]))
    order, equal = starts.copy(), np.zeros(len(starts), bool)
    at = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for seen in range(0, min(SHALLOW, depth - depth % 8), 8):
        key = words[order[at] + seen]
        by = np.lexsort((key, group))
        order[at], key = order[at][by], key[by]
        group = _runs(group[by], key)
        shared = np.bincount(group)[group] > 1
        at, group = at[shared], group[shared]
    known = np.full(len(at), min(SHALLOW, depth - depth % 8))
    while len(at):
        first = np.concatenate([[True], group[1:] != group[:-1]])
        leader = order[at][np.flatnonzero(first)[np.cumsum(first) - 1]]
        common = _shared(words, order[at], leader, known, depth)
        leaves = common < depth
        # Where a suffix leaves the leader's path, its own byte and the leader's tell the side.
        here = np.where(leaves, common, 0)
        own, other = text[order[at] + here].astype(np.int64), text[leader + here].astype(np.int64)
        place = np.where(leaves, np.where(own < other, common, 2 * depth - common) * 256 + own, depth * 256)
        key = _runs(group) * (2 * depth + 1) * 256 + place
        by = np.argsort(key, kind="stable")
        order[at], key, common, leaves = order[at][by], key[by], common[by], leaves[by]
        again = np.concatenate([[False], key[1:] == key[:-1]])
        equal[at[again & ~leaves]] = True
        group = _runs(key)
        going_on = leaves & (np.bincount(group)[group] > 1)
        at, group, known = at[going_on], group[going_on], common[going_on] + 1
    return order, equal
