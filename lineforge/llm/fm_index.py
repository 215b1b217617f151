"""A compressed full-text index over word sequences: BWT in a wavelet matrix, searched backwards.

All operations work on arrays of patterns at once.
"""

from __future__ import annotations

import numpy as np

#: Suffixes are sorted by so many words; longer patterns can't be searched.
LONGEST = 64


class Bits:
    """A bit string that counts its ones before any position, with one number per 64 bits."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = int(len(bits) - ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Index of ``text``, an array of symbols from 0 (which parts documents) to ``alphabet - 1``."""

    def __init__(self, text: np.ndarray, alphabet: int) -> None:
        order, rank = self._sorted_suffixes(text)
        last = text[order - 1].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.levels: list[Bits] = []
        self.top = max(1, int(alphabet - 1).bit_length())
        for level in range(self.top - 1, -1, -1):
            ones = (last >> level & 1).astype(bool)
            self.levels.append(Bits(ones))
            last = np.concatenate([last[~ones], last[ones]])
        self.base = np.zeros(alphabet, np.int64)
        self.base = self._place(np.arange(alphabet), np.zeros(alphabet, np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, order, length = text.astype(np.int64), np.argsort(text, kind="stable"), 1
        while length < LONGEST:
            follows = np.concatenate([rank[length:], rank[:length]])
            key = rank << 32 | follows
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            length *= 2
        return order, rank

    def _place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of the BWT leads when its symbols are sorted by their bits."""
        for level, bits in zip(range(self.top - 1, -1, -1), self.levels, strict=True):
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, bits.zeros + ones, at - ones)
        return at - self.base[symbols]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of patterns lengthened by a symbol in front."""
        first = self.first[symbols]
        return first + self._place(symbols, low), first + self._place(symbols, high)


def repeated_windows(index: FMIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Mark each start in ``text`` of a window that occurs more than once, for streamed pieces of it.

    A piece is searched backwards from the end of a window as far as it occurs
    again. If the search ends inside the window, every window that holds the
    part found unique is passed over; a search may run over a whole piece first.
    """
    marked = np.zeros(len(text), bool)
    piece = np.flatnonzero(ends - begins >= window)
    start, end = begins[piece], ends[piece]
    stop = end  # the first search covers the whole piece
    at, low, high = stop.copy(), np.zeros(len(piece), np.int64), np.full(len(piece), len(text))
    while len(piece):
        new_low, new_high = index.extend(text[at - 1], low, high)
        again = new_high - new_low >= 2
        at = np.where(again, at - 1, at)
        low, high = np.where(again, new_low, low), np.where(again, new_high, high)
        over = ~again | (at == start)
        if not over.any():
            continue
        done = np.flatnonzero(over)
        length = stop[done] - at[done]
        for i in done[length >= window]:
            marked[at[i] : stop[i] - window + 1] = True
        found_all = at[done] == start[done]
        whole = stop[done] - start[done] > window
        # Next start: behind the marked windows, behind the unique part, or the first window after a failed long search.
        start[done] = np.where(found_all, stop[done] - window + 1, np.where(whole, start[done], at[done]))
        stop = stop.copy()
        stop[done] = start[done] + window
        at[done], low[done], high[done] = stop[done], 0, len(text)
        keep = stop <= end
        piece, start, end, stop, at, low, high = (x[keep] for x in (piece, start, end, stop, at, low, high))
    return marked
