"""Text columns as arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column a few texts at a time: number of the first, bounds of all, and their UTF-8 bytes.

    A slice holds at most ``size`` bytes, or one longer text. Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, bounds[at : to + 1] - bounds[at], everything[bounds[at] : bounds[to]]
        at = to
