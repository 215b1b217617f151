"""Start offsets of consecutive pieces from their lengths.

A prefix sum over the elements of one array has no linear-time built-in
expression (folding with ``aggregate`` copies the accumulator array at every
step), and a window over exploded pieces would shuffle every text by its id.
This Arrow UDF receives only the lengths and takes one running sum over a whole
batch of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType


@F.arrow_udf(ArrayType(LongType()))
def _line_starts(lengths: pa.Array) -> pa.Array:
    """For lists of line lengths, each line's start when every line is followed by one byte."""
    sizes = lengths.value_lengths().fill_null(0).to_numpy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.concatenate([[0], np.cumsum(lengths.flatten().to_numpy().astype(np.int64) + 1)])
    starts = ends[:-1] - np.repeat(ends[bounds[:-1]], sizes)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(starts), mask=lengths.is_null())


def piece_starts(pieces: Column) -> Column:
    """For an array of strings split at a one-byte separator, each piece's UTF-8 start offset."""
    return _line_starts(F.transform(pieces, lambda p: F.octet_length(p)))
