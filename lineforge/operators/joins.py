"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is broadcast to every executor. Lookup tables here
# are a few columns wide, so this keeps a broadcast in the tens of megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``small`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned unhinted, so the join shuffles both sides (sort-merge or shuffled
    hash join, with adaptive execution free to re-plan and to split skewed
    partitions).
    """
    return F.broadcast(small) if has_at_most(small, max_rows) else small


def join_bounded(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only within the bound."""
    return large.join(bounded_broadcast(small, max_rows), on=on, how=how)
