"""The shard formula for integer keys.

A key ``k`` goes to shard ``|w| mod n`` where ``w`` is ``k * 127`` wrapped to a
signed 32-bit integer. The wrap is kept so that shard numbers agree with
writers that multiply in 32-bit arithmetic (keys above 16,909,320 in magnitude
wrap). The absolute value is taken in 64 bits, so ``w = -2147483648`` gives
2147483648 and every key gets a shard in ``0 .. n-1``.

Everything is computed in 64-bit arithmetic: 32-bit overflow raises an error
when ANSI mode is on, and the session's mode belongs to the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the shard formula.
KEY_MULTIPLIER = 127

_TWO_POW_31 = 1 << 31
_TWO_POW_32 = 1 << 32


def wrap_int32(value: Column) -> Column:
    """``value`` (a bigint) reduced to the signed 32-bit range, as a bigint."""
    return F.pmod(value + F.lit(_TWO_POW_31), F.lit(_TWO_POW_32)) - F.lit(_TWO_POW_31)


def bucket_of(key: Column | str, n: int) -> Column:
    """Shard number in ``0 .. n-1`` of an int ``key`` under the formula above."""
    if n < 1:
        raise ValueError(f"number of shards must be at least 1, got {n}")
    k = F.col(key) if isinstance(key, str) else key
    wrapped = wrap_int32(k.cast("long") * F.lit(KEY_MULTIPLIER))
    return (F.abs(wrapped) % F.lit(n)).cast("int")
