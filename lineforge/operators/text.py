"""Token generators over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.offsets import piece_starts
from lineforge.functions.tokens import token_array
from lineforge.operators.joins import bounded_broadcast, has_at_most
from lineforge.operators.scratch import materialize


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = (), word: str = "word") -> DataFrame:
    """One row per token of ``col``: the ``keep`` columns, ``idx`` and ``word``.

    ``idx`` is the 0-based position of the token within its text. Null, blank
    and white-space-only text give no rows.
    """
    return df.select(*keep, F.posexplode(token_array(col)).alias("idx", word))


def words(df: DataFrame, col: str, word: str = "word") -> DataFrame:
    """One row per token of ``col`` with the single column ``word``."""
    return df.select(F.explode(token_array(col)).alias(word))


def split_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per LF-separated line of each text, with its byte offset.

    Columns: ``id_col``, ``line_offset`` (UTF-8 bytes before the line, each
    earlier LF counting one) and ``line``. A CR stays part of its line and blank
    lines still advance the offset. Null text gives no rows.

    Offsets are computed inside each row from the lines' byte lengths, so the
    texts are never shuffled.
    """
    parts = F.split(F.col(text_col), "\n")
    placed = F.arrays_zip(parts.alias("line"), piece_starts(parts).alias("line_offset"))
    return df.select(id_col, F.explode(placed).alias("__piece")).select(
        id_col, F.col("__piece.line_offset").alias("line_offset"), F.col("__piece.line").alias("line")
    )


def token_trace(df: DataFrame, id_col: str, text_col: str, with_line: bool = False) -> DataFrame:
    """One row per token: ``id_col``, ``line_offset``, [``line``,] ``idx``, ``word``."""
    lines = split_lines(df, id_col, text_col)
    keep = [id_col, "line_offset"] + (["line"] if with_line else [])
    return tokenize(lines, "line", keep=keep)


_COPIES = "__copies"


def weighted_lines(
    lines: DataFrame,
    keys: Sequence[str],
    max_repeated: int | None = None,
) -> DataFrame:
    """``lines`` plus a ``weight`` column so that summed weights count each distinct line once.

    ``lines`` may repeat rows, and rows equal on ``keys`` are copies of one line.
    Instead of shuffling every line's text to drop the copies, only the keys are
    shuffled (with partial aggregation) to find the lines that occur more than
    once. Every row then has weight 1, and each repeated line appears once more
    with weight ``1 - copies``. The repeated keys are broadcast when there are at
    most ``max_repeated`` of them (default: the broadcast bound); beyond that the
    copies are dropped with an ordinary de-duplicating shuffle and every weight
    is 1.
    """
    bound = {} if max_repeated is None else {"max_rows": max_repeated}
    repeated = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COPIES)).where(F.col(_COPIES) > 1)
    repeated = materialize(repeated, "repeated-lines")
    one = F.lit(1).cast("long").alias("weight")
    if not has_at_most(repeated, **bound):
        return lines.dropDuplicates().select("*", one)
    once_each = lines.join(F.broadcast(repeated), list(keys)).dropDuplicates()
    extra = once_each.select(*lines.columns, (F.lit(1) - F.col(_COPIES)).cast("long").alias("weight"))
    return lines.select("*", one).unionByName(extra)


def once_each(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lines`` without copies: rows equal on ``keys``, which are equal in full.

    Only the keys are shuffled to find the repeated ones. All other lines pass as
    they are, so their text isn't shuffled.
    """
    repeated = lines.groupBy(*keys).count().where("count > 1").select(*keys)
    repeated = bounded_broadcast(materialize(repeated, "repeated-lines"))
    copies = lines.join(repeated, list(keys), "left_semi").dropDuplicates(list(keys))
    return lines.join(repeated, list(keys), "left_anti").unionByName(copies)
