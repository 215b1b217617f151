"""Whitespace tokenisation as Spark column expressions.

A token is a maximal run of characters other than the five separator
characters below. Vertical tab, no-break space and zero-width space are
ordinary token characters, and nothing is case-folded or normalised, so the
same text always yields the same bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return, form feed.
SEPARATORS = " \t\n\r\f"

# The separators other than space; they are mapped to a space before splitting.
_NON_SPACE_SEPARATORS = "\t\n\r\f"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null.

    Every separator is first translated to a space, then the text is split on
    a single literal space (a non-regex split) and the empty strings that runs
    of separators leave behind are removed. This stays inside whole-stage
    codegen and avoids a regular expression per row.
    """
    col = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(col, _NON_SPACE_SEPARATORS, " " * len(_NON_SPACE_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def token_count(text: Column | str) -> Column:
    """Number of tokens in ``text``; null text counts zero."""
    tokens = F.coalesce(token_array(text), F.array().cast("array<string>"))
    return F.size(tokens).cast("long")
