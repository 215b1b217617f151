"""Field extraction and strict integer parsing for space-separated records.

Records are split at single literal spaces, never at runs of white space and
never through a CSV parser, so two spaces make an empty field and a tab is an
ordinary character. A numeric field is valid only if it is an optional sign
followed by ASCII digits whose value fits the target width; Spark's plain cast
would trim white space and accept decimals, so the text is checked first.

Every parse yields a value plus a reason code; the reason is null for valid
input. Reasons, in the order they are checked:

``null_line``      the line itself is null
``missing_field``  the line has no space, so the second field is absent
``not_integer``    the field is empty or not an optional sign then ASCII digits
``out_of_range``   the digits do not fit the target integer width
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_LINE = "null_line"
MISSING_FIELD = "missing_field"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"

# Reason codes in the order in which they are checked.
REASONS = (NULL_LINE, MISSING_FIELD, NOT_INTEGER, OUT_OF_RANGE)

# An optional sign and one or more ASCII digits, anchored at both ends.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_fields(line: Column | str) -> Column:
    """Array of at most three parts: field 0, field 1 and the unsplit rest.

    ``split`` with a one-character pattern takes the JVM's non-regex fast
    path; the limit keeps trailing text in one piece instead of splitting it.
    """
    return F.split(_as_col(line), " ", 3)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` of an array from :func:`leading_fields`, or null."""
    return F.get(parts, index)


def integer_value(text: Column, type_name: str) -> Column:
    """Value of ``text`` as ``type_name`` if it is a valid integer, else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def integer_problem(text: Column, type_name: str) -> Column:
    """Reason code for ``text`` as an integer field, null when it is valid.

    A null ``text`` is reported as ``missing_field``.
    """
    return (
        F.when(text.isNull(), F.lit(MISSING_FIELD))
        .when(~text.rlike(_INTEGER_TEXT), F.lit(NOT_INTEGER))
        .when(text.try_cast(type_name).isNull(), F.lit(OUT_OF_RANGE))
    )
