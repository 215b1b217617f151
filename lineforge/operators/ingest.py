"""Strict ingestion of space-separated text records into typed tables.

Two record shapes are supported:

* label-number lines ``label number[ rest]``: ``label`` is the text before the
  first space (possibly empty), ``number`` a signed 64-bit integer;
* integer-pair lines ``k1 k2[ rest]``: two signed 32-bit integers.

Every line gets a reason code (null when the line is valid; see
``lineforge.functions.records``), so a single pass both fills the typed table
and the quarantine. Validity depends on the line alone, never on other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.records import (
    NULL_LINE,
    field,
    integer_problem,
    integer_value,
    leading_fields,
)

# Flag column: true when every parsed value of the line is present.
PARSED = "__parsed"


def _problem_struct(field_name: Column, reason: Column) -> Column:
    return F.struct(field_name.cast("string").alias("field"), reason.cast("string").alias("reason"))


def parse_label_numbers(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``num long``, ``label string`` and ``reason string`` to ``df``."""
    parts = leading_fields(line)
    number = field(parts, 1)
    reason = F.when(F.col(line).isNull(), F.lit(NULL_LINE)).otherwise(integer_problem(number, "long"))
    num = integer_value(number, "long")
    return df.withColumns({"num": num, "label": field(parts, 0), "reason": reason, PARSED: num.isNotNull()})


def parse_int_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``k1 int``, ``k2 int``, ``field string`` and ``reason string`` to ``df``.

    Checks run in order and the first failure is reported: null line; no
    space (field ``k2``, ``missing_field``); ``k1`` not an integer or out of
    range; then the same for ``k2``.
    """
    parts = leading_fields(line)
    k1_text = field(parts, 0)
    k2_text = field(parts, 1)
    k1_problem = integer_problem(k1_text, "int")
    k2_problem = integer_problem(k2_text, "int")
    problem = (
        F.when(F.col(line).isNull(), _problem_struct(F.lit(None), F.lit(NULL_LINE)))
        .when(k2_text.isNull(), _problem_struct(F.lit("k2"), k2_problem))
        .when(k1_problem.isNotNull(), _problem_struct(F.lit("k1"), k1_problem))
        .when(k2_problem.isNotNull(), _problem_struct(F.lit("k2"), k2_problem))
    )
    k1 = integer_value(k1_text, "int")
    k2 = integer_value(k2_text, "int")
    return (
        df.withColumns({"k1": k1, "k2": k2, "__problem": problem, PARSED: k1.isNotNull() & k2.isNotNull()})
        .withColumns({"field": F.col("__problem.field"), "reason": F.col("__problem.reason")})
        .drop("__problem")
    )


def valid(parsed: DataFrame) -> DataFrame:
    """Rows whose line parsed, without the quarantine columns.

    A line is valid exactly when all its parsed values are non-null, which is
    cheaper to test than the reason code.
    """
    return parsed.where(F.col(PARSED)).drop("reason", "field", PARSED)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows whose line is malformed, with their reason."""
    return parsed.where(~F.col(PARSED)).drop(PARSED)


class MalformedLineError(ValueError):
    """A strict run met a malformed line; the message names it."""


def require_all_valid(parsed: DataFrame, location: list[str], line: str = "line") -> None:
    """Raise :class:`MalformedLineError` naming one malformed line, if any.

    Runs one bounded job (it stops at the first malformed row it is handed),
    before any output is written.
    """
    bad = rejected(parsed).select(*location, line, "reason").limit(1).collect()
    if bad:
        row = bad[0].asDict()
        where = ", ".join(f"{c}={row[c]!r}" for c in location)
        raise MalformedLineError(f"malformed line at {where}: {row[line]!r} ({row['reason']})")


def _fail_on_problem(parsed: DataFrame, line: str) -> Column:
    message = F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "), F.coalesce(F.col(line), F.lit("<null>")))
    return F.when(F.col("reason").isNotNull(), F.raise_error(message))


def ingest_label_numbers(df: DataFrame, line: str = "line") -> DataFrame:
    """``num long``, ``label string`` for every line; a malformed line fails the job.

    The check runs inside the plan (``raise_error``), so the job fails when the
    parsed columns are computed, naming the line. Use :func:`parse_label_numbers`
    with :func:`valid` / :func:`rejected` to quarantine instead.
    """
    parsed = parse_label_numbers(df, line)
    num = F.coalesce(_fail_on_problem(parsed, line).cast("long"), F.col("num"))
    return parsed.select(num.alias("num"), F.col("label"))


def ingest_int_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """``k1 int``, ``k2 int`` for every line; a malformed line fails the job."""
    parsed = parse_int_pairs(df, line)
    k1 = F.coalesce(_fail_on_problem(parsed, line).cast("int"), F.col("k1"))
    return parsed.select(k1.alias("k1"), F.col("k2"))


def derive_line_keys(df: DataFrame, line: str = "line") -> DataFrame:
    """``df`` with the integer keys ``k1``, ``k2`` of ``line`` added; malformed lines fail."""
    parsed = parse_int_pairs(df, line)
    k1 = F.coalesce(_fail_on_problem(parsed, line).cast("int"), F.col("k1"))
    return parsed.withColumn("k1", k1).drop("reason", "field", PARSED)
