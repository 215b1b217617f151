"""Column expressions shared by the operators: tokens, record fields, shards, piece offsets."""

from lineforge.functions.buckets import bucket_of, wrap_int32
from lineforge.functions.offsets import piece_starts
from lineforge.functions.records import (
    MISSING_FIELD,
    NOT_INTEGER,
    NULL_LINE,
    OUT_OF_RANGE,
    REASONS,
    field,
    integer_problem,
    integer_value,
    leading_fields,
)
from lineforge.functions.tokens import SEPARATORS, token_array, token_count

__all__ = [
    "MISSING_FIELD",
    "NOT_INTEGER",
    "NULL_LINE",
    "OUT_OF_RANGE",
    "REASONS",
    "SEPARATORS",
    "bucket_of",
    "field",
    "integer_problem",
    "integer_value",
    "leading_fields",
    "piece_starts",
    "token_array",
    "token_count",
    "wrap_int32",
]
