"""Typed records of the current scores and pairs folders.

Each function returns every line of the folder's current, visible files, parsed
and carrying its reason code, with repeated ``(file_id, offset)`` rows still
present. Callers project the columns they need and then drop the repeats, so
the de-duplicating shuffle carries only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineforge.operators.ingest import parse_int_pairs, parse_label_numbers, rejected, valid
from lineforge.operators.partitioning import spread_many
from lineforge.sources.landing import LandingZone, current_lines

LOCATION = ["file_id", "offset"]


def score_records(zone: LandingZone) -> DataFrame:
    """file_id, offset, line, num, label, reason for the scores folder."""
    return parse_label_numbers(current_lines(zone, "scores"))


def pair_records(zone: LandingZone) -> DataFrame:
    """file_id, offset, line, k1, k2, field, reason for the pairs folder."""
    return parse_int_pairs(current_lines(zone, "pairs"))


def _once(zone: LandingZone, dataset: str, rows: DataFrame) -> DataFrame:
    """``rows`` of the dataset's lines, one per (file_id, offset), with no task comparing more of them as the table grows."""
    return spread_many(rows, zone.count_lines(dataset), *LOCATION).dropDuplicates(LOCATION)


def valid_scores(zone: LandingZone, *cols: str) -> DataFrame:
    """Valid score lines, one row per (file_id, offset), with ``cols``."""
    return _once(zone, "scores", valid_scores_undeduplicated(zone, *cols))


def valid_pairs(zone: LandingZone, *cols: str) -> DataFrame:
    """Valid pair lines, one row per (file_id, offset), with ``cols``."""
    return _once(zone, "pairs", valid_pairs_undeduplicated(zone, *cols))


def valid_pairs_undeduplicated(zone: LandingZone, *cols: str) -> DataFrame:
    """Valid pair lines with location and ``cols``; repeated rows still present."""
    return valid(pair_records(zone)).select(*LOCATION, *cols)


def valid_scores_undeduplicated(zone: LandingZone, *cols: str) -> DataFrame:
    """Valid score lines with location and ``cols``; repeated rows still present."""
    return valid(score_records(zone)).select(*LOCATION, *cols)


def score_rejects(zone: LandingZone) -> DataFrame:
    """Malformed score lines: file_id, offset, line, reason."""
    return rejected(score_records(zone)).select(*LOCATION, "line", "reason").dropDuplicates(LOCATION)


def pair_rejects(zone: LandingZone) -> DataFrame:
    """Malformed pair lines: file_id, offset, line, field, reason."""
    return rejected(pair_records(zone)).select(*LOCATION, "line", "field", "reason").dropDuplicates(LOCATION)
