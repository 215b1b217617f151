"""Incremental jobs that keep tables current as files land."""

from lineforge.streaming.incremental import (
    IncrementalIngest,
    WordCountMerge,
    WordCountStream,
    landing_log_stream,
)

__all__ = ["IncrementalIngest", "WordCountMerge", "WordCountStream", "landing_log_stream"]
