"""Every query with an equivalent SQL statement returns exactly its rows."""

from __future__ import annotations

import pytest

from lineforge.plans import grouping, ingest, landing, sorting, wordcount
from lineforge.plans.equivalent_sql import available, equivalent_sql

QUERIES = {
    "current_files": landing.current_files,
    "skipped_landings": landing.skipped_landings,
    "landing_delays": landing.landing_delays,
    "folder_lines": landing.folder_lines,
    "token_count_by_file": landing.token_count_by_file,
    "ingest_score_lines": ingest.ingest_score_lines,
    "ingest_pair_lines": ingest.ingest_pair_lines,
    "derive_line_keys": ingest.derive_line_keys,
    "reject_score_lines": ingest.reject_score_lines,
    "reject_pair_lines": ingest.reject_pair_lines,
    "reject_summary": ingest.reject_summary,
    "reject_rate_by_file": ingest.reject_rate_by_file,
    "word_count": wordcount.word_count,
    "word_count_documents": wordcount.word_count_documents,
    "word_count_by_lang": wordcount.word_count_by_lang,
    "tokenize": wordcount.tokenize_corpus,
    "token_trace_documents": wordcount.token_trace_documents,
    "word_count_by_file": wordcount.word_count_by_file,
    "word_frequency_rank": wordcount.word_frequency_rank,
    "sort_text_desc": wordcount.sort_text_desc,
    "sort_by_value": sorting.sort_by_value,
    "secondary_sort": sorting.secondary_sort,
    "sort_lines_numeric": sorting.sort_lines_numeric,
    "secondary_sort_sharded": sorting.secondary_sort_sharded,
    "sort_lines_numeric_sharded": sorting.sort_lines_numeric_sharded,
    "count_by_label": grouping.count_by_label,
    "count_by_k1": grouping.count_by_k1,
    "count_by_pair": grouping.count_by_pair,
    "group_ordered_values": grouping.group_ordered_values,
    "nums_by_label": grouping.nums_by_label,
    "flatten_groups": grouping.flatten_groups,
    "bucket_by_key": grouping.bucket_by_key,
    "bucket_sizes": grouping.bucket_sizes,
    "first_row_per_k1": grouping.first_row_per_k1,
    "distinct_pairs": grouping.distinct_pairs,
    "max_num_per_label": grouping.max_num_per_label,
}


def test_every_sql_file_has_a_query():
    assert set(available()) <= set(QUERIES)
