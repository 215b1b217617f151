"""DataFrame-to-DataFrame operators: ingestion, tokens, grouping, ordering, joins."""
