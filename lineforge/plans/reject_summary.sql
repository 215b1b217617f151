WITH visible AS (
    SELECT DISTINCT file_id, dataset, path, landed_at
    FROM landed_files
    WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
),
current_landing AS (
    SELECT file_id, dataset
    FROM (
        SELECT file_id, dataset, path,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM visible
    )
    WHERE rn = 1
),
score_rows AS (
    SELECT DISTINCT l.file_id, l."offset", l.line
    FROM score_lines AS l
    WHERE l.file_id IN (SELECT file_id FROM current_landing WHERE dataset = 'scores')
),
pair_rows AS (
    SELECT DISTINCT l.file_id, l."offset", l.line
    FROM pair_lines AS l
    WHERE l.file_id IN (SELECT file_id FROM current_landing WHERE dataset = 'pairs')
),
score_reasons AS (
    SELECT file_id, CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN strpos(line, ' ') = 0 THEN 'missing_field'
        WHEN NOT regexp_full_match(split_part(line, ' ', 2), '[+-]?[0-9]+') THEN 'not_integer'
        WHEN TRY_CAST(split_part(line, ' ', 2) AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason
    FROM score_rows
),
pair_reasons AS (
    SELECT file_id, CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN strpos(line, ' ') = 0 THEN 'missing_field'
        WHEN NOT regexp_full_match(split_part(line, ' ', 1), '[+-]?[0-9]+') THEN 'not_integer'
        WHEN TRY_CAST(split_part(line, ' ', 1) AS INTEGER) IS NULL THEN 'out_of_range'
        WHEN NOT regexp_full_match(split_part(line, ' ', 2), '[+-]?[0-9]+') THEN 'not_integer'
        WHEN TRY_CAST(split_part(line, ' ', 2) AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
    FROM pair_rows
),
rejects AS (
    SELECT 'scores' AS dataset, file_id, reason FROM score_reasons WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'pairs' AS dataset, file_id, reason FROM pair_reasons WHERE reason IS NOT NULL
)
SELECT dataset, reason, count(*) AS lines, count(DISTINCT file_id) AS files
FROM rejects
GROUP BY dataset, reason
