WITH visible AS (
    SELECT DISTINCT file_id, dataset, path, landed_at
    FROM landed_files
    WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
),
current_landing AS (
    SELECT file_id, path
    FROM (
        SELECT file_id, dataset, path,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM visible
    )
    WHERE rn = 1 AND dataset = 'corpus'
),
lines AS (
    SELECT DISTINCT l.file_id, l."offset", l.line
    FROM corpus_lines AS l
    WHERE l.file_id IN (SELECT file_id FROM current_landing)
),
sizes AS (
    SELECT file_id, count(*) AS lines,
           sum(coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0)) AS tokens
    FROM lines GROUP BY file_id
)
SELECT c.path, c.file_id, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, CAST(coalesce(s.tokens, 0) AS BIGINT) AS tokens
FROM current_landing AS c LEFT JOIN sizes AS s USING (file_id)
