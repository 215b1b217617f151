WITH doc_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL)
),
placed AS (
    SELECT doc_id, line,
           CAST(coalesce(sum(strlen(line) + 1) OVER (
               PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS BIGINT) AS line_offset
    FROM doc_lines
),
tokens AS (
    SELECT doc_id, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM placed
)
SELECT doc_id, line_offset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS idx, unnest(toks) AS word
FROM tokens
