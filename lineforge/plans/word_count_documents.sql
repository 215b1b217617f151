WITH tokens AS (
    SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents
),
counts AS (
    SELECT word, count(*) AS cnt FROM tokens GROUP BY word
)
SELECT word, cnt, row_number() OVER (ORDER BY word DESC) AS pos FROM counts
