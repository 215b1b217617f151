WITH tokens AS (
    SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents
)
SELECT lang, word, count(*) AS cnt FROM tokens GROUP BY lang, word
