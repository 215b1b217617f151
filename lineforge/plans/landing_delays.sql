WITH landings AS (
    SELECT DISTINCT file_id, dataset, landed_at, modified_at FROM landed_files
),
delays AS (
    SELECT dataset, epoch_us(landed_at) - epoch_us(modified_at) AS delay FROM landings
)
SELECT dataset, count(*) AS landings, count(*) FILTER (WHERE delay > 86400000000) AS late, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays
GROUP BY dataset
