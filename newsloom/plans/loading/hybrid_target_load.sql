SELECT
    if(received_at < '2025-04-01', 'preferred', 'fallback') AS target,
    site_id,
    count(*) AS row_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM article_records
GROUP BY ALL
