WITH receipts AS (
    SELECT
        site_id, record_id, received_at,
        epoch_us(max(received_at) OVER ()) - epoch_us(received_at) AS age,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY site_id ORDER BY received_at)) AS gap
    FROM article_records
)
SELECT
    site_id,
    source_name,
    count(DISTINCT record_id) AS records,
    max(received_at) AS last_received,
    min(age) // 1000000 AS silent_seconds,
    max(nullif(gap, 0)) // 1000000 AS longest_gap_seconds,
    CASE WHEN records = 0 THEN 'never' WHEN silent_seconds > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM sites
LEFT JOIN receipts USING (site_id)
GROUP BY site_id, source_name
