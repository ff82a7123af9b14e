WITH modes(mode, keeps_old, takes_new) AS (
    VALUES ('append', true, true), ('replace', false, true), ('fail', true, false)
)
SELECT
    mode,
    if(takes_new, 'loaded', 'refused') AS outcome,
    count(*) FILTER (received_at >= '2025-04-01') AS rows_inserted,
    count(record_id) AS table_total,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM modes
LEFT JOIN article_records ON if(received_at < '2025-04-01', keeps_old, takes_new)
GROUP BY ALL
