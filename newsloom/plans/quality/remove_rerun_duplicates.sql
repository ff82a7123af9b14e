SELECT record_id, site_id, session_id, pos, url, title, received_at, count(*) OVER copies - 1 AS copies_removed
FROM article_records
WINDOW copies AS (PARTITION BY site_id, session_id, pos, if(session_id IS NULL, record_id, NULL))
QUALIFY row_number() OVER (copies ORDER BY record_id) = 1
