WITH judged AS (
    SELECT
        fetch_id,
        strlen(html) AS bytes,
        first(fetch_id) OVER (
            PARTITION BY site_id, page_kind, split_part(url, '#', 1)
            ORDER BY html IS NULL, fetched_at DESC, fetch_id DESC
        ) AS latest_id,
        CASE
            WHEN html IS NULL THEN 'failed'
            WHEN max(fetched_at) OVER (PARTITION BY crawl_id) >= '2025-04-14' THEN 'recent'
            WHEN fetch_id = latest_id THEN 'latest'
            ELSE 'expired'
        END AS outcome
    FROM crawl_pages
)
SELECT
    fetch_id,
    outcome,
    if(outcome = 'expired', NULL, bytes) AS stored_bytes,
    if(outcome = 'expired', bytes, 0) AS freed_bytes,
    if(outcome = 'expired', latest_id, NULL) AS superseded_by
FROM judged
