-- uses crawl_links
SELECT
    crawl_id, pos, url, title,
    'By Unknown' AS author,
    '' AS description,
    count(*) OVER (PARTITION BY crawl_id) AS session_size
FROM crawl_links
WHERE (page_kind = 'home' OR home_links < 70) AND pos < 70
QUALIFY pos >= 55
