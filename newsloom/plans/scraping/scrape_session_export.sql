-- uses scrape_articles
SELECT
    crawl_id,
    session_prefix || '_session_' || strftime(finished_at, '%Y%m%d_%H%M%S') AS session_id,
    replace(strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
    count(url) AS articles_count,
    count(*) FILTER (author <> 'By Unknown') AS known_authors,
    coalesce(list(url ORDER BY pos) FILTER (url IS NOT NULL), []) AS urls
FROM crawls
JOIN sites USING (site_id)
LEFT JOIN scrape_articles USING (crawl_id)
WHERE finished_at IS NOT NULL
GROUP BY ALL
