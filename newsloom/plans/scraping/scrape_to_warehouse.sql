-- uses story_links
SELECT
    crawl_id, url, title,
    source_name AS source,
    length(title) AS title_length,
    len(regexp_extract_all(title, '[^ ]+')) AS title_word_count,
    session_prefix || '_session_' || strftime(finished_at, '%Y%m%d_%H%M%S') AS session_id,
    replace(strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
    count(*) OVER (PARTITION BY crawl_id) AS articles_count
FROM story_links
JOIN crawls USING (crawl_id)
JOIN sites USING (site_id)
WHERE finished_at IS NOT NULL AND pos < 55
