-- uses story_links
-- uses page_metadata
WITH article_pages AS (
    SELECT crawl_id, split_part(url, '#', 1) AS story_url, fetched_at, author, description
    FROM crawl_pages
    JOIN page_metadata USING (fetch_id)
    WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, story_url ORDER BY fetch_id DESC) = 1
)
SELECT
    crawl_id, pos, url, title,
    coalesce(author, 'By Unknown') AS author,
    coalesce(description, '') AS description,
    replace(strftime(coalesce(fetched_at, started_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS scraped_at,
    source_name AS source
FROM (SELECT *, split_part(url, '#', 1) AS story_url FROM story_links WHERE pos < 55)
JOIN crawls USING (crawl_id)
JOIN sites USING (site_id)
LEFT JOIN article_pages USING (crawl_id, story_url)
