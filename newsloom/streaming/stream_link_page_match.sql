-- uses page_links
-- uses page_metadata
WITH links AS (
    SELECT DISTINCT fetch_id, crawl_id, fetched_at, story_url
    FROM page_links
    JOIN sites USING (site_id)
    WHERE page_kind IN ('home', 'category') AND contains(story_url, story_pattern)
), article_pages AS (
    SELECT fetch_id, crawl_id, fetched_at, split_part(url, '#', 1) AS story_url, description
    FROM crawl_pages
    JOIN page_metadata USING (fetch_id)
    WHERE html IS NOT NULL
)
SELECT DISTINCT ON (link.fetch_id, link.story_url)
    link.fetch_id AS index_fetch_id,
    link.story_url,
    page.fetch_id AS page_fetch_id,
    coalesce(description, '') AS description
FROM links AS link
LEFT JOIN article_pages AS page
    ON page.crawl_id = link.crawl_id
    AND page.story_url = link.story_url
    AND page.fetched_at BETWEEN link.fetched_at AND link.fetched_at + INTERVAL 600 SECONDS
ORDER BY page.fetched_at, page.fetch_id
