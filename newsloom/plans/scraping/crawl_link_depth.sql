-- uses page_links
WITH RECURSIVE used AS (
    SELECT crawl_id, CASE WHEN page_kind = 'article' THEN split_part(url, '#', 1) END AS page, max(fetch_id) AS fetch_id
    FROM crawl_pages
    WHERE page_kind IN ('home', 'article') AND html IS NOT NULL
    GROUP BY ALL
), edges AS (
    SELECT DISTINCT crawl_id, page, story_url
    FROM used
    JOIN page_links USING (crawl_id, fetch_id)
    JOIN crawls USING (crawl_id)
    JOIN sites ON sites.site_id = crawls.site_id
    WHERE contains(story_url, story_pattern)
), walks AS (
    SELECT crawl_id, story_url, 1::bigint AS clicks FROM edges WHERE page IS NULL
    UNION
    SELECT edges.crawl_id, edges.story_url, clicks + 1
    FROM walks
    JOIN edges ON edges.crawl_id = walks.crawl_id AND edges.page = walks.story_url
    JOIN (SELECT crawl_id, count(*) AS size FROM used GROUP BY ALL) AS sizes ON sizes.crawl_id = walks.crawl_id
    WHERE clicks < size
)
SELECT walks.crawl_id, story_url, min(clicks) AS depth, page IS NOT NULL AS has_page
FROM walks
LEFT JOIN used ON used.crawl_id = walks.crawl_id AND page = story_url
GROUP BY ALL
