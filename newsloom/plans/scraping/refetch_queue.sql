-- uses page_links
WITH tried AS (
    SELECT site_id, split_part(url, '#', 1) AS story_url, count(*) AS tries, count(html) AS loads
    FROM crawl_pages
    WHERE page_kind = 'article'
    GROUP BY ALL
)
SELECT
    site_id, story_url,
    count(DISTINCT crawl_id) AS linking_crawls,
    min(fetched_at) AS first_linked,
    max(fetched_at) AS last_linked,
    coalesce(tries, 0) AS failed_fetches
FROM page_links
JOIN sites USING (site_id)
LEFT JOIN tried USING (site_id, story_url)
WHERE page_kind IN ('home', 'category') AND contains(story_url, story_pattern) AND coalesce(loads, 0) = 0
GROUP BY ALL
