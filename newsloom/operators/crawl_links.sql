-- The usable links of each crawl's last home and category page, numbered in the order of their discovery.
-- uses page_links
WITH first_sightings AS (
    SELECT crawl_id, page_kind, selectors[1] AS selector, anchor_pos, url, story_url, link_text[:200] AS title
    FROM page_links
    JOIN crawls USING (crawl_id)
    JOIN sites ON sites.site_id = crawls.site_id
    WHERE fetch_id IN (SELECT max(fetch_id) FROM crawl_pages WHERE html IS NOT NULL GROUP BY crawl_id, page_kind)
        AND page_kind IN ('home', 'category')
        AND len(selectors) > 0
        AND contains(url, story_pattern)
        AND length(link_text) > 5
    QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_kind DESC, selector, anchor_pos) = 1
)
SELECT
    *,
    row_number() OVER (PARTITION BY crawl_id ORDER BY page_kind DESC, selector, anchor_pos) - 1 AS pos,
    count(*) FILTER (page_kind = 'home') OVER (PARTITION BY crawl_id) AS home_links
FROM first_sightings
