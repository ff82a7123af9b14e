-- uses page_links
WITH judged AS (
    SELECT
        fetch_id, anchor_pos, url AS link_url, story_url,
        CASE
            WHEN len(selectors) = 0 THEN NULL
            WHEN href IS NULL THEN 'no_href'
            WHEN NOT contains(url, story_pattern) THEN 'not_story'
            WHEN length(link_text) <= 5 THEN 'short_text'
            ELSE 'usable'
        END AS verdict
    FROM page_links
    JOIN sites USING (site_id)
)
SELECT
    fetch_id,
    count(anchor_pos) AS anchors,
    count(verdict) AS matched,
    count(*) FILTER (verdict = 'no_href') AS no_href,
    count(*) FILTER (verdict = 'not_story') AS not_story,
    count(*) FILTER (verdict = 'short_text') AS short_text,
    count(*) FILTER (verdict = 'usable') - count(DISTINCT link_url) FILTER (verdict = 'usable') AS repeated,
    count(DISTINCT link_url) FILTER (verdict = 'usable') AS kept,
    count(DISTINCT story_url) FILTER (verdict = 'usable') AS kept_stories
FROM crawl_pages
JOIN sites USING (site_id)
LEFT JOIN judged USING (fetch_id)
WHERE page_kind IN ('home', 'category') AND html IS NOT NULL
GROUP BY fetch_id
