-- uses story_links
SELECT
    site_id,
    split_part(url, '#', 1) AS story_url,
    count(DISTINCT crawl_id) AS crawls,
    min(pos) AS best_pos,
    max(started_at) AS last_found
FROM story_links
JOIN crawls USING (crawl_id)
GROUP BY ALL
HAVING NOT bool_or(pos < 55)
