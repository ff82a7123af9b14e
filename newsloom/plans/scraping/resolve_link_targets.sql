-- uses page_links
SELECT fetch_id, anchor_pos, url, coalesce(contains(url, story_pattern), false) AS is_story
FROM page_links
LEFT JOIN sites USING (site_id)
WHERE href IS NOT NULL
