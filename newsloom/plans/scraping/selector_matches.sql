-- uses page_links
SELECT fetch_id, anchor_pos, unnest(selectors) AS selector, href, link_text
FROM page_links
WHERE page_kind IN ('home', 'category')
