-- uses crawl_links
SELECT crawl_id, pos, url, title, page_kind, selector
FROM crawl_links
WHERE page_kind = 'home' OR home_links < 50
