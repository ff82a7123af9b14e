-- uses feed
SELECT
    site_id,
    session_id,
    replace(strftime(max(scraped_time), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
    count(*) AS articles_count,
    list(struct_pack(url, title, author, description, scraped_at, source) ORDER BY pos) AS articles
FROM (SELECT DISTINCT ON (site_id, session_id, pos) * FROM feed WHERE session_id IS NOT NULL ORDER BY record_id)
GROUP BY ALL
