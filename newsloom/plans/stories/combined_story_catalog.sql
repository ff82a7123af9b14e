-- uses file_records
WITH sightings AS (
    SELECT 'files' AS input, site_id, url, title, scraped_at FROM file_records
    UNION ALL
    SELECT 'envelopes', site_id, article.url, article.title, article.scraped_at
    FROM (SELECT site_id, unnest(articles) AS article FROM session_envelopes)
    UNION ALL
    SELECT 'records', site_id, url, title, scraped_at FROM (SELECT DISTINCT * FROM article_records)
), timed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(scraped_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND scraped_at NOT LIKE '0000%'
            THEN try_cast(scraped_at AS timestamp)
        END AS scraped_time
    FROM sightings
)
SELECT
    site_id,
    split_part(url, '#', 1) AS story_url,
    count(*) FILTER (input = 'files') AS in_files,
    count(*) FILTER (input = 'envelopes') AS in_envelopes,
    count(*) FILTER (input = 'records') AS in_records,
    min(scraped_time) AS first_scraped,
    max(scraped_time) AS last_scraped,
    first(title ORDER BY scraped_time DESC, title)
        FILTER (scraped_time IS NOT NULL AND regexp_matches(title, '[^\t-\r\x1c-\x1f\x85\pZ]')) AS title
FROM timed
WHERE length(story_url) > 0
GROUP BY ALL
