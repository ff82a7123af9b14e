-- uses feed
SELECT
    site_id,
    story_url,
    coalesce(title, '') AS title,
    coalesce(author, '') AS author,
    coalesce(description, '') AS description,
    record_id,
    min(scraped_time) OVER story AS first_scraped,
    max(scraped_time) OVER story AS last_scraped,
    count(DISTINCT record_id) OVER story AS times_seen
FROM feed
WHERE story_url IS NOT NULL AND scraped_time IS NOT NULL
WINDOW story AS (PARTITION BY site_id, story_url)
QUALIFY row_number() OVER (story ORDER BY scraped_time DESC, record_id DESC) = 1
