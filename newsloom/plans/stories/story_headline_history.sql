-- uses feed
WITH marked AS (
    SELECT
        *,
        headline IS DISTINCT FROM lag(headline) OVER in_order AS is_change,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY site_id, story_url) AS size
    FROM (SELECT DISTINCT * FROM feed WHERE story_url IS NOT NULL AND scraped_time IS NOT NULL AND headline IS NOT NULL)
    WINDOW in_order AS (PARTITION BY site_id, story_url ORDER BY scraped_time, record_id)
)
SELECT
    site_id,
    story_url,
    row_number() OVER versions AS version_no,
    title,
    scraped_time AS valid_from,
    lead(scraped_time) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, size + 1) - place AS sightings
FROM marked
WHERE is_change
WINDOW versions AS (PARTITION BY site_id, story_url ORDER BY place)
