-- uses feed
WITH timed AS (
    SELECT DISTINCT
        *,
        date_trunc('hour', scraped_time) AS hour_start,
        received_at > hour_start + INTERVAL 2 HOURS AS late
    FROM feed
    WHERE scraped_time IS NOT NULL
)
SELECT
    site_id,
    hour_start,
    count(*) FILTER (NOT late) AS records,
    count(*) FILTER (late) AS late_records,
    count(*) FILTER (NOT late AND url IS NULL) AS null_urls,
    count(*) FILTER (NOT late AND title IS NULL) AS null_titles,
    count(*) FILTER (NOT late AND name IS NULL) AS unknown_authors,
    records >= 10 AND unknown_authors > records / 2 AS alert
FROM timed
GROUP BY site_id, hour_start
