-- uses feed
WITH positions AS (
    SELECT DISTINCT ON (site_id, session_id, pos) site_id, session_id, pos, scraped_time FROM feed ORDER BY record_id
), moves AS (
    SELECT
        earlier.site_id,
        epoch_us(later.scraped_time) - epoch_us(earlier.scraped_time) AS micros,
        micros / 1e6 AS seconds
    FROM positions AS earlier
    JOIN positions AS later
        ON later.site_id = earlier.site_id AND later.session_id = earlier.session_id AND later.pos = earlier.pos + 1
)
SELECT
    site_id,
    count(*) AS steps,
    avg(micros) / 1e6 AS mean_seconds,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds,
    max(seconds) AS max_seconds,
    count(*) FILTER (seconds > 10) AS slow_steps
FROM moves
WHERE seconds IS NOT NULL
GROUP BY site_id
