-- uses feed
WITH sightings AS (
    SELECT *, min(scraped_time) OVER (PARTITION BY headline, site_id) AS debut
    FROM feed
    WHERE story_url IS NOT NULL AND scraped_time IS NOT NULL AND headline IS NOT NULL
)
SELECT
    headline,
    count(DISTINCT site_id) AS sites,
    count(DISTINCT story_url) AS stories,
    first(site_id ORDER BY debut, site_id) AS first_site_id,
    min(debut) AS first_scraped,
    (epoch_us(max(debut)) - epoch_us(min(debut))) // 1000000 AS spread_seconds
FROM sightings
GROUP BY headline
HAVING count(DISTINCT site_id) > 1
