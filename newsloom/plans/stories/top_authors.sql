-- uses feed
SELECT
    site_id,
    week,
    name AS author_name,
    count(DISTINCT story_url) AS stories,
    rank() OVER (PARTITION BY site_id, week ORDER BY count(DISTINCT story_url) DESC) AS rank
FROM feed
WHERE story_url IS NOT NULL AND name IS NOT NULL
GROUP BY site_id, week, name
QUALIFY rank <= 3
