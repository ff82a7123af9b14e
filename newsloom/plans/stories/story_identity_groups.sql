-- uses feed
WITH RECURSIVE addresses AS (
    SELECT site_id, story_url, min(record_id) AS first_record FROM feed WHERE story_url IS NOT NULL GROUP BY ALL
), texts AS (
    SELECT DISTINCT site_id, story_url, title, description
    FROM feed
    WHERE story_url IS NOT NULL AND title <> '' AND description <> ''
), reachable AS (
    SELECT site_id, story_url AS origin, story_url FROM addresses
    UNION
    SELECT site_id, origin, other.story_url
    FROM reachable
    JOIN texts AS own USING (site_id, story_url)
    JOIN texts AS other USING (site_id, title, description)
)
SELECT site_id, origin AS story_url, arg_min(story_url, first_record) AS canonical_url, count(*) AS group_size
FROM reachable
JOIN addresses USING (site_id, story_url)
GROUP BY site_id, origin
