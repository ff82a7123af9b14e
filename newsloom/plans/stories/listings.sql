-- The stories of each session with their best position, and the session's start and its turn within its site.
-- uses feed
WITH listed AS (
    SELECT
        site_id, session_id, story_url,
        min(pos) AS pos,
        min(min(scraped_time)) OVER (PARTITION BY site_id, session_id) AS started
    FROM feed
    WHERE session_id IS NOT NULL AND story_url IS NOT NULL AND scraped_time IS NOT NULL
    GROUP BY site_id, session_id, story_url
)
SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY started, session_id) AS turn FROM listed
