-- uses listings
WITH sessions AS (
    SELECT site_id, session_id, started, turn, list(story_url) AS stories FROM listings GROUP BY ALL
), paired AS (
    SELECT
        *,
        lag(session_id) OVER in_turn AS previous_session_id,
        coalesce(lag(stories) OVER in_turn, []) AS previous_stories
    FROM sessions
    WINDOW in_turn AS (PARTITION BY site_id ORDER BY turn)
)
SELECT
    site_id, session_id, started, previous_session_id,
    len(stories) - kept AS added,
    kept,
    len(previous_stories) - kept AS dropped,
    kept / (added + kept + dropped) AS overlap
FROM (SELECT *, len(list_intersect(stories, previous_stories)) AS kept FROM paired)
