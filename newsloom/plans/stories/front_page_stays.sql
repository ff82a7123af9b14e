-- uses listings
SELECT
    site_id,
    story_url,
    arg_min(session_id, turn) AS first_session_id,
    arg_max(session_id, turn) AS last_session_id,
    min(started) AS first_start,
    max(started) AS last_start,
    count(*) AS sessions,
    min(pos) AS best_pos,
    bool_or(is_latest) AS still_listed
FROM (
    SELECT
        *,
        turn - row_number() OVER (PARTITION BY site_id, story_url ORDER BY turn) AS absences,
        turn = max(turn) OVER (PARTITION BY site_id) AS is_latest
    FROM listings
)
GROUP BY site_id, story_url, absences
