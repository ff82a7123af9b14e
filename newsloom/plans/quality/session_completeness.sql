WITH sessions AS (
    SELECT
        site_id,
        session_id,
        count(*) AS delivered_rows,
        count(*) - count(DISTINCT record_id) AS repeated_rows,
        count(DISTINCT pos) AS positions,
        count(DISTINCT record_id) - count(DISTINCT pos) AS resent_records,
        max(pos) AS last_pos,
        list(DISTINCT pos) AS delivered
    FROM article_records
    WHERE session_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delivered, lost), len(lost) AS missing_positions, lost[1] AS first_missing_pos, lost = [] AS complete
FROM (SELECT *, list_filter(range(last_pos + 1), lambda pos: pos NOT IN delivered) AS lost FROM sessions)
