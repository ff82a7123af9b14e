WITH marked AS (
    SELECT
        *,
        received_at > lag(received_at) OVER (PARTITION BY site_id, session_id ORDER BY received_at)
            + INTERVAL 600 SECONDS AS after_silence
    FROM (SELECT DISTINCT * FROM article_records WHERE session_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY site_id, session_id ORDER BY received_at) AS delivery
    FROM marked
)
SELECT
    site_id,
    session_id,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    count(*) AS records,
    count(DISTINCT pos) AS articles_count,
    min(pos) AS first_pos,
    max(pos) AS last_pos,
    count(*) FILTER (author <> 'By Unknown') AS known_authors
FROM numbered
GROUP BY site_id, session_id, delivery
