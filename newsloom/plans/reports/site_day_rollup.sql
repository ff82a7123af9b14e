-- uses feed
SELECT
    ['site_day', 'site', 'day', 'all'][grouping(site_id, day) + 1] AS level,
    site_id,
    day,
    count(*) AS records,
    count(DISTINCT (site_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions,
    count(DISTINCT story_url) AS stories,
    count(*) FILTER (author <> 'By Unknown') AS known_authors,
    avg(coalesce(length(title), 0)) AS avg_title_length,
    avg(coalesce(title_words, 0)) AS avg_title_words
FROM (SELECT DISTINCT *, received_at::date AS day FROM feed)
GROUP BY CUBE (site_id, day)
HAVING count(*) > 0
