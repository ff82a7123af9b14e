-- uses feed
WITH bylines AS (
    SELECT DISTINCT
        record_id, site_id, story_url, author, received_at,
        string_split(name, ',')
            .list_transform(lambda part: trim(part, ' '))
            .list_filter(lambda part: part NOT IN ('', 'Unknown'))
            .list_distinct()
            .list_sort() AS names
    FROM feed
)
SELECT
    site_id,
    author_name,
    count(*) AS records,
    count(*) FILTER (len(names) > 1) AS shared_records,
    count(DISTINCT story_url) AS stories,
    count(DISTINCT author) AS byline_forms,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM (SELECT *, unnest(names) AS author_name FROM bylines)
GROUP BY ALL
