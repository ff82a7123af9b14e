-- uses extract_cache_reuse
-- uses file_records
WITH stale_runs AS (
    SELECT run_id, served_file_id, file_id AS fresh_file_id, if(row_limit > 0, row_limit, 20) AS taken
    FROM extract_cache_reuse
    JOIN flow_runs USING (run_id)
    WHERE stale
), stories AS (
    SELECT
        run_id,
        nullif(split_part(url, '#', 1), '') AS story_url,
        bool_or(file_id = served_file_id) AS was_served,
        bool_or(file_id = fresh_file_id) AS is_fresh
    FROM stale_runs
    LEFT JOIN file_records ON file_id IN (served_file_id, fresh_file_id) AND pos < taken
    GROUP BY ALL
)
SELECT
    run_id,
    count(story_url) FILTER (was_served) AS served_stories,
    count(story_url) FILTER (is_fresh) AS fresh_stories,
    count(story_url) FILTER (NOT was_served) AS missed_stories
FROM stories
GROUP BY run_id
