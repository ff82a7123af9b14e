WITH RECURSIVE queued AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY api_url, if(row_limit > 0, row_limit, 20)) AS entry,
        row_number() OVER (PARTITION BY api_url, if(row_limit > 0, row_limit, 20) ORDER BY requested_at, run_id) AS turn
    FROM flow_runs
), decided AS (
    SELECT DISTINCT entry, 0::bigint AS turn, NULL::struct(run_id bigint, file_id bigint, since timestamp) AS cached
    FROM queued
    UNION ALL
    SELECT queued.entry, queued.turn, CASE
        WHEN requested_at < cached.since + INTERVAL 3600 SECONDS THEN cached
        WHEN file_id IS NOT NULL THEN {'run_id': run_id, 'file_id': file_id, 'since': requested_at}
    END
    FROM decided
    JOIN queued ON queued.entry = decided.entry AND queued.turn = decided.turn + 1
)
SELECT
    run_id,
    CASE WHEN cached.run_id IS NULL THEN 'failed' WHEN cached.run_id = run_id THEN 'fetched' ELSE 'hit' END AS outcome,
    cached.run_id AS source_run_id,
    cached.file_id AS served_file_id,
    coalesce(file_id <> cached.file_id, false) AS stale
FROM queued
JOIN decided USING (entry, turn)
