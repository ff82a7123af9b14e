-- uses run_extracts
SELECT run_id, pos, effective_limit, session_id, record ->> 'url' AS url, record ->> 'title' AS title
FROM (
    SELECT run_id, effective_limit, session_id, generate_subscripts(taken, 1) - 1 AS pos, unnest(taken) AS record
    FROM run_extracts
)
