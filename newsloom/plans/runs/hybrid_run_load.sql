-- uses run_extracts
SELECT
    if(use_hybrid, 'preferred', 'fallback') AS target,
    coalesce(nullif(target_schema, ''), 'default') AS schema_name,
    coalesce(nullif(target_table, ''), 'posts') AS table_name,
    count(*) AS runs,
    count(*) FILTER (passes) AS passed_runs,
    sum(if(passes, len(taken), 0))::bigint AS table_total
FROM run_extracts
GROUP BY ALL
