-- uses documents
SELECT
    file_id,
    CASE WHEN landed_at < '2025-03-24' THEN 1 WHEN landed_at < '2025-04-14' THEN 2 ELSE 3 END::bigint AS load_no,
    CASE WHEN NOT valid THEN 'rejected' WHEN original <> file_id THEN 'duplicate' ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', len(records), 0) AS rows_in_table,
    if(outcome = 'duplicate', original, NULL) AS duplicate_of
FROM (
    SELECT *, first(file_id) OVER (PARTITION BY site_id, payload ORDER BY landed_at, file_id) AS original FROM documents
)
