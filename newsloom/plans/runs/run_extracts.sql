-- Every requested run with the records that it takes, and how far those get in the load.
-- uses documents
SELECT
    flow_runs.*,
    shape,
    session_id,
    CASE WHEN row_limit > 0 THEN row_limit ELSE 20 END AS effective_limit,
    coalesce(records[:least(effective_limit, len(records))], []) AS taken,
    flatten(list_transform(taken, lambda record: json_keys(record))) AS taken_keys,
    list_has_all(taken_keys, ['title', 'url', 'author']) AS transforms,
    list_has_all(taken_keys, ['url', 'title', 'author', 'description', 'scraped_at', 'source']) AS passes
FROM flow_runs
LEFT JOIN documents USING (file_id)
