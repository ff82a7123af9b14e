-- uses documents
SELECT
    file_id,
    if('articles_count' IN json_keys(document), articles_count, 0) AS declared_count,
    len(records) AS actual_count,
    declared_count IS NOT DISTINCT FROM actual_count AS counts_match
FROM documents
WHERE shape = 'envelope'
