-- uses documents
WITH compared AS (
    SELECT
        file_id,
        len(records) AS size,
        ['author', 'description', 'scraped_at', 'source', 'title', 'url'] AS target_columns,
        list_sort(list_filter(keys, lambda key: key NOT IN target_columns)) AS extra_keys,
        list_filter(target_columns, lambda key: key NOT IN keys) AS missing_keys
    FROM documents
    WHERE len(records) > 0
)
SELECT
    file_id,
    if(extra_keys = [], 'appended', 'refused') AS outcome,
    extra_keys,
    missing_keys,
    if(extra_keys = [], size, 0) AS rows_inserted
FROM compared
