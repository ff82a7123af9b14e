-- uses documents
WITH checked AS (
    SELECT
        *,
        list_filter(['title', 'url', 'author'], lambda key: key NOT IN keys) AS absent_required,
        list_filter(['url', 'title', 'author', 'description', 'scraped_at', 'source'], lambda key: key NOT IN keys)
            AS absent,
        if(shape IS NULL, NULL, records) AS counted
    FROM documents
)
SELECT
    file_id,
    CASE
        WHEN shape IS NULL THEN 'unreadable'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT cleanable THEN 'missing_required'
        WHEN NOT valid THEN 'missing_columns'
        ELSE 'valid'
    END AS status,
    if(len(records) > 0, absent_required[1], NULL) AS first_missing_required,
    if(len(records) > 0, absent, NULL) AS missing_columns,
    len(counted) AS record_count,
    len(list_filter(counted, lambda record: json_extract_string(record, 'url') IS NULL)) AS null_urls,
    len(list_filter(counted, lambda record: json_extract_string(record, 'title') IS NULL)) AS null_titles
FROM checked
