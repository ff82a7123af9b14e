-- uses documents
SELECT
    file_id, session_id, timestamp, articles_count,
    CASE WHEN shape = 'bare_list' OR json_type(document, '$.articles') = 'ARRAY' THEN
        list_transform(records, lambda record: {
            'url': json_extract_string(record, 'url'),
            'title': json_extract_string(record, 'title'),
            'author': json_extract_string(record, 'author'),
            'description': json_extract_string(record, 'description'),
            'scraped_at': json_extract_string(record, 'scraped_at'),
            'source': json_extract_string(record, 'source')
        })
    END AS articles
FROM documents
WHERE shape IS NOT NULL
