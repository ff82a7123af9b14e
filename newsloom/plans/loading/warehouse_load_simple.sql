-- uses cleaned_file_records
SELECT
    file_id, pos, url, title, author,
    CASE WHEN list_contains(keys, 'description') THEN description END AS description,
    scraped_at,
    CASE WHEN list_contains(keys, 'source') THEN source END AS source,
    title_length, title_word_count
FROM cleaned_file_records
WHERE cleanable
