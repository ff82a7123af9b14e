-- uses file_records
WITH fields AS (
    SELECT file_id, pos, unnest(json_keys(record)) AS field, unnest(json_extract_string(record, '$.*')) AS value
    FROM file_records
    WHERE cleanable
)
SELECT
    *,
    if(field = 'body', length(value), NULL) AS body_length,
    if(field = 'body', len(regexp_extract_all(value, '[^\t-\r\x1c-\x1f\x85\pZ]+')), NULL) AS body_word_count
FROM fields
WHERE value IS NOT NULL AND field NOT IN ('url', 'title', 'author', 'description', 'scraped_at', 'source')
