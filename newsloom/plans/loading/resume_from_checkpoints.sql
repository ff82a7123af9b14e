-- uses checkpoint_documents
WITH newest AS (
    SELECT *, flatten(list_transform(records, lambda record: json_keys(record))) AS keys
    FROM checkpoint_documents
    WHERE regexp_full_match(file_name, 'extracted_data_\d{8}_\d{6}\.json') AND json_kind = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_name DESC, checkpoint_id DESC) = 1
), loaded AS (
    SELECT folder, checkpoint_id, site_id, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS record
    FROM newest
    WHERE list_has_all(keys, ['url', 'title', 'author', 'description', 'scraped_at', 'source'])
)
SELECT
    folder, pos, checkpoint_id,
    coalesce(record ->> 'url', '') AS url,
    coalesce(record ->> 'title', '') AS title,
    coalesce(record ->> 'author', '') AS author,
    coalesce(record ->> 'description', '') AS description,
    record ->> 'scraped_at' AS scraped_at,
    coalesce(record ->> 'source', source_name) AS source,
    length(title) AS title_length,
    len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS title_word_count
FROM loaded
LEFT JOIN sites USING (site_id)
