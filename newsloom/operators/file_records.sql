-- One row per record of a session file, with its article fields as they are stored.
-- uses documents
SELECT
    *,
    record ->> 'url' AS url,
    record ->> 'title' AS title,
    record ->> 'author' AS author,
    record ->> 'description' AS description,
    record ->> 'scraped_at' AS scraped_at,
    record ->> 'source' AS source
FROM (
    SELECT * EXCLUDE (payload, document, records), generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS record
    FROM documents
)
