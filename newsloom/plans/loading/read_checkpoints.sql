-- uses checkpoint_documents
WITH kinds AS (
    SELECT
        *,
        CASE
            WHEN payload IS NOT NULL AND NOT ends_with(file_name, '.json') THEN 'text'
            WHEN len(records) > 0 THEN 'record'
            WHEN json_kind IN ('OBJECT', 'ARRAY') THEN 'empty'
            ELSE 'unreadable'
        END AS kind,
        if(kind = 'record', records, [NULL]) AS listed
    FROM checkpoint_documents
)
SELECT
    checkpoint_id, pos, kind,
    record ->> 'url' AS url,
    record ->> 'title' AS title,
    record ->> 'author' AS author,
    record ->> 'description' AS description,
    record ->> 'scraped_at' AS scraped_at,
    record ->> 'source' AS source,
    if(kind = 'text', payload, NULL) AS data
FROM (SELECT *, generate_subscripts(listed, 1) - 1 AS pos, unnest(listed) AS record FROM kinds)
