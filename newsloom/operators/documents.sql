-- Every session file with its shape (null if it is unreadable), its header, its records and the keys that they have.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM session_files
), listed AS (
    SELECT
        *,
        CASE json_type(document) WHEN 'OBJECT' THEN 'envelope' WHEN 'ARRAY' THEN 'bare_list' END AS shape,
        coalesce(json_extract(document, '$[*]') || json_extract(document, '$.articles[*]'), [])
            .list_filter(lambda element: json_type(element) = 'OBJECT') AS records
    FROM parsed
)
SELECT
    *,
    document ->> '$.session_id' AS session_id,
    document ->> '$.timestamp' AS timestamp,
    (document ->> '$.articles_count')::bigint AS articles_count,
    list_distinct(flatten(list_transform(records, lambda record: json_keys(record)))) AS keys,
    list_has_all(keys, ['title', 'url', 'author']) AS cleanable,
    list_has_all(keys, ['url', 'title', 'author', 'description', 'scraped_at', 'source']) AS valid
FROM listed
