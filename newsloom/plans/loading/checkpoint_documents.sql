-- Every checkpoint file with the JSON type of its payload and the records in it.
SELECT
    *,
    json_type(document) AS json_kind,
    coalesce(json_extract(document, '$[*]') || json_extract(document, '$.articles[*]'), [])
        .list_filter(lambda element: json_type(element) = 'OBJECT') AS records
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM checkpoint_files)
