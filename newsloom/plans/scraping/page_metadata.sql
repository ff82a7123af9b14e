-- uses page_elements
WITH contents AS (
    SELECT
        fetch_id,
        arg_min(coalesce(content, ''), place) FILTER (name = 'author') AS by_name,
        arg_min(coalesce(content, ''), place) FILTER (property = 'article:author') AS by_property,
        arg_min(coalesce(content, ''), place) FILTER (name = 'description') AS description
    FROM page_elements
    WHERE tag = 'meta'
    GROUP BY fetch_id
)
SELECT
    fetch_id,
    CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_property IS NOT NULL THEN 'property' ELSE 'none' END
        AS author_tag,
    'By ' || coalesce(regexp_replace(
        nullif(coalesce(by_name, by_property), ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), 'Unknown') AS author,
    coalesce(description, '') AS description
FROM crawl_pages
LEFT JOIN contents USING (fetch_id)
WHERE page_kind = 'article'
