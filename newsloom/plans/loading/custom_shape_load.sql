-- uses file_records
WITH shaped AS (
    SELECT
        shapes.name AS shape,
        file_id,
        pos,
        coalesce(url, if(shapes.name = 'preview', '', NULL)) AS url,
        coalesce(title, if(shapes.name = 'full_text', 'Untitled', NULL)) AS title,
        coalesce(author, if(shapes.name = 'preview' AND 'author' IN keys, 'Staff', NULL)) AS author,
        coalesce(record ->> 'body', if(shapes.name = 'full_text', '', NULL)) AS body,
        record ->> 'image_url' AS image_url,
        coalesce(record ->> 'lang', if(shapes.name = 'preview' AND 'lang' IN keys, 'und', NULL)) AS lang
    FROM file_records
    JOIN (VALUES ('full_text', ['title', 'body']), ('preview', ['url']), ('raw', [])) AS shapes (name, required)
        ON list_has_all(keys, required)
)
SELECT
    *,
    length(title) AS title_length,
    length(body) AS body_length,
    len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS title_word_count,
    len(regexp_extract_all(body, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS body_word_count
FROM shaped
