-- All columns but processed_at, which is the time of the run.
SELECT
    *,
    length(title) AS title_length,
    length(body) AS body_length,
    len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS title_word_count,
    len(regexp_extract_all(body, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS body_word_count
FROM posts
