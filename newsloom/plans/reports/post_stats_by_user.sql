SELECT
    user_id,
    count(DISTINCT post_id) AS posts,
    count(*) AS versions,
    count(*) - count(body) AS null_bodies,
    coalesce(sum(len(regexp_extract_all(body, '[^\t-\r\x1c-\x1f\x85\pZ]+'))), 0)::bigint AS body_words,
    avg(length(title)) AS avg_title_length,
    max(length(body)) AS max_body_length,
    first(post_id ORDER BY length(body) DESC, post_id) FILTER (body IS NOT NULL) AS longest_post_id
FROM (SELECT DISTINCT * FROM posts)
GROUP BY user_id
