-- uses feed
WITH latest AS (
    SELECT DISTINCT ON (site_id, story_url)
        *,
        regexp_extract_all(lower(coalesce(title, '')), '[\pL\p{Nd}]+') AS title_terms,
        regexp_extract_all(lower(coalesce(description, '')), '[\pL\p{Nd}]+') AS description_terms
    FROM feed
    WHERE story_url IS NOT NULL
    ORDER BY record_id DESC
)
SELECT
    site_id, story_url, keyword, record_id, title,
    len(list_filter(title_terms, lambda term: term = keyword)) AS title_hits,
    len(list_filter(description_terms, lambda term: term = keyword)) AS description_hits
FROM (SELECT *, unnest(['ai', 'climate', 'security']) AS keyword FROM latest)
WHERE keyword IN title_terms OR keyword IN description_terms
