-- uses documents
WITH withdrawn AS (
    SELECT coalesce(list(DISTINCT split_part(url, '#', 1)), []) AS stories
    FROM story_labels
    WHERE section_name = 'politics' AND split_part(url, '#', 1) <> ''
), holders AS (
    SELECT 'records' AS store, site_id AS holder_id, NULL::bigint AS declared, list(url) AS held
    FROM article_records
    GROUP BY site_id
    UNION ALL
    SELECT 'envelopes', envelope_id, articles_count, coalesce(list_transform(articles, lambda article: article.url), [])
    FROM session_envelopes
    UNION ALL
    SELECT 'files', file_id, articles_count, if(shape IS NULL, NULL, list_transform(records, lambda r: r ->> 'url'))
    FROM documents
), cleared AS (
    SELECT *, list_filter(held, lambda url: NOT list_contains(stories, split_part(coalesce(url, ''), '#', 1))) AS kept
    FROM holders, withdrawn
)
SELECT
    store,
    holder_id,
    len(held) - len(kept) AS removed,
    len(kept) AS remaining,
    if(removed > 0 AND declared IS NOT NULL, remaining, declared) AS articles_count,
    if(store = 'records', NULL, kept) AS urls
FROM cleared
