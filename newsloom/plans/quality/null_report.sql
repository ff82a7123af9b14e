WITH cells AS (
    SELECT
        site_id,
        source_name,
        unnest(['url', 'title', 'author', 'description', 'scraped_at', 'source']) AS column_name,
        unnest([url, title, author, description, scraped_at, source]) AS value,
        unnest(['', '', '', '', NULL, source_name]) AS fallback
    FROM article_records
    LEFT JOIN sites USING (site_id)
)
SELECT
    site_id,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\t-\r\x1c-\x1f\x85\pZ]*')) AS blank_count,
    count(*) - count(coalesce(value, fallback)) AS nulls_after_defaults,
    column_name IN ('url', 'title') AND null_count > 0 AS warning
FROM cells
GROUP BY site_id, column_name
