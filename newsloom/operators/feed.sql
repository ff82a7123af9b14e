-- Every delivered row of the feed, with the values that are derived from its fields.
SELECT
    *,
    nullif(split_part(url, '#', 1), '') AS story_url,
    CASE
        WHEN regexp_full_match(scraped_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND scraped_at NOT LIKE '0000%'
        THEN try_cast(scraped_at AS timestamp)
    END AS scraped_time,
    nullif(nullif(trim(regexp_replace(
        regexp_replace(author, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '^ ?By', ''), ' '), ''), 'Unknown') AS name,
    nullif(lower(trim(regexp_replace(title, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ')), '') AS headline,
    len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS title_words,
    date_trunc('week', received_at)::date AS week
FROM article_records
