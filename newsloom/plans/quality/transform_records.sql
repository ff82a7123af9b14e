-- All columns but processed_at, which is the time of the run.
-- uses feed
SELECT
    record_id,
    coalesce(url, '') AS url,
    coalesce(title, '') AS title,
    coalesce(author, '') AS author,
    coalesce(description, '') AS description,
    scraped_at,
    coalesce(source, source_name) AS source,
    coalesce(length(title), 0) AS title_length,
    coalesce(title_words, 0) AS title_word_count
FROM feed
LEFT JOIN sites USING (site_id)
