-- The records of session files with the defaults filled in and the title measured.
-- uses file_records
SELECT
    file_records.* REPLACE (
        coalesce(url, '') AS url,
        coalesce(title, '') AS title,
        coalesce(author, '') AS author,
        coalesce(description, '') AS description,
        coalesce(source, source_name) AS source
    ),
    length(coalesce(title, '')) AS title_length,
    len(regexp_extract_all(coalesce(title, ''), '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS title_word_count
FROM file_records
LEFT JOIN sites USING (site_id)
