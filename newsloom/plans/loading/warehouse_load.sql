-- All columns but processed_at, which is the time of the run.
-- uses cleaned_file_records
SELECT
    file_id, pos, url, title, author, description, scraped_at, source, title_length, title_word_count,
    session_id, timestamp, articles_count
FROM cleaned_file_records
WHERE valid
