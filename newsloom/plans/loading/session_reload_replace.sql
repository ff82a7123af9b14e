-- uses cleaned_file_records
SELECT file_id, pos, site_id, session_id, url, title, description
FROM cleaned_file_records
WHERE valid
QUALIFY session_id IS NULL OR rank() OVER (PARTITION BY site_id, session_id ORDER BY landed_at DESC, file_id DESC) = 1
