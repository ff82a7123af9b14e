-- uses documents
SELECT file_id, site_id, session_id, timestamp, articles_count FROM documents WHERE shape = 'envelope'
