SELECT checkpoint_id, folder, file_name, payload AS data, strlen(payload) AS size_bytes
FROM checkpoint_files
WHERE payload IS NOT NULL AND NOT ends_with(file_name, '.json')
