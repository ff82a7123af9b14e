-- uses warehouse_load
SELECT
    warehouse_load.*,
    CASE
        WHEN landed_at >= '2025-04-14' THEN 'extracted_data'
        WHEN landed_at >= '2025-03-24' THEN 'transformed_data'
    END AS recovered_from
FROM warehouse_load
JOIN session_files USING (file_id)
