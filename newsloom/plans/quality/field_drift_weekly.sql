-- uses file_records
WITH dated AS (
    SELECT site_id, date_trunc('week', landed_at)::date AS week, file_id, record FROM file_records
), totals AS (
    SELECT site_id, week, count(DISTINCT file_id) AS files, count(*) AS records FROM dated GROUP BY ALL
), fields AS (
    SELECT
        site_id, week, field,
        count(DISTINCT file_id) AS files_with_field,
        count(*) AS records_with_field,
        count(value) AS records_with_value
    FROM (SELECT *, unnest(json_keys(record)) AS field, unnest(json_extract_string(record, '$.*')) AS value FROM dated)
    GROUP BY ALL
)
SELECT
    site_id, week, field, files, files_with_field, records, records_with_field, records_with_value,
    week > min(week) OVER (PARTITION BY site_id) AND week = min(week) OVER (PARTITION BY site_id, field) AS is_new
FROM fields
JOIN totals USING (site_id, week)
