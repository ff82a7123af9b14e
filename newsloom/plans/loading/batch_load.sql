SELECT
    (place - 1) // 500 + 1 AS batch_no,
    count(*) AS row_count,
    max(place) AS total_inserted,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id
FROM (SELECT record_id, row_number() OVER (ORDER BY record_id) AS place FROM article_records)
GROUP BY ALL
