-- uses warehouse_load
SELECT
    file_id,
    count(*) AS row_count,
    count(DISTINCT pos) AS distinct_positions,
    sum(title_length)::bigint AS title_length_sum
FROM warehouse_load
GROUP BY file_id
