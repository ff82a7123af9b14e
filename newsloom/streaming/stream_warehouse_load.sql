-- uses warehouse_load
SELECT * EXCLUDE (timestamp, articles_count) FROM warehouse_load
