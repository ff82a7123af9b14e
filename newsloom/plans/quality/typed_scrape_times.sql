-- uses feed
SELECT DISTINCT
    record_id,
    scraped_time,
    epoch_us(received_at) - epoch_us(scraped_time) AS lag_micros,
    CASE
        WHEN coalesce(scraped_at, '') = '' THEN 'missing'
        WHEN scraped_time IS NULL THEN 'invalid'
        WHEN received_at < scraped_time THEN 'ahead'
        WHEN received_at > scraped_time + INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time'
    END AS status
FROM feed
