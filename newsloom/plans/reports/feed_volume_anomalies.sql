WITH calendar AS (
    SELECT site_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::date AS day
    FROM (
        SELECT site_id, min(received_at)::date AS first_day, max(max(received_at)) OVER ()::date AS last_day
        FROM article_records
        GROUP BY site_id
    )
), daily AS (
    SELECT site_id, day, count(DISTINCT record_id) AS records
    FROM calendar
    LEFT JOIN (SELECT *, received_at::date AS day FROM article_records) USING (site_id, day)
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        if(count(*) OVER before = 14, median(records::double) OVER before, NULL) AS usual,
        if(count(*) OVER before = 14, mad(records::double) OVER before, NULL) AS spread
    FROM daily
    WINDOW before AS (PARTITION BY site_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN coalesce(usual, 0) = 0 THEN 'no_baseline'
        WHEN records < usual - 4.5 * greatest(spread, 1) THEN 'low'
        WHEN records > usual + 4.5 * greatest(spread, 1) THEN 'high'
        ELSE 'normal'
    END AS status
FROM compared
