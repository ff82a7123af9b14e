WITH tried AS (
    SELECT
        site_id, page_kind,
        min(fetched_at)::date AS day,
        count(*) AS tries,
        count(html) AS loads,
        arg_min(html IS NULL, fetch_id) AS first_failed
    FROM crawl_pages
    GROUP BY site_id, crawl_id, page_kind, split_part(url, '#', 1)
)
SELECT
    site_id, day, page_kind,
    count(*) AS pages,
    sum(tries)::bigint AS fetches,
    sum(tries - loads)::bigint AS failed_fetches,
    count(*) FILTER (tries > 1) AS retried_pages,
    count(*) FILTER (first_failed AND loads > 0) AS recovered_pages,
    count(*) FILTER (loads = 0) AS lost_pages,
    count(*) FILTER (loads = 0) / count(*) AS loss_rate
FROM tried
GROUP BY ALL
