-- uses page_links
WITH fetches AS (
    SELECT fetch_id, site_id, fetched_at::date AS day, unnest([1, 2, 3])::bigint AS selector
    FROM crawl_pages
    WHERE page_kind IN ('home', 'category') AND html IS NOT NULL
), days AS (
    SELECT
        fetches.site_id, day, selector,
        count(DISTINCT fetch_id) AS pages,
        count(*) FILTER (list_contains(selectors, selector)) AS matches,
        count(*) FILTER (selectors = [selector]) AS sole_matches
    FROM fetches
    LEFT JOIN page_links USING (fetch_id)
    GROUP BY ALL
)
SELECT
    *,
    lag(matches) OVER by_day AS previous_matches,
    lag(pages) OVER by_day AS previous_pages,
    coalesce(4 * matches * previous_pages < previous_matches * pages, false) AS dropped
FROM days
WINDOW by_day AS (PARTITION BY site_id, selector ORDER BY day)
