-- Every anchor with its page, the selectors that it matches, its rendered text and its resolved url.
-- uses page_elements
WITH anchors AS (
    SELECT
        fetch_id, crawl_id, site_id, page_kind, fetched_at, href,
        url AS page_url,
        row_number() OVER (PARTITION BY fetch_id ORDER BY place) - 1 AS anchor_pos,
        list_filter([
            CASE WHEN test_id = 'SummaryItemWrapper' THEN 1 END,
            CASE WHEN list_contains(regexp_split_to_array(class, '\s'), 'summary-item__href') THEN 2 END,
            CASE WHEN contains(href, '/story/') THEN 3 END
        ], lambda selector: selector IS NOT NULL)::bigint[] AS selectors,
        trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS link_text,
        regexp_replace(href, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS target
    FROM page_elements
    JOIN crawl_pages USING (fetch_id)
    WHERE tag = 'a'
), parsed AS (
    SELECT
        *,
        list_transform([page_url, target], lambda url: regexp_extract(
            url,
            '(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?',
            ['scheme', 'host', 'path', 'query', 'fragment'])) AS parts,
        parts[1] AS base,
        parts[2] AS link
    FROM anchors
), merged AS (
    SELECT
        *,
        link.scheme = '' AND link.host = '' AS on_site,
        CASE
            WHEN NOT on_site OR link.path LIKE '/%' THEN link.path
            WHEN link.path = '' THEN base.path
            ELSE regexp_replace(base.path, '/?[^/]*$', '/') || link.path
        END AS merged_path,
        regexp_extract_all(regexp_replace(merged_path, '/\.\.?$', '\0/'), '/[^/]*|[^/]+') AS segments
    FROM parsed
), resolved AS (
    SELECT
        * EXCLUDE (parts, base, link, on_site, merged_path, segments),
        CASE WHEN base.scheme = '' THEN target ELSE
            if(link.scheme = '', base.scheme, link.scheme)
            || if(on_site, base.host, link.host)
            || if(link.path = '', merged_path, list_reduce(list_prepend('', segments), lambda path, segment:
                CASE segment WHEN '/..' THEN regexp_replace(path, '/[^/]*$', '') WHEN '/.' THEN path
                    ELSE path || segment END))
            || if(on_site AND link.path = '' AND link.query = '', base.query, link.query)
            || link.fragment
        END AS url
    FROM merged
)
SELECT *, regexp_replace(url, '(?s)#.*', '') AS story_url FROM resolved
