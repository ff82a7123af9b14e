-- The anchors and meta tags of every loaded page in document order, with decoded attributes and text.
WITH split AS (
    SELECT fetch_id, regexp_extract_all(html, concat_ws('|',
        '(?is)<!--.*?(?:-->|$)',
        '<script[\s/>].*?(?:</script\s*>|$)',
        '<style[\s/>].*?(?:</style\s*>|$)',
        '<[a-z/!?](?:=\s*"[^"]*"?|=\s*''[^'']*''?|[^>])*>?',
        '[^<]+',
        '<')) AS tokens
    FROM crawl_pages
), tokens AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(token, '<(?:=\s*"[^"]*"|=\s*''[^'']*''|=\s*[^\s"''>]|[^>=])*(?:=\s*)?>')
            THEN lower(regexp_extract(token, '^<(/?[^\s/>]+)', 1)) END AS tag
    FROM (SELECT fetch_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM split)
), attributes AS (
    SELECT fetch_id, place, generate_subscripts(pairs, 1) AS part, unnest(pairs) AS pair
    FROM (
        SELECT *, regexp_extract_all(token, '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?')[2:] AS pairs
        FROM tokens
        WHERE tag IN ('a', 'meta')
    )
), encoded AS (
    SELECT
        fetch_id,
        place,
        part,
        lower(regexp_extract(pair, '^[^\s=]+')) AS key,
        regexp_replace(pair, '(?s)^[^=]*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS value
    FROM attributes
    UNION ALL
    SELECT
        fetch_id,
        max(place) FILTER (tag IN ('a', '/a')) OVER (PARTITION BY fetch_id ORDER BY place),
        place,
        '#text',
        token
    FROM tokens
    QUALIFY NOT regexp_matches(token, '(?s)^<.')
), decoded AS (
    SELECT * REPLACE (
        coalesce(regexp_extract_all(value, '&#?\w+;|[^&]+|&').list_transform(lambda piece: CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::integer)
            WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || piece[4:-2])::integer)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[piece], piece)
        END).array_to_string(''), '') AS value)
    FROM encoded
)
SELECT
    fetch_id,
    place,
    tag,
    arg_min(value, part) FILTER (key = 'href') AS href,
    arg_min(value, part) FILTER (key = 'class') AS class,
    arg_min(value, part) FILTER (key = 'data-testid') AS test_id,
    arg_min(value, part) FILTER (key = 'name') AS name,
    arg_min(value, part) FILTER (key = 'property') AS property,
    arg_min(value, part) FILTER (key = 'content') AS content,
    coalesce(string_agg(value, '' ORDER BY part) FILTER (key = '#text'), '') AS text
FROM tokens
LEFT JOIN decoded USING (fetch_id, place)
WHERE tag IN ('a', 'meta')
GROUP BY ALL
