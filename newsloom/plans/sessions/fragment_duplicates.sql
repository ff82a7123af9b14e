-- uses unwrap_envelopes
SELECT
    envelope_id, story_url, pos, url, title,
    count(*) OVER story AS occurrences,
    count(DISTINCT url) OVER story AS url_variants
FROM (SELECT *, split_part(url, '#', 1) AS story_url FROM unwrap_envelopes)
WHERE story_url <> ''
WINDOW story AS (PARTITION BY envelope_id, story_url)
QUALIFY pos = min(pos) OVER story
