-- uses unwrap_envelopes
SELECT
    envelope_id,
    session_envelopes.session_id,
    count(pos) AS articles,
    count(*) FILTER (author <> 'By Unknown') AS known_authors,
    count(*) FILTER (author <> 'By Unknown') / nullif(count(pos), 0) AS known_share
FROM session_envelopes
LEFT JOIN unwrap_envelopes USING (envelope_id)
GROUP BY ALL
