SELECT envelope_id, pos, article.*, session_id, session_timestamp AS timestamp, articles_count
FROM (
    SELECT * EXCLUDE (articles), generate_subscripts(articles, 1) - 1 AS pos, unnest(articles) AS article
    FROM session_envelopes
)
