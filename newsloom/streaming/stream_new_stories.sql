-- uses feed
SELECT DISTINCT ON (site_id, story_url) site_id, story_url, record_id, url, title, received_at
FROM feed
WHERE story_url IS NOT NULL
ORDER BY record_id
