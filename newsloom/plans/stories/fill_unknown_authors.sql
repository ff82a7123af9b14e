-- uses feed
SELECT DISTINCT ON (nameless.record_id)
    nameless.record_id,
    'By ' || coalesce(donor.name, 'Unknown') AS author,
    donor.record_id AS donor_record_id
FROM (SELECT * FROM feed WHERE name IS NULL) AS nameless
LEFT JOIN (SELECT * FROM feed WHERE name IS NOT NULL) AS donor
    ON donor.site_id = nameless.site_id
    AND donor.story_url = nameless.story_url
    AND donor.scraped_time <= nameless.scraped_time
ORDER BY donor.scraped_time DESC, donor.record_id DESC
