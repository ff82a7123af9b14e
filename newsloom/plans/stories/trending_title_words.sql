-- uses feed
WITH debuts AS (
    SELECT DISTINCT ON (site_id, story_url) week, title FROM feed WHERE story_url IS NOT NULL ORDER BY record_id
), counts AS (
    SELECT week, term, count(*) AS stories
    FROM (SELECT week, unnest(list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'))) AS term FROM debuts)
    GROUP BY ALL
), compared AS (
    SELECT
        counts.*,
        coalesce(earlier.stories, 0) AS previous_stories,
        (counts.stories + 5) / (previous_stories + 5) AS growth
    FROM counts
    LEFT JOIN counts AS earlier ON earlier.term = counts.term AND earlier.week = counts.week - 7
    WHERE counts.week - 7 IN (SELECT week FROM debuts)
)
SELECT
    week,
    row_number() OVER (PARTITION BY week ORDER BY growth DESC, term) AS rank,
    term, stories, previous_stories, growth
FROM compared
QUALIFY rank <= 20
