WITH RECURSIVE lowered AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_extract_all('[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[n + 1:n + 5], ' ') FOR n IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM lowered
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one_id, other_id
    FROM (
        SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS overlap
        FROM shingles AS one
        JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON reached_id = one_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes
JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
