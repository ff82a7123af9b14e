-- uses run_extracts
WITH saved AS (
    SELECT
        run_id,
        requested_at,
        unnest(if(passes, ['extracted_data', 'transformed_data'], ['extracted_data'])) AS stage,
        list_transform(taken, lambda record: json_extract_string(record, 'title')) AS titles
    FROM run_extracts
    WHERE save_intermediate AND shape IS NOT NULL
)
SELECT
    run_id,
    stage,
    stage || strftime(requested_at, '_%Y%m%d_%H%M%S') AS checkpoint_name,
    len(titles) AS row_count,
    if(stage = 'extracted_data', len(titles) - list_count(titles), 0) AS null_titles,
    if(stage = 'extracted_data', NULL, length(coalesce(array_to_string(titles, ''), ''))) AS title_length_sum
FROM saved
