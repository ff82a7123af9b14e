-- uses run_extracts
SELECT
    run_id,
    'api_to_db.' || unnest(['records_fetched', 'records_transformed', 'records_inserted', 'success']) AS metric,
    unnest([len(taken), if(transforms, len(taken), 0), if(passes, len(taken), 0), passes::bigint]) AS value
FROM run_extracts
