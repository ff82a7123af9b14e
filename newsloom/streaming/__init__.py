"""Structured Streaming jobs.

With ``inbox_dir``, a job incrementally processes the Parquet files added to that directory since its last run. Without
it, the job backfills by splitting the source table into ``batches`` batches and replaying them through its own inbox,
restarting the query between batches.
"""
