"""Batch jobs.

A job is a function that takes a Spark session and the directory of landed tables, and returns a DataFrame. Options are
keyword arguments. Jobs that write output take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a job contains the equivalent query in plain SQL.
"""
