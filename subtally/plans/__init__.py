"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory with one ``<table name>.parquet`` per input table, or a warehouse. It is
read-only: queries that run a job write to a new location in the session's checkpoint directory.
"""
