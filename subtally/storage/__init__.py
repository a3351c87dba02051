"""Parquet storage for committed tables and the intermediate results of a single run."""
