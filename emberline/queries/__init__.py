"""Predefined queries. Each takes a session and a folder with one `<feed>.parquet` per feed.

A query that wraps a job runs it with output in the shared scratch folder and returns that output.
Recovery queries use `streaming.drills` to interrupt their job mid-run.
Where a query `name` can be expressed in SQL, the constant `NAME_SQL` holds the equivalent DuckDB
query. The tests compare the two results.
"""
