"""Streaming queries that update tables incrementally as API responses and readings arrive.

Readings can arrive days late and must not be dropped, so most queries cannot use a watermark. State
stores therefore hold only aggregates. Row-level state is kept in tables partitioned by day, and
each micro-batch reads only the affected partitions. All writes are idempotent, so a query that
resumes from its checkpoint neither loses nor duplicates rows.
"""
