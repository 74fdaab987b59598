"""Structured Streaming jobs that incrementally update stored tables.

Postings and reviews can arrive months late and must not be dropped, so a watermark could never evict state.
State is instead kept in tables partitioned by month, and each micro-batch touches only the affected partitions.
Each table records its committed batches, so replaying a batch after a restart is idempotent.
"""
