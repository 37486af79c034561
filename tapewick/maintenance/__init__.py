"""Batch jobs that modify or inspect stored tables: backfills, merges, compaction, copies and data expiration."""
