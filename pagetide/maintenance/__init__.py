"""Batch table maintenance: backfills, incremental merges, compaction and repairs."""
