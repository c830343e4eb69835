"""Incremental table maintenance: merges, backfills and compaction."""
