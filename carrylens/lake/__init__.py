"""History table maintenance: backfills, compaction, mirroring, cleaning and summaries."""
