"""Writers: files (text, JSON Lines, Parquet, numbered batches), tables with idempotent
appends and bounded writers, message topics (live or archived)."""
