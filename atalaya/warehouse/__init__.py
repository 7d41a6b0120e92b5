"""The star schema and its two load strategies: full load and incremental load from the feed."""
