"""Table declarations, loaders and ingest jobs."""
