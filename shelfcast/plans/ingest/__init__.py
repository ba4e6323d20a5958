"""CSV ingestion and export jobs."""
