"""Structured Streaming jobs: log delivery, windowed error counts, file-stream ingest."""
