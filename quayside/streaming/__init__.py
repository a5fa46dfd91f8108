"""Structured Streaming jobs: staging, windowed counts, deduplication and upserts."""
