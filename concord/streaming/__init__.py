"""Structured Streaming jobs: keep derived tables current as syncs land."""
