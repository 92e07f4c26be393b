"""Structured Streaming jobs: continuous enrichment, indexing and the live dashboard."""
