"""Structured Streaming jobs: incremental ingest, live silver and incremental layer refresh."""
